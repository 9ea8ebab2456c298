"""The whole corpus pipeline on a small table with odd rows."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        result = corpus_pipeline.stored(stage(spark, docs, odd_dir), f"test-{name}")
        counts.append(result.count())
        if name != "encode":
            assert result.columns == docs.columns
        if name == "language":
            assert result.where("text IS NULL OR lang IS NULL").count() == 0
        if name == "exact_dedup":
            assert result.count() == docs.select("text").distinct().count()
        docs = result
    assert counts[0] > counts[1] > counts[2] and counts[3] == counts[4]
    assert docs.where("n_tokens > 0").count() > 0


def test_texts_stay_when_no_language_can_be_learned(spark):
    rows = [(1, "some words", None), (2, "12 + 3 = 15", None), (3, None, None), (4, "中文", None), (5, "", None), (None, "\n x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.keep_languages(spark, docs, "").collect()
    assert {tuple(r) for r in found} == {(1, "some words", "und"), (4, "中文", "und"), (None, "\n x", "und")}


def test_rows_that_share_an_id_are_told_apart(spark):
    rows = [(1, "a", 0.9), (1, "b", 0.8), (5, "a", 0.7), (7, "c", 0.6), (7, "c", 0.6), (None, "d", 0.5), (None, None, 0.4), (8, "", 0.3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    once = corpus_pipeline.stored(corpus_pipeline.drop_copies(spark, docs, ""), "test-copies")
    expected = {(1, "b", 0.8), (5, "a", 0.7), (7, "c", 0.6), (None, "d", 0.5), (8, "", 0.3)}
    assert once.count() == 5 and {tuple(r) for r in once.collect()} == expected
    again = corpus_pipeline.drop_near_copies(spark, once, "").collect()
    assert len(again) == 5 and {tuple(r) for r in again} == expected


def test_stages_take_empty_tables_and_keep_other_columns(spark):
    schema = "doc_id long, text string, lang string, source string, score double"
    docs = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
    docs = spark.createDataFrame([(1, "some words", "en", "s", 0.9)], schema)
    for name, stage in corpus_pipeline.STAGES[:3]:
        assert [tuple(r) for r in stage(spark, docs, "").collect()] == [(1, "some words", "en", "s", 0.9)]
