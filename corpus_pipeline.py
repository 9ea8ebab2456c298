"""Documents to training tokens: identify languages, drop copies, mix sources, encode.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept.  Rows are told apart even if they share a doc_id; a null text counts as
empty.  Columns that a stage doesn't name pass through as they are.  ``run`` writes every stage's result to the cluster's shared folder and
reads it back, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.byte_bpe import RANKS_FILE, encode_texts
from quantpanel.llm.common import read_documents, stored
from quantpanel.llm.exact_dedup import exact_groups
from quantpanel.llm.language import identify_languages, learn_languages
from quantpanel.llm.minhash_dedup import near_duplicate_classes
from quantpanel.llm.mixing import mix_sources
from quantpanel.sources.staging import temporary_tables


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and fill in the language where it is missing.

    What is missing becomes ``und`` if there is no text to learn a language from.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct(*docs.columns).alias("doc"), "text")
    found = identify_languages(written, learn_languages(docs))
    lang = F.coalesce("doc.lang", "lang_pred")
    return found.select(*(lang.alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``_row``: its doc_id, if no two rows share one."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("_row", F.col("doc_id"))
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(stored(dropped, "dropped"), "_row", "left_anti").drop("_row")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts, keep one row with the largest doc_id."""
    rows = _numbered(docs)
    groups = exact_groups(rows.select(F.struct("doc_id", "_row").alias("row"), "text"), key="row")
    return _without(rows, groups.where("NOT kept").select("row._row")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of texts that share four fifths of their five-word shingles."""
    rows = _numbered(docs)
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    return _without(rows, classes.where("NOT kept").select(F.col("doc_id").alias("_row"))).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target number of words."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_texts(docs, ranks).drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", keep_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents of ``sf_dir`` that all stages keep."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_tables(spark) as keep:
            docs = keep(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
