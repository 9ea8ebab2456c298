"""Language, quality, toxicity and licence operators on small invented texts."""

import random
import re
import time

from quantpanel.llm.common import bounded_sample
from quantpanel.llm.language import identify_languages, learn_languages
from quantpanel.llm.license_scan import PHRASES, find_notices, normal_words, scan_licenses
from quantpanel.llm.quality import score_quality
from quantpanel.llm.toxicity import score_toxicity

ODD = [None, "", " \n\t", "12 34 !! ½ ² Ⅷ ①", "é", "x" * 200_000]


def frames(spark, texts, label):
    """Made-up documents and labels, with clashing column names."""
    docs = spark.createDataFrame([(i, t, "kept", 1.0) for i, (t, _) in enumerate(texts)], "doc_id long, text string, features string, label double")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts) if y is not None], f"doc_id long, {label} int")
    return docs, labels


def test_language_of_known_and_unseen_words(spark):
    words = {"en": "the house is near that old river with water", "de": "das haus steht neben dem alten fluss mit wasser",
             "es": "la casa esta cerca del viejo rio con agua"}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=8)), lang) for i in range(150) for lang in [list(words)[i % 3]]]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate([*words.values(), "waters houses thatch", *ODD])], "doc_id long, text string, score double")
    found = {r["doc_id"]: r for r in identify_languages(asked, model).collect()}
    assert [found[k]["lang_pred"] for k in range(4)] == ["en", "de", "es", "en"]
    assert [found[k + 4]["lang_pred"] == "und" for k in range(len(ODD))] == [True, True, True, True, False, False]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_a_rare_language_keeps_its_words(spark):
    draw = random.Random(8)
    common = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(2000)]
    rows = [(i, " ".join(draw.choices(common, k=200)), "aa") for i in range(300)] + [(i, "qwx zyw vuq", "zz") for i in range(300, 306)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs.where("doc_id >= 300").select("doc_id", "text"), learn_languages(docs, 100, 500)).collect()
    assert {r["lang_pred"] for r in found} == {"zz"}


def test_without_labelled_languages_all_is_unknown(spark):
    model = learn_languages(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
    row = identify_languages(spark.createDataFrame([(1, "text")], "doc_id long, text string"), model).first()
    assert (row["lang_pred"], row["score"]) == ("und", 0.0)


def test_quality_separates_shouting_from_prose(spark):
    draw = random.Random(2)
    prose = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(40)) + "."
    texts = [(prose(), 1) if k % 3 else (prose().upper().replace(" ", "!! "), 0) for k in range(300)]
    docs, labels = frames(spark, texts + [(t, None) for t in ODD], "quality")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == y for i, (_, y) in enumerate(texts)) >= 0.97 * len(texts)
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_toxicity_finds_learned_insults(spark):
    draw = random.Random(3)  # invented insults, made up for the test
    plain = lambda: draw.choices([f"word{chr(97 + k)}{chr(97 + j)}" for k in range(9) for j in range(9)], k=30)
    texts = [(" ".join(plain() + (["you", draw.choice(["glorp", "snarf"])] if k % 4 == 0 else [])), int(k % 4 == 0)) for k in range(400)]
    docs, labels = frames(spark, texts + [(t, None) for t in ODD], "toxic")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == y for i, (_, y) in enumerate(texts)) >= 0.97 * len(texts)
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_toxicity_of_two_labels(spark):
    # Texts made up for the test; both may fall into the part that would calibrate.
    for first in range(0, 12, 2):
        docs = spark.createDataFrame([(first, "you glorp"), (first + 1, "fine words")], "doc_id long, text string")
        labels = spark.createDataFrame([(first, 1), (first + 1, 0)], "doc_id long, toxic int")
        assert all(0 <= r["score"] <= 1 for r in score_toxicity(docs, labels).collect())


def test_sample_stays_near_its_bound_and_repeats(spark):
    rows = spark.range(50_000)
    one, two = (sorted(r[0] for r in bounded_sample(rows, 5_000, "id").collect()) for _ in range(2))
    assert one == two and 4_500 < len(one) < 5_500
    assert bounded_sample(rows, 50_000, "id").count() == 50_000


def test_exact_phrases_are_all_found():
    draw = random.Random(4)
    for _ in range(300):
        words = draw.choices(["mit", "license", "apache", "general", "public", "x"], k=draw.randrange(25))
        places = sorted((k, p.label) for p in PHRASES for k in range(len(words)) if words[k:k + len(p.words.split())] == p.words.split())
        found = sorted((f.start, PHRASES[f.notice].label) for f in find_notices(normal_words(", ".join(words)), PHRASES) if not f.edits)
        assert found == places


def test_edits_are_tolerated_up_to_the_bound():
    found = lambda text: [(PHRASES[f.notice].label, f.start, f.end, f.edits) for f in find_notices(normal_words(text), PHRASES)]
    assert found("Under the APACHE-Licence.") == [("apache", 2, 4, 1)]
    assert found("GNU Generl Public Licens, v3") == [("gpl", 1, 4, 2)]
    assert found("an apple lasagne; submit license") == []
    assert found("our IT license, a hit license") == []


def test_many_near_matches_take_linear_time():
    start = time.process_time()
    found = find_notices(normal_words("MIT licence " * 50_000), PHRASES)
    assert [(f.start, f.end, f.edits) for f in found] == [(k, k + 2, 1) for k in range(0, 100_000, 2)]
    assert time.process_time() - start < 30


def test_scan_of_odd_texts(spark):
    texts = [*ODD, "the MIT\nLicense, é MIT license"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, notices string")
    rows = scan_licenses(docs).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows] == [len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for t in texts]
    assert [(n["start"], n["end"]) for n in rows[-1]["notices"]] == [(1, 3), (4, 6)] and not any(r["notices"] for r in rows[:-1])
