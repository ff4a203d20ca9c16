"""Language identification on held-out texts and odd rows."""

import random

from pyspark.sql import functions as F

from dexlens.llm.language import fit_language_model, label_languages
from tests.llm.rows import documents, odd_rows, prose


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, lang, rng.randint(5, 80)), lang, "s") for i, lang in enumerate(["en", "de", "es"] * 80)]
    docs = documents(spark, [*rows, *odd_rows(rng)]).withColumn("score", F.lit("old"))
    model = fit_language_model(docs.where("doc_id % 4 != 0"), per_language=40, landmarks_per_language=10)
    got = {r.doc_id: r for r in label_languages(docs, model).collect()}
    held_out = [r for r in rows if r[0] % 4 == 0]
    assert sum(got[r[0]].lang_pred == r[2] for r in held_out) >= 0.95 * len(held_out)
    assert [got[i].lang_pred for i in (9001, 9002, 9003, 9004)] == ["und"] * 4
    assert got[9005].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_signs_are_no_letters(spark):
    rng = random.Random(12)
    model = fit_language_model(documents(spark, [(i, prose(rng, "en", 20), "en", "s") for i in range(20)]))
    docs = documents(spark, [(1, "² ½ ① Ⅷ 12", None, None), (2, "ª", None, None), (2, "ª", None, None)])
    assert sorted((r.doc_id, r.lang_pred) for r in label_languages(docs, model).collect()) == [(1, "und"), (2, "en"), (2, "en")]


def test_no_labels_and_no_rows(spark):
    docs = documents(spark, [(1, "some words", None, None), (2, None, "en", None)])
    model = fit_language_model(docs)
    assert {r.lang_pred for r in label_languages(docs, model).collect()} == {"und"}
    assert label_languages(docs.where("false"), model).count() == 0
