"""Language and quality models: held-out accuracy and odd rows, on small invented texts."""

import random

import numpy as np

from roadpulse.llm.boosted_trees import fit
from roadpulse.llm.language_id import identify_languages, train_languages
from roadpulse.llm.quality import score_quality, train_quality

SYLLABLES = {"aa": "ta ri mo nu ke".split(), "bb": "sch ung ein ver kö".split(), "cc": "eau oux ère que ai".split()}


def invented(rng, language, size=40):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randrange(1, 4))) for _ in range(size))


def test_languages_are_told_apart_and_letterless_texts_rejected(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, lang := rng.choice(list(SYLLABLES))), lang) for i in range(600)]
    model = train_languages(spark.createDataFrame([*rows[:400], (None, None, None), (1, "", "aa"), (2, "ta ri", None)], "doc_id long, text string, lang string"))
    odd = [(1000, None, None), (1001, "", "aa"), (1002, "12 34 !?", "aa"), (1003, "é", None), (None, "ta ri mo nu", "aa")]
    frame = spark.createDataFrame(rows[400:] + odd, "doc_id long, text string, lang string").selectExpr("*", "1 as letters", "2 as score")
    got = {r.doc_id: r for r in identify_languages(frame, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[400:]]) > 0.98
    assert np.mean([got[i].rejected for i, _, _ in rows[400:]]) < 0.03
    assert [(got[i].lang_pred, got[i].score, got[i].rejected) for i in (1000, 1001, 1002)] == [("und", 0.0, True)] * 3
    assert got[1003].lang_pred in SYLLABLES and got[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rare_languages_copied_and_long_texts_are_learnt(spark):
    rng = random.Random(3)
    copies = [(invented(rng, "aa"), "aa")] * 8000
    long = [(invented(rng, "cc", 6000), "cc") for _ in range(8)]
    common = [(invented(rng, "aa"), "aa") for _ in range(7000)]
    rare = [(invented(rng, "bb"), "bb") for _ in range(3)]
    model = train_languages(spark.createDataFrame(copies + common + long + rare, "text string, lang string"))
    rows = [(i, invented(rng, "abc"[i % 3] * 2)) for i in range(90)]
    got = {r.doc_id: r.lang_pred for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert np.mean([got[i] == "abc"[i % 3] * 2 for i in range(90)]) > 0.95


def test_language_model_without_any_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_languages(none, train_languages(none)).count() == 0


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.probabilities(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_quality_separates_repetitive_symbol_text(spark):
    rng = random.Random(2)
    texts = [(i, invented(rng, "aa") if i % 3 else " ".join(["buy### now$$$"] * rng.randrange(5, 20))) for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    frame = spark.createDataFrame(texts + [(900, None), (901, ""), (None, "x")], "doc_id long, text string").selectExpr("*", "1 as quality", "2 as score")
    got = {r.doc_id: r.score for r in score_quality(frame, train_quality(frame, labels)).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 3 > 0) for i in range(300, 500)]) > 0.97
    assert len(got) == 503 and got[900] == got[901] and all(0 <= s <= 1 for s in got.values())
