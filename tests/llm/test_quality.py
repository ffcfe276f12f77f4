import random

import numpy as np

from touchline.llm.quality import FEATURES, PAIRS, fit_quality, indicators, quality_score


def test_indicators_are_byte_pairs_and_repeated_words():
    assert list(indicators(b"aba")) == [(97 << 8) + 98, (98 << 8) + 97]
    assert list(indicators(b"a a a")) == [(32 << 8) + 97, (97 << 8) + 32, PAIRS, PAIRS + 1]
    assert list(indicators(b"")) == list(indicators(b"x")) == []
    assert FEATURES > PAIRS


def test_held_out_accuracy_on_junk_and_prose(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeioutrns") for _ in range(rng.randint(2, 7)))
    prose = lambda: " ".join(word() for _ in range(rng.randint(5, 60))) + "."
    junk = lambda: rng.choice([" ".join([word()] * 20), " ".join(word() + "$$$" for _ in range(20)), " ".join(word().upper() + "!!" for _ in range(20))])
    rows = [(i, junk() if i % 4 == 0 else prose(), 0 if i % 4 == 0 else 1) for i in range(800)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, "a", "x"), (9000, None, "x"), (9001, "", "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(None, 1), (1, None), (77777, 1), (9000, 1)], "doc_id long, quality int")
    scored = docs.withColumn("score", quality_score(fit_quality(docs, labels))("text")).collect()
    scores = {r.doc_id: r.score for r in scored}
    assert len(scored) == 803 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(scores[i] >= 0.5) == (q == 1) for i, _, q in rows if i % 3 == 0]) > 0.97
    assert scores[9000] == scores[9001]


def test_without_labels_all_scores_are_even(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_score(model)("text")).first()[0] == 0.5
    assert docs.limit(0).select(quality_score(model)("text")).count() == 0
