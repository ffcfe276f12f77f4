import random
import re

import pytest
from pyspark.sql import functions as F

from touchline.llm.divergence import judge, js_distance

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(text):
    text = text or ""
    words, seen = WORD.findall(text), set()
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    places = {}
    for i, window in enumerate(windows):
        places.setdefault(window, []).append(i)
    for found in places.values():
        if len(found) > 1:
            seen |= {i + k for i in found for k in range(5)}
    failed = len(words) < 10 or 100 * len(seen) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(seen), failed


def test_counts_equal_a_plain_computation(spark):
    rng = random.Random(8)
    parts = ["a", "b", "é|", "#", "<x>", "\n", " ", "\t", "\x0b", "😀", "\xa0", "c d e f g ", "line\nline\n", " b a b a"]
    texts = [None, "", " \n ", "a " * 40, "\n\n"] + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, rng.choice(["en", None, "xx"]), 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    rows = {r.doc_id: tuple(r)[1:7] for r in judge(docs).collect()}
    assert rows == {i: expected(t) for i, t in enumerate(texts)}


def test_texts_unlike_their_language_go(spark):
    rng = random.Random(9)
    common = ["the", "of", "and", "to", "in", "is"]
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    prose = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else word() for _ in range(120)) + "."
    odd = [" ".join(word() for _ in range(120)), " ".join(word().upper() for _ in range(120)), " ".join("$$" + word() + "##%" for _ in range(120))]
    texts = [prose() for _ in range(60)] + odd + [" ".join(word() for _ in range(15))]
    italian = ["di", "e", "il", "la", "che", "in"]
    rare = [odd[0], " ".join(rng.choice(italian) if rng.random() < 0.4 else word() for _ in range(120)) + "."]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(64 + i, t, "it") for i, t in enumerate(rare)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in judge(docs).where("kept").collect()}
    assert kept == {*range(60), 63, 65}
    assert judge(docs.limit(0)).count() == 0


def test_distance_of_histograms(spark):
    of = lambda p, q: spark.range(1).select(js_distance(F.array(*map(F.lit, p)), F.array(*map(F.lit, q)))).first()[0]
    assert of([0.5, 0.5], [0.5, 0.5]) == 0 and of([1.0, 0.0], [0.0, 1.0]) == 1
    assert of([1.0, 0.0], [0.5, 0.5]) == pytest.approx(0.5579, abs=1e-3)
