import random
from collections import Counter

import pytest

from touchline.llm.substrings import remove_repeats


def expected(texts, length):
    """Runs of bytes covered by repeated strings, by counting all strings."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = {i + k for i in range(len(d) - length + 1) if counts[d[i : i + length]] > 1 for k in range(length)}
        runs = sum(1 for i in gone if i - 1 not in gone)
        result.append((len(d), len(gone), runs, bytes(c for i, c in enumerate(d) if i not in gone)))
    return result


@pytest.mark.parametrize("many", [5000, 1])
def test_removed_bytes_equal_a_count_of_all_strings(spark, many):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(4)]
    texts = [None, "", "ab", "a" * 900, "ab" * 30, shared[0], shared[0]]
    texts += [prose(rng.randint(0, 20)) + rng.choice(shared)[rng.randint(0, 60) :] + prose(rng.randint(0, 200)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    rows = remove_repeats(docs, length=40, slice_bytes=512, many=many).orderBy("doc_id").collect()
    got = [(r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in rows]
    assert got == expected(texts, 40)


def test_repeated_rows_are_copies_and_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "x1y2z3" * 20), (1, "x1y2z3" * 20), (None, "short")], "doc_id long, text string")
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in remove_repeats(docs, length=120).collect()) == [("1", b""), ("1", b""), ("None", b"short")]
    assert remove_repeats(docs.limit(0)).count() == 0
