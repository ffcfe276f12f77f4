import hashlib
import random
import re

from touchline.llm.decontamination import ItemAutomaton, decontaminate, match_items

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window):
    """Words hit and items found, by comparing every window with every place."""
    own, hit, found = words(text), set(), set()
    for item, other in items:
        listed = words(other)
        size = min(window, len(listed))
        for i in range(len(listed) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == listed[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return len(own), len(hit), sorted(x for x in found if x is not None)


def test_windows_equal_a_comparison_of_all_places(spark):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["ab", "Ab", "c-d", "é", "x1", "ß,"]) for _ in range(n))
    items = [(str(i), some(rng.randint(0, 9))) for i in range(12)] + [("7", some(6)), (None, some(5)), ("n", None), ("11", "É ab")]
    docs = [(i, some(rng.randint(0, 40))) for i in range(60)] + [(97, None), (98, ""), (99, "... --"), (None, some(9))]
    right = [(i, *expected(t, items, 4)) for i, t in docs]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    for block in (10**6, 60):  # one block, and several passes
        rows = match_items(*frames, window=4, block_chars=block).collect()
        got = [(r.doc_id, r.matches.n_words, r.matches.n_hit, r.matches["items"]) for r in rows]
        assert sorted(got, key=str) == sorted(right, key=str)
        for row in rows:
            parts = [(row.text or "").encode()[s.start : s.end].decode() for s in row.matches.spans]
            assert sum(len(words(p)) for p in parts) == row.matches.n_hit


def test_an_automaton_has_at_most_two_states_per_word():
    text = "a b a b b a b a a b " * 20
    assert len(ItemAutomaton([("1", text)], 3).size) <= 2 * len(text.split())


def test_passages_are_cut_and_mostly_copied_texts_dropped(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [
        (1, f"Kept before, {item.upper()}! and kept after it with many more words than the passage itself had in all", "x"),
        (2, item, "x"),
        (3, "nothing shared here", None),
        (4, None, "x"),
        (4, None, "x"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string, n_hit string")
    items = spark.createDataFrame([("i", item)], "item_id string, text string")
    got = decontaminate(docs, items)
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts == {1: "Kept before, ! and kept after it with many more words than the passage itself had in all", 3: "nothing shared here", 4: None}
    assert got.where("doc_id = 4").count() == 2
    assert decontaminate(docs.limit(0), items).count() == 0
    assert decontaminate(docs, items.limit(0)).count() == 5


def test_the_job_names_items_by_a_digest(spark, tmp_path):
    from touchline.llm.jobs import benchmark_overlap

    item = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, f"a {item}"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, item), (9, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in benchmark_overlap(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows == {1: (13, 12, 2, digest("10,9"), True), 2: (0, 0, 0, digest(""), False)}
