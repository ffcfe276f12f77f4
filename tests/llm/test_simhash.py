import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from touchline.llm import simhash
from touchline.llm.graph import components
from touchline.llm.simhash import BITS, allocate, fingerprint, keep_one, near_duplicates, near_links


def expected_print(text, shingle=4):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def groups(nodes, linked):
    """The smallest node that each node can reach."""
    root = {n: n for n in nodes}
    while True:
        moved = False
        for a, b in linked:
            low = min(root[a], root[b])
            moved |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not moved:
            return root


def test_bits_are_majorities_over_shingle_hashes():
    for text in ("", " \t", "one", "One  two three", "a b c d e f a b c d", "Ärger É x\x0by z w v"):
        assert fingerprint(text.encode(), 4) == expected_print(text)


@pytest.mark.parametrize("many", [5000, 10])
def test_links_connect_all_fingerprints_within_the_distance(spark, monkeypatch, many):
    monkeypatch.setattr(simhash, "MANY", many)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for start in list(prints)[:20]:
        for _ in range(12):
            prints.add(start := start ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    alike = rng.getrandbits(40) << 24  # as of texts that share a long passage
    prints |= {alike | rng.getrandbits(12) for _ in range(150)} | {alike | rng.getrandbits(24) for _ in range(150)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    frame = spark.createDataFrame(list(zip(signed, range(len(signed)))), "fingerprint long, node long")
    near = [(a, b) for (a, p), (b, q) in combinations(enumerate(signed), 2) if ((p ^ q) & (1 << 64) - 1).bit_count() <= 4]
    found = {r.node: r.component for r in components(near_links(frame, 4)).collect()}
    right = groups(range(len(signed)), near)
    assert {n: found.get(n, n) for n in right} == right


def test_thresholds_satisfy_the_pigeonhole_sum():
    even = np.full((BITS, BITS), 0.25) + np.eye(BITS) * 0.25
    for rows in (10, 10**5, 10**8):
        for distance in (0, 1, 4):
            parts = allocate(rows, even * rows, distance)
            assert sorted(bit for bits, _ in parts for bit in bits) == list(range(BITS))
            assert sum(threshold + 1 for _, threshold in parts) == distance + 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{n: 100 for n in range(100, 130)}, 200: 200, 201: 200}


def test_copies_group_under_their_smallest_id(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(5, long), (3, long + " end"), (9, "something else entirely in here"), (8, None), (7, ""), (7, ""), (None, long), (None, "alone with no id at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS fingerprint", "1 AS component_id")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(docs).collect())
    assert got == sorted([("5", "3"), ("3", "3"), ("9", "9"), ("8", "7"), ("7", "7"), ("7", "7"), ("None", "3"), ("None", "None")])
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "9", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_row_without_id_links_its_neighbours(spark, monkeypatch):
    prints = [(1, 0b1111), (None, 0b11111111), (9, 0b111111111111), (None, 1 << 40)]
    frame = spark.createDataFrame(prints, "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_, **__: frame)
    found = {r.fingerprint: r.component_id for r in near_duplicates(frame).collect()}
    assert found == {0b1111: 1, 0b11111111: 1, 0b111111111111: 1, 1 << 40: None}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    first, second, third = (" ".join(f"{word}{i}" for i in range(100)) for word in ("red", "green", "blue"))
    rows = [(1, first), (2, first), (2, second), (4, third), (4, third), (None, third), (None, "no id"), (None, "no id")]
    named = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' AS _row")
    assert {r._row for r in keep_one(named).collect()} == {"mine"}
    kept = keep_one(named.drop("_row"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (2, second), (4, third), (None, "no id")], key=str)
