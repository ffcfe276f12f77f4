import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm.jobs import tokenizer_path
from touchline.llm.packing import pack, place
from touchline.llm.tokens import TokenIds


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_ids_by_word_equal_ids_of_whole_texts(tokenizer):
    rng = random.Random(6)
    parts = [
        "word", "Word,", "it's", "'the'", "x.", "...", "a,b", "12.5", "É", "é", "J̌", "İstanbul", "ΑΣ", "ß²", "½", "\x1c", "\x85", " ", "​",
        "$$$ ###", "日本語の、", "שלום!", "<|endoftext|>", "<|EndOfText|>", "😀!!", "ＦＵＬＬ，", "a×,", "b÷.", "c’,", " ", "\n", "\t",
    ]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", ", ", ". ", ".\n"]) for _ in range(rng.randint(0, 30))) for _ in range(600)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in TokenIds(tokenizer_path()).of([t.encode() for t in texts])]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_tokenizer_that_keeps_spaces_gets_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    [ids] = TokenIds(path).of(["Hello  big world".encode()])
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(path).encode("Hello  big world").ids


def test_bins_keep_every_limit():
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 100, 500)
    needs = np.stack([tokens, np.ones(500, int), tokens * rng.random(500) // 1], axis=1)
    limits = np.array([100.0, 6, 40])
    needs[:, 2] = np.minimum(needs[:, 2], 40)
    bins = place(needs, limits)
    assert sorted(i for members in bins for i in members) == list(range(500))
    assert all((needs[members].sum(axis=0) <= limits).all() for members in bins)
    assert len(bins) < 1.15 * max(needs.sum(axis=0) / limits)


def test_the_next_in_a_bin_points_most_in_the_direction_of_the_room():
    rng = np.random.default_rng(2)
    needs = np.stack([rng.integers(1, 65, 200), np.ones(200, int), rng.integers(0, 33, 200)], axis=1).astype(float)
    limits = np.array([64.0, 4, 32])
    left = set(range(200))
    for members in place(needs, limits):
        room = limits.copy()
        for row in members:
            fits = [i for i in left if (needs[i] <= room).all()]
            best = max(needs[i] / limits @ (room / limits) for i in fits)
            assert row in fits and np.isclose(needs[row] / limits @ (room / limits), best)
            left.remove(row)
            room -= needs[row]
        assert not any((needs[i] <= room).all() for i in left)
    assert not left


def test_pieces_cover_every_id_once(spark, tokenizer):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma,", "δ"], k=rng.choice([0, 1, 30, 400]))) for _ in range(150)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    rows = pack(docs, tokenizer_path(), length=64, max_segments=5).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces, sequences = {i: [] for i in ids}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(pieces[r.doc_id]) and r.doc_tokens == len(ids[r.doc_id]) and zlib.crc32(r.ids) >= 0
        pieces[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces == ids
    for members in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(members))]
        assert [offset for offset, _ in sorted(members)] == ends[:-1] and ends[-1] <= 64 and len(members) <= 5
    assert pack(docs.limit(0), tokenizer_path()).count() == 0


def test_prompts_bear_no_loss(spark, tokenizer):
    rows = [(i, "question " * 30, "answer " * n) for i, n in enumerate([0, 5, 29, 100])] + [(9, None, "answer")]
    frame = spark.createDataFrame(rows, "doc_id long, ask string, text string").coalesce(1)
    got = pack(frame, tokenizer_path(), prompt="ask", length=64, max_loss_tokens=40).collect()
    loss, by_sequence = {}, {}
    for r in got:
        loss[r.doc_id] = loss.get(r.doc_id, 0) + r.loss_tokens
        by_sequence[r.sequence_id] = by_sequence.get(r.sequence_id, 0) + r.loss_tokens
    assert loss == {0: 1, 1: 6, 2: 30, 3: 101, 9: 2} and max(by_sequence.values()) <= 40
