"""Remove text that also stands elsewhere, byte for byte, however it is shifted.

A byte goes if it lies in a string of `length` bytes that starts at any other
place too. To meet all its other places, such a string (a window) goes by its
anchor: of the shorter strings in it, the one with the least hash. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so a
document falls into a few stretches of windows with one anchor each:

1. Stretches that are equal as a whole are counted; this settles copies.
2. Of the others, those whose anchor stands elsewhere are fetched, one for each
   different stretch. Shards of whole anchors get a suffix array each, by induced
   sorting; common prefixes of its neighbours show the windows that occur again.
3. Anchors with very many different stretches, as at the ends of a passage that
   many documents quote, have their windows counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from touchline.llm.suffixes import repeated_starts
from touchline.llm.text import utf8, written
from touchline.session import run_dir

#: Bytes of an anchor, at most; a shorter one makes fewer stretches but stands elsewhere more often.
ANCHOR = 64
#: Bytes that are hashed or sorted together; a longer text is read in overlapping slices.
SLICE = 1 << 20
#: Different stretches of one anchor that are compared in one task.
MANY = 5_000
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _powers(count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([[np.uint64(1)], np.cumprod(np.full(count, BASE, np.uint64))])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MIX)
    return values ^ (values >> np.uint64(29))


class Hashes:
    """Hashes of all strings of a byte array in constant time each.

    Equal strings have equal hashes, in all arrays with the same table of powers.
    """

    def __init__(self, data: np.ndarray, powers: np.ndarray):
        self.size, self.powers = len(powers) - 1, powers
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.powers[self.size - starts])

    def windows(self, length: int) -> np.ndarray:
        """Of every string of `length` bytes."""
        count = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:count]) * self.powers[::-1][:count])


def stretches(data: np.ndarray, bounds: np.ndarray, length: int, powers: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, number of windows, anchor hash, hash of the whole) of the stretches in texts laid end to end.

    `bounds` has the texts' starts and the end of the last.
    """
    anchor = min(ANCHOR, max(1, length // 4))
    hashes = Hashes(data, powers)
    anchors = hashes.windows(anchor)
    place = np.uint64((1 << len(powers).bit_length()) - 1)
    least, width, whole = (anchors & ~place) | np.arange(len(anchors), dtype=np.uint64), 1, length - anchor + 1
    while 2 * width <= whole:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if rest := whole - width:
        least = np.minimum(least[:-rest], least[rest:])
    at = (least & place).astype(np.int64)
    inside = np.zeros(len(at) + 1, np.int8)  # windows that don't reach into the next text
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= length:
            inside[start : end - length + 1] = 1
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (inside[1:-1] != inside[:-2])]))
    count = np.diff(np.concatenate([first, [len(at)]]))
    first, count = first[inside[first] == 1], count[inside[first] == 1]
    whole_hash = hashes.of(first, first + count + length - 1)
    return first, count, anchors[at[first]], whole_hash


def _slices(texts: list[bytes], length: int, most: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(number of the text, offset, bytes) in groups of `most` bytes at most; slices of a text share all but one byte of a window."""
    group, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(0, len(text) - length + 1), most - length + 1):
            part = text[offset : offset + most]
            if group and size + len(part) > most:
                yield group
                group, size = [], 0
            group.append((number, offset, part))
            size += len(part)
    if group:
        yield group


def _repeated(rows: np.ndarray, starts: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(row, start, end) of the bytes in windows that occur twice or more in the pieces."""
    text = np.frombuffer(b"\xff".join(pieces), np.uint8)  # UTF-8 has no such byte
    ends = np.cumsum([len(piece) + 1 for piece in pieces]) - 1
    begins = np.append(0, ends[:-1] + 1)
    inside = np.zeros(len(text) + 1, np.int8)  # windows that don't reach into the next piece
    inside[begins] = 1
    inside[ends - length + 1] -= 1
    twice = repeated_starts(text, length) & (np.cumsum(inside[:-1], dtype=np.int8) > 0)
    cuts = np.flatnonzero(np.diff(twice, prepend=False, append=False))
    first, last = cuts[::2], cuts[1::2]
    of = np.searchsorted(ends, first)
    offset = starts[of] - begins[of]
    return rows[of], first + offset, last + offset + length - 1


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", length: int = 400, slice_bytes: int = SLICE, many: int = MANY) -> DataFrame:
    """Cut out of every text each byte of a `length`-byte string that starts at any other place as well.

    Columns: doc_id, n_bytes, spans (start and end, exclusive, of the maximal
    runs that go, in bytes of the UTF-8 text) and kept (the remaining bytes).
    All places count, in the same text and in others, overlaps included, and
    all copies go. A null text is empty. Repeated rows are copies of each other. An
    empty table gives no rows. Other columns are left out.
    """
    folder = run_dir(docs.sparkSession, "repeats")
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), value.alias("text"), F.monotonically_increasing_id().alias("row"))
    docs = written(docs, f"{folder}/rows")  # row numbers can change when a table is computed again

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(slice_bytes)
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for group in _slices(utf8(batch.column(1)), length, slice_bytes):
                bounds = np.cumsum([0, *(len(part) for _, _, part in group)])
                data = np.frombuffer(b"".join(part for _, _, part in group), np.uint8)
                first, count, anchor, whole = stretches(data, bounds, length, powers)
                of = np.searchsorted(bounds, first, side="right") - 1
                numbers, offsets = (np.array([x[i] for x in group]) for i in (0, 1))
                columns = rows[numbers[of]], first - bounds[of] + offsets[of], count, anchor.view(np.int64), whole.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "start", "n", "anchor", "whole"])

    schema = "row long, start long, n long, anchor long, whole long"
    parts = written(docs.select("row", "text").mapInArrow(split, schema), f"{folder}/stretches")
    kinds = parts.groupBy("anchor", "whole", "n").agg(F.count("row").alias("copies"), F.min(F.struct("row", "start")).alias("one"))
    kinds = written(kinds, f"{folder}/kinds")  # joins with a plain table are split where one stretch has very many copies
    several = kinds.groupBy("anchor").agg(F.count("whole").alias("kinds")).where("kinds > 1")
    same = parts.join(kinds.where("copies > 1").select("anchor", "whole", "n"), ["anchor", "whole", "n"])
    same = same.select("row", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))

    wanted = kinds.join(several, "anchor").select("one.row", F.struct("one.start", "n", "anchor", (F.col("kinds") > many).alias("many")).alias("part"))
    wanted = wanted.groupBy("row").agg(F.collect_list("part").alias("parts"))
    texts = docs.select("row", "text").join(wanted, "row")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(2 * length)
        for batch in batches:
            found = []
            for row, body, parts in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
                for part in parts:
                    start, piece = part["start"], body[part["start"] : part["start"] + part["n"] + length - 1]
                    if part["many"]:
                        hashes = Hashes(np.frombuffer(piece, np.uint8), powers).windows(length).view(np.int64).tolist()
                        found += [(row, start + i, part["anchor"], window, None) for i, window in enumerate(hashes)]
                    else:
                        found.append((row, start, part["anchor"], None, piece))
            for at in range(0, len(found), 10_000):
                columns = zip(*found[at : at + 10_000])
                kinds = *[pa.int64()] * 4, pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["row", "start", "anchor", "window", "piece"])

    pieces = written(texts.mapInArrow(fetch, "row long, start long, anchor long, window long, piece binary"), f"{folder}/pieces")
    single = pieces.where("piece IS NULL")
    twice = single.groupBy("anchor", "window").agg(F.count("row").alias("copies")).where("copies > 1")
    counted = single.join(twice, ["anchor", "window"]).select("row", "start", (F.col("start") + length).alias("end"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes of a shard, which holds whole anchors, and report what its pieces share."""
        shard, size, last = [], 0, None

        def result() -> pa.RecordBatch:
            rows, starts, pieces = zip(*shard)
            found = _repeated(np.array(rows), np.array(starts), pieces, length)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["row", "start", "end"])

        for batch in batches:
            for anchor, row, start, piece in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != last and size >= slice_bytes:
                    yield result()
                    shard, size = [], 0
                shard.append((row, start, piece))
                size, last = size + len(piece), anchor
        if shard:
            yield result()

    grouped = pieces.where("piece IS NOT NULL").select("anchor", "row", "start", "piece").repartition("anchor").sortWithinPartitions("anchor")
    compared = grouped.mapInArrow(compare, "row long, start long, end long")
    spans = same.union(counted).union(compared).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("found"))

    @arrow_udf("struct<spans:array<struct<start:bigint,end:bigint>>,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for body, found in zip(utf8(texts), spans.to_pylist()):
            runs: list[list[int]] = []
            for span in found or ():
                if runs and span["start"] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span["end"])
                else:
                    runs.append([span["start"], span["end"]])
            ends = [0, *(end for _, end in runs)]
            kept = b"".join(body[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(body)]))
            rows.append({"spans": [{"start": a, "end": b} for a, b in runs], "kept": kept})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())]))

    joined = docs.join(spans, "row", "left").withColumn("cut", cut.asNondeterministic()("text", "found"))
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.spans", "cut.kept")
