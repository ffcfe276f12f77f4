"""Near-duplicate documents by SimHash fingerprints within a small Hamming distance.

A fingerprint has 64 bits; each is the majority of that bit over the XXH64
hashes of the document's word shingles. To find all pairs within a distance
without comparing all, the bits are split into parts, each with a threshold of
its own (the generalised pigeonhole principle): if the thresholds of m parts
add up to the distance - m + 1, every pair within the distance differs by no
more than the threshold in at least one part. Bits that vary together go into
one part, and dynamic programming picks the thresholds, and the number of
parts, that promise the fewest rows and candidates for the given fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from touchline.llm.graph import components
from touchline.llm.text import LOWER_ASCII, free_name, utf8
from touchline.session import run_dir, shared_dir

BITS = 64
SEED = 42
#: BYTE_BITS[b] are the bits of byte b, the highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
#: What a shuffled row costs, as a number of compared pairs.
ROW_COST = 100
#: Fingerprints with one key that are compared with each other; more are split by further bits.
MANY = 5_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number; 0 without words."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined, count = b" ".join(words), max(1, len(words) - shingle + 1)
    if count == 1:
        starts, ends = [0], [len(joined)]
    else:
        after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts, ends = [0, *after[: count - 1].tolist()], (after[shingle - 1 :] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends)])
    # Count equal bytes at each of the eight places, then the bits in them.
    places = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    ones = (counts @ BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row, over its whole text.

    A-Z count as lower case, and words are separated by ASCII white space. A
    text with fewer words than `shingle` is one shingle; one without words, or
    null, has fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value, shingle) for value in utf8(texts)], pa.int64())

    value = compute.asNondeterministic()(F.col(text).cast("string"))
    return docs.select(F.col(id_col).alias("doc_id"), value.alias("fingerprint"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            together += bits.T @ bits
            rows += len(bits)
        places = pa.array(range(BITS * BITS + 1), pa.int32())
        yield pa.RecordBatch.from_arrays([places, pa.array([*together.ravel().tolist(), rows], pa.float64())], names=["at", "n"])

    sums = prints.select("fingerprint").mapInArrow(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1)
    for row in sums.collect():  # always 4,097 rows
        found[row.at] = row.n
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def correlated_parts(rows: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of nearly equal size; each grows by the bit most correlated with it."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread))
    left, found = set(range(BITS)), []
    for part in range(parts):
        size = BITS // parts + (part < BITS % parts)
        members = [min(left)]
        left.remove(members[0])
        while len(members) < size:
            best = max(sorted(left), key=lambda bit: related[bit, members].sum())
            members.append(best)
            left.remove(best)
        found.append(sorted(members))
    return found


def allocate(rows: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds; -1 leaves a part out.

    The estimate takes the bits of a part as independent, each with its own
    chance to differ in two fingerprints.
    """
    share = np.diag(together) / max(rows, 1)
    differs = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for count in range(2, distance + 2):
        parts = correlated_parts(rows, together, count)
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # cost by the sum of thresholds + 1
        for bits in parts:
            chance = np.array([1.0])
            for bit in bits:
                chance = np.convolve(chance, [1 - differs[bit], differs[bit]])
            costs, probes, pairs = {-1: 0.0}, 0, 0.0
            for threshold in range(min(distance, 2) + 1):
                probes += len(list(combinations(bits, threshold)))
                pairs += chance[threshold]
                costs[threshold] = ROW_COST * rows * probes + pairs * rows * rows / 2
            wider: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in plans.items():
                for threshold, more in costs.items():
                    at = total + threshold + 1
                    if at not in wider or cost + more < wider[at][0]:
                        wider[at] = (cost + more, [*chosen, threshold])
            plans = wider
        plan = plans.get(distance + 1)  # sum of thresholds = distance - count + 1
        if plan and (best is None or plan[0] < best[0]):
            best = plan[0], list(zip(parts, plan[1]))
    return best[1] if best else [([*range(BITS)], distance)]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """Bits by number from the highest, as a signed number."""
    value = sum(1 << (BITS - 1 - bit) for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _spanning_links(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, home: np.ndarray, distance: int) -> pa.RecordBatch:
    """Verify the pairs in each run of equal keys; a few links that connect what they connect."""
    run = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))]) if len(keys) else np.zeros(0, int)
    at, step, found = np.arange(len(run)), 1, []
    while len(at := at[at + step < len(run)]) and len(at := at[run[at] == run[at + step]]):
        near = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance
        hit = at[near & (home[at] | home[at + step])]
        found.append((hit, hit + step))
        step += 1
    a, b = (np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    root = nodes.copy()
    while len(a):
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            break
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
    ends = np.unique(np.stack([nodes, root], axis=1)[nodes != root], axis=0)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints are within `distance`.

    `prints` has one row per different fingerprint, with its node. Nodes that
    are connected by pairs within the distance are connected by the links, but
    not every such pair has its own link. A task holds the fingerprints with
    one key at a time; copies of a text share a fingerprint, so they don't add
    to it. Texts with a long passage in common may share a key in great numbers.
    Such a key is split by the bits outside its part, dealt into distance + 1
    groups: a pair within the distance agrees in all bits of at least one.
    """
    ways, finer = [], []
    for part, (bits, threshold) in enumerate(allocate(*bit_statistics(prints), distance)):
        others = sorted(set(range(BITS)) - set(bits))
        finer.append(F.array(*[F.lit(_mask(others[i :: distance + 1])).cast("long") for i in range(distance + 1)]))
        for size in range(threshold + 1):
            ways += [(part, _mask(bits), _mask(flip), size == 0) for flip in combinations(bits, size)]
    literals = [
        F.struct(F.lit(p).cast("int").alias("part"), F.lit(m).cast("long").alias("mask"), F.lit(f).cast("long").alias("flip"), F.lit(h).alias("home"))
        for p, m, f, h in ways
    ]
    rows = prints.select("fingerprint", "node", F.explode(F.array(*literals)).alias("way"))
    key = F.col("fingerprint").bitwiseAND(F.col("way.mask")).bitwiseXOR(F.col("way.flip"))
    keyed = rows.select(F.col("way.part").cast("long").alias("part"), key.alias("key"), "fingerprint", "node", F.col("way.home").alias("home"))
    crowded = keyed.groupBy("part", "key").agg(F.count("node").alias("size")).where(F.col("size") > MANY).select("part", "key", F.lit(True).alias("crowded"))
    masks = F.when(F.col("crowded"), F.get(F.array(*finer), F.col("part").cast("int"))).otherwise(F.array(F.lit(0).cast("long")))
    keyed = keyed.join(crowded, ["part", "key"], "left").withColumn("mask", F.explode(masks))
    keyed = keyed.select("part", "key", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest"), "fingerprint", "node", "home")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            rest = new if rest is None else [np.concatenate(pair) for pair in zip(rest, new)]
            last = np.logical_and.reduce([column == column[-1] for column in rest[:4]])
            if (end := int(np.argmax(last))) > 50_000:  # the run of the last key may go on in the next batch
                done, rest = [column[:end] for column in rest], [column[end:] for column in rest]
                yield _spanning_links(np.stack(done[:4], axis=1), *done[4:], distance)
        if rest is not None:
            yield _spanning_links(np.stack(rest[:4], axis=1), *rest[4:], distance)

    order = "part", "key", "mask", "rest"
    return keyed.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Documents link if their fingerprints differ in at most `distance` bits.
    component_id is the smallest id that links lead to, the document's own
    included. Ids are whole numbers; a row without id links others like any row and
    takes their component, or null if none of them has an id. Empty texts have fingerprint 0 and link like any other. Repeated rows
    come back each; an empty table gives no rows. Other columns are left out.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col=id_col, text=text, shingle=shingle).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("first")).withColumn("node", F.col("fingerprint"))
    found = components(near_links(nodes, distance))
    nodes = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = nodes.select("fingerprint", "component").join(named, "component")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, **settings: object) -> DataFrame:
    """The documents without near duplicates: exactly one row of each component stays.

    It is the one with the smallest id; rows without id come last. Every row
    counts by itself, so ids may be missing, repeated, or stand on different
    texts. Columns stay as they are. Settings are those of `near_duplicates`.
    """
    id_col = settings.get("id_col", "doc_id")
    # Row numbers can change when a table is computed again, so they are written before the search.
    path, row = run_dir(docs.sparkSession, "rows"), free_name("_row", docs)
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    found = near_duplicates(rows, **{**settings, "id_col": row}).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("id").isNull(), "id", "row")
    ids = rows.select(F.col(row).alias("row"), F.col(id_col).alias("id"))
    first = found.join(ids, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.row").alias(row)), row, "left_semi").select(*docs.columns)
