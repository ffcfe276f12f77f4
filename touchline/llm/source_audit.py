"""How far the sources of a language differ in the words they use.

Every language keeps the terms that stand in enough of its documents. The kept
terms, sorted, become minimal acyclic transducers. All texts then stream through
them, which counts each source's use of every term by its ordinal. Ordinals rise
with the terms, so they also settle ties.

The vocabulary of a large corpus doesn't fit one worker. A transducer covers a
range of terms of bounded size, and workers get `BROADCAST_BYTES` of them at a
time; a larger vocabulary takes more than one reading of the texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.text import LOWER_ASCII, utf8, written
from touchline.llm.transducer import Transducer
from touchline.session import run_dir

#: Keeps letters and all bytes beyond ASCII, A-Z in lower case; everything else becomes a space.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in LOWER_ASCII)
#: Bytes of a text that are split into terms at once.
SLICE = 4_000_000
#: Different terms that a task counts before it hands the counts on.
MAX_COUNTED = 300_000
#: Words that a task numbers before it counts them.
MAX_WORDS = 4_000_000
LOWER_HALF = 0xFFFFFFFF
#: Terms of one transducer.
MAX_TERMS = 250_000
#: Transducers that workers hold at a time.
BROADCAST_BYTES = 64_000_000
#: Tasks that share the terms of one language.
SPREAD = 200
#: Shares are whole numbers of this many parts.
SCALE = 1_000_000_000


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _tally(batches: Iterator[pa.RecordBatch], *, once: bool = False) -> Iterator[tuple[list, list[bytes], np.ndarray, np.ndarray]]:
    """(groups, terms, pairs, counts) of texts, which are the last column; the others name a text's group.

    A pair has the group's place in its upper half and the term's in its lower one. With `once`, a text counts each term once.
    """
    while True:
        groups, terms, found, size = defaultdict(count().__next__), defaultdict(count().__next__), [], 0
        for batch in batches:
            *names, texts = map(utf8, batch.columns)
            for group, text in zip(zip(*names), texts):
                upper = groups[group] << 32
                numbers = [np.fromiter(map(terms.__getitem__, some), np.int64, len(some)) for some in terms_of(text)]
                if once and numbers:
                    numbers = [np.unique(np.concatenate(numbers))]
                found += [some + upper for some in numbers]
                size += sum(map(len, numbers))
            if size > MAX_WORDS or len(terms) > MAX_COUNTED:
                break
        if not groups:
            return
        if size:
            yield list(groups), list(terms), *np.unique(np.concatenate(found), return_counts=True)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language and term, documents) from (lang, text)."""
    for groups, terms, pairs, counts in _tally(batches, once=True):
        keys = [groups[pair >> 32][0] + b"\0" + terms[pair & LOWER_HALF] for pair in pairs.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(counts)], names=["key", "documents"])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transducers over the sorted keys of a task, with the ordinal of their first term."""
    ordinal, keys = TaskContext.get().partitionId() << 40, []

    def row(some: list[bytes]) -> pa.RecordBatch:
        columns = [pa.array([ordinal]), pa.array(some[:1], pa.binary()), pa.array([Transducer.build(some).dumps()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["ordinal", "first", "data"])

    for batch in batches:
        keys += batch.column(0).to_pylist()
        while len(keys) > MAX_TERMS:
            yield row(keys[:MAX_TERMS])
            ordinal += MAX_TERMS
            del keys[:MAX_TERMS]
    if keys:
        yield row(keys)


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(ordinal, term) of every term of the transducers."""
    for batch in batches:
        for ordinal, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            terms = [key.rpartition(b"\0")[2] for key in Transducer.loads(data).terms()]
            numbers = pa.array(np.arange(ordinal, ordinal + len(terms)))
            yield pa.RecordBatch.from_arrays([numbers, pa.array(terms, pa.binary()).cast(pa.string())], names=["ordinal", "term"])


def _term_counts(docs: DataFrame, transducers: DataFrame, path: str) -> DataFrame:
    """(lang, source, ordinal, n): how often each source of `docs` uses the terms of `transducers`; a table at `path`."""
    shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in transducers.orderBy("ordinal").collect()])

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(ordinal, first, Transducer.loads(data)) for ordinal, first, data in shared.value]

        def ordinals(keys: list[bytes]) -> np.ndarray:
            """Of sorted keys; -1 for a key that no transducer has."""
            starts = [bisect_left(keys, first) for _, first, _ in parts] + [len(keys)]
            found = [np.full(starts[0], -1)]
            for (ordinal, _, transducer), start, end in zip(parts, starts, starts[1:]):
                places = transducer.places(keys[start:end])
                found.append(np.where(places < 0, -1, places + ordinal))
            return np.concatenate(found)

        for groups, terms, pairs, numbers in _tally(batches):
            group, term = pairs >> 32, pairs & LOWER_HALF
            langs, sources = (pa.array(names, pa.binary()).cast(pa.string()) for names in zip(*groups))
            for lang in {name for name, _ in groups}:
                rows = np.flatnonzero(np.array([name == lang for name, _ in groups])[group])
                used = sorted(np.unique(term[rows]).tolist(), key=terms.__getitem__)
                at = np.full(len(terms), -1)
                at[used] = ordinals([lang + b"\0" + terms[number] for number in used])
                rows = rows[at[term[rows]] >= 0]
                columns = [langs.take(pa.array(group[rows])), sources.take(pa.array(group[rows])), pa.array(at[term[rows]]), pa.array(numbers[rows])]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "ordinal", "n"])

    rows = docs.select("lang", "source", "text").mapInArrow(recount, "lang string, source string, ordinal long, n long")
    found = written(rows.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), path)
    shared.destroy()
    return found


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of each source from each other one, added up over the terms of a task.

    A row is a term with the shares of the sources that use it, and the share of each source for terms that it doesn't use.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes, unused, used = langs.indices.to_numpy(), batch.column("unused"), batch.column("used")
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = np.flatnonzero(codes == code)
            shares = unused.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1).copy()
            some = used.take(pa.array(rows))
            at = np.repeat(np.arange(len(rows)), some.value_lengths().to_numpy())
            shares[at, some.flatten().field("number").to_numpy()] = some.flatten().field("p").to_numpy()
            total = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
            for number in range(shares.shape[1]):
                apart = shares[:, number : number + 1] - shares
                total[number] += (apart * apart // shares).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.indices(total.shape)
        columns = [pa.array([lang] * total.size, pa.string()), *(pa.array(x.ravel()) for x in (a, b, total))]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "number", "other", "value"])


def _share(count: str, total: str) -> Column:
    """1 + floor(SCALE * (count + 1) / total), exact for counts of any size."""
    large = f"(CAST({SCALE} AS DECIMAL(10)) * CAST({count} + 1 AS DECIMAL(20))) DIV CAST({total} AS DECIMAL(20))"
    return F.expr(f"1 + IF({count} < {2**63 // SCALE - 1}, ({SCALE}L * ({count} + 1)) DIV {total}, {large})")


def audit_sources(docs: DataFrame, *, least_documents: int = 3, top: int = 200) -> DataFrame:
    """Compare the term shares of each language's sources: lang, source, part, item, value, rank.

    A term is a run of ASCII letters and characters beyond ASCII, A-Z in lower
    case. A language keeps the terms of `least_documents` documents or more. In
    units of 1 / SCALE, p is a source's smoothed share of a term, and q the share
    that it is compared with; (p - q)^2 / q, rounded down, says how far they are apart.

    Part 'pair' has each other source of the language, with the sum over all kept
    terms. Part 'term' has the `top` terms that the source uses more than its
    language does. Ranks run by falling value, then by the item's bytes.

    Null text, lang and source count as empty. Repeated rows count each. A source
    without kept terms is compared as well; if its whole language has none, all
    values are 0. An empty table gives no rows. Columns besides these three are
    left out, so their names don't matter.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "source-audit")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = docs.select("lang", "text").mapInArrow(_document_counts, "key binary, documents long")
    kept = found.groupBy("key").agg(F.sum("documents").alias("n")).where(F.col("n") >= least_documents).select("key")
    built = kept.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_build, "ordinal long, first binary, data binary")
    transducers = built.checkpoint()

    counts = spark.createDataFrame([], "lang string, source string, ordinal long, n long")
    room, some = BROADCAST_BYTES, []
    sizes = transducers.select("ordinal", F.length("data")).orderBy("ordinal").collect()  # one row per MAX_TERMS terms or range
    for ordinal, size in [*sizes, (None, BROADCAST_BYTES + 1)]:
        if size > room and some:
            here = transducers.where(F.col("ordinal").between(some[0], some[-1]))
            counts = counts.unionByName(_term_counts(docs, here, f"{folder}/counts-{some[0]}"))
            room, some = BROADCAST_BYTES, []
        some.append(ordinal)
        room -= size

    by_term = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"))
    languages = by_term.groupBy("lang").agg(F.count("ordinal").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.select("lang", "source", number.alias("number"), (F.coalesce("total", F.lit(0)) + F.col("terms")).alias("total")).checkpoint()

    unused = F.transform(F.array_sort(F.collect_list(F.struct("number", _share("0", "total").alias("p")))), lambda s: s["p"])
    unused = groups.where("total IS NOT NULL").groupBy("lang").agg(unused.alias("unused"))
    languages = languages.select("lang", (F.col("lang_total") + F.col("terms")).alias("lang_total")).join(unused, "lang")
    # A language may hold most terms, so its row is repeated and its terms are dealt out among the copies.
    languages = languages.withColumn("part", F.explode(F.expr(f"sequence(0L, {SPREAD - 1}L)")))
    shares = counts.join(groups, ["lang", "source"]).select("lang", "ordinal", "n", F.struct("number", _share("n", "total").alias("p")).alias("share"))
    terms = written(shares.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"), F.collect_list("share").alias("used")), f"{folder}/terms")
    terms = terms.withColumn("part", F.col("ordinal") % SPREAD).join(languages, ["lang", "part"])

    sums = terms.select("lang", "unused", "used").mapInArrow(_pair_sums, "lang string, number long, other long, value long")
    sums = sums.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = groups.select("lang", "source", "number").join(others, "lang").where("number <> other").join(sums, ["lang", "number", "other"], "left")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(order))

    apart = terms.select("lang", "ordinal", _share("n", "lang_total").alias("q"), F.explode("used").alias("share")).where("share.p > q")
    value = F.expr("((share.p - q) * (share.p - q)) DIV q").alias("value")
    order = Window.partitionBy("lang", "number").orderBy(F.desc("value"), "ordinal")
    best = apart.select("lang", "share.number", "ordinal", value).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    spelled = transducers.select("ordinal", "data").mapInArrow(_spell, "ordinal long, term string")
    best = best.join(spelled, "ordinal").join(groups, ["lang", "number"])
    return pairs.unionByName(best.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))
