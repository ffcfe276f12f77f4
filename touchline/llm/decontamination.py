"""Find and remove passages of benchmark items in training text.

All items go into one generalised suffix automaton over words. A document is
read word by word through it; the automaton's state then tells the longest
run of words, ending here, that also stands in some item. Where that run
reaches the window length, or is a whole shorter item, its words are hit.

Words are runs of digits, letters in a-z after lower-casing A-Z, and any
characters beyond ASCII.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from touchline.llm.text import LOWER_ASCII, free_name, utf8
from touchline.session import shared_dir

#: Lower-cases A-Z and turns everything that isn't part of a word into a space.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in LOWER_ASCII)
WORD = re.compile(rb"[^ ]+")
#: Characters of items in one automaton; longer item tables take several passes over the documents.
BLOCK_CHARS = 4_000_000
SPANS = ArrayType(StructType().add("start", "long").add("end", "long"))
MERGED = StructType().add("n_hit", "long").add("spans", SPANS)
MATCHES = StructType().add("n_words", "long").add("n_hit", "long").add("items", ArrayType(StringType())).add("spans", SPANS)


class ItemAutomaton:
    """A generalised suffix automaton of word sequences, with the items in which each state occurs."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: dict[int, set[str | None]] = {}
        self.whole: dict[int, set[str | None]] = {}  # items shorter than a window, by their last state
        for item, text in items:
            words = (text or "").encode().translate(WORD_BYTES).split()
            state = 0
            for word in words:
                state = self._extend(state, word)
                self.ends.setdefault(state, set()).add(item)
            if 0 < len(words) < window:
                self.whole.setdefault(state, set()).add(item)
        self.children: list[list[int]] = [[] for _ in self.size]
        for state, parent in enumerate(self.link[1:], 1):
            self.children[parent].append(state)
        self.least = self._least_hits()
        self.known: dict[int, frozenset] = {}

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.next[last].get(word)) is not None:
            return known if self.size[known] == self.size[last] + 1 else self._clone(last, word, known)
        new = len(self.size)
        self.next.append({})
        self.size.append(self.size[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.size[known] == self.size[last] + 1 else self._clone(last, word, known)
        return new

    def _clone(self, last: int, word: bytes, known: int) -> int:
        """Split off from `known` the state of the shorter sequences that end in more places."""
        copy = len(self.size)
        self.next.append(dict(self.next[known]))
        self.size.append(self.size[last] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _least_hits(self) -> list[int]:
        """For each state the least matching length that makes a hit."""
        never = 1 << 60
        least, shorter, todo = [never] * len(self.size), [False] * len(self.size), [0]
        while todo:
            state = todo.pop()
            if state:
                shorter[state] = shorter[self.link[state]] or self.link[state] in self.whole
                own = self.size[state] if state in self.whole else never
                least[state] = 0 if shorter[state] else min(own, self.window if self.size[state] >= self.window else never)
            todo += self.children[state]
        return least

    def items_at(self, state: int) -> frozenset:
        """The items in which the state's sequences occur."""
        if state not in self.known:
            found, todo = set(), [state]
            while todo:
                found |= self.ends.get(at := todo.pop(), set())
                todo += self.children[at]
            self.known[state] = frozenset(found)
        return self.known[state]

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Maximal runs (first word, one past the last) that windows cover, and the items they come from."""
        follow, link, size, least = self.next, self.link, self.size, self.least
        state = length = 0
        runs: list[tuple[int, int]] = []
        items: set[str | None] = set()
        for at, word in enumerate(words, 1):
            onward = follow[state].get(word)
            while onward is None and state:
                state = link[state]
                length = size[state]
                onward = follow[state].get(word)
            if onward is None:
                continue
            state = onward
            length += 1
            if length < least[state]:
                continue
            longest, up = 0, state
            while up:
                if size[link[up]] < self.window <= length and self.window <= size[up]:
                    items |= self.items_at(up)
                    longest = max(longest, length)
                if up in self.whole and size[up] <= length:
                    items |= self.whole[up]
                    longest = max(longest, size[up])
                up = link[up]
            first = at - longest
            while runs and runs[-1][1] >= first:
                first = min(first, runs.pop()[0])
            runs.append((first, at))
        return runs, items


@lru_cache(maxsize=2)
def _automaton(items: tuple, window: int, key: str) -> ItemAutomaton:
    """Built once per worker and set of items; `key` names the set."""
    return ItemAutomaton([*items], window)


def _matcher(items: Broadcast, window: int, key: str) -> Callable[..., Column]:
    @arrow_udf(MATCHES)
    def match(texts: pa.Array) -> pa.Array:
        automaton, rows = _automaton(items.value, window, key), []
        for text in utf8(texts):
            plain = text.translate(WORD_BYTES)
            words = plain.split()
            runs, found = automaton.hits(words) if words else ([], set())
            spans = []
            if runs:
                places = [m.span() for m in WORD.finditer(plain)]
                spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs]
            names = sorted(x for x in found if x is not None)
            rows.append({"n_words": len(words), "n_hit": sum(b - a for a, b in runs), "items": names, "spans": spans})
        return pa.array(rows, to_arrow_type(MATCHES))

    return match.asNondeterministic()  # or Spark runs it once more for each filter on its result


@arrow_udf(MERGED)
def _merged(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The spans of several passes as disjoint ones, and the words in them."""
    rows = []
    for text, found in zip(utf8(texts), spans.to_pylist()):
        joined: list[list[int]] = []
        for start, end in sorted((x["start"], x["end"]) for x in found):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], end)
            else:
                joined.append([start, end])
        plain = text.translate(WORD_BYTES)
        rows.append({"n_hit": sum(len(plain[a:b].split()) for a, b in joined), "spans": [{"start": a, "end": b} for a, b in joined]})
    return pa.array(rows, to_arrow_type(MERGED))


def match_items(
    docs: DataFrame, items: DataFrame, *, text: str = "text", out: str = "matches", window: int = 10, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Add a struct column `out` with what each document shares with the items.

    Fields: n_words, n_hit (words inside any occurrence of a window), items
    (sorted ids of the items with occurring windows) and spans (start and end,
    exclusive, in UTF-8 bytes of the text). A window is `window` consecutive
    words of an item, or the whole of a shorter item with words.

    `items` has item_id and text. Null and empty texts have no words, repeated
    items count once, and an item without id marks words but isn't listed. A
    column that already has the name `out` is replaced. Items are sent to the
    executors at most `block_chars` characters at a time (or one item, if it is
    longer); each block takes one pass over the documents.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        rows = tuple(sorted({(x.item_id, x.text) for x in part.collect()}, key=str))
        key = hashlib.sha256(repr(rows).encode()).hexdigest()
        found = _matcher(spark.sparkContext.broadcast(rows), window, key)(F.col(text).cast("string"))
        if block == 0:
            docs = docs.withColumn(out, found)
            continue
        shared_dir(spark)
        more = free_name("_more", docs)
        docs = docs.checkpoint().withColumn(more, found)  # so that one block at a time is in the workers' memory
        old, new, merged = F.col(out), F.col(more), free_name("_merged", docs)
        docs = docs.withColumn(merged, _merged(F.col(text).cast("string"), F.concat(old["spans"], new["spans"])))
        both = F.array_sort(F.array_union(old["items"], new["items"]))
        spans = F.col(merged)
        whole = F.struct(old["n_words"].alias("n_words"), spans["n_hit"].alias("n_hit"), both.alias("items"), spans["spans"].alias("spans"))
        docs = docs.withColumn(out, whole).drop(more, merged)
    return docs


@arrow_udf(StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the spans; null stays null."""
    rows = []
    for text, old, found in zip(utf8(texts), texts, spans.to_pylist()):
        at, kept = 0, []
        for span in found or ():
            kept.append(text[at : span["start"]])
            at = span["end"]
        rows.append(b"".join([*kept, text[at:]]).decode() if old.is_valid else None)
    return pa.array(rows, pa.string())


def decontaminate(
    docs: DataFrame, items: DataFrame, *, text: str = "text", window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """Remove item passages from the documents; the columns stay as they are.

    Every matching run of at least `window` words (or a whole shorter item) is
    cut out. A document of which more than the share `max_coverage` of words is
    hit goes altogether. Documents without a hit stay unchanged.
    """
    out = free_name("_matches", docs)
    found = match_items(docs, items, text=text, out=out, window=window)
    matches = F.col(out)
    found = found.where(matches["n_hit"] <= max_coverage * matches["n_words"])
    cut = F.when(matches["n_hit"] > 0, _cut(F.col(text).cast("string"), matches["spans"])).otherwise(F.col(text))
    return found.withColumn(text, cut).select(*docs.columns)
