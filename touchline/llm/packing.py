"""Pack tokenised examples into training sequences of a fixed length.

Each sequence is a bin with three limits: its tokens, its number of segments,
and the tokens that bear loss (in instruction data the prompt bears none).
Examples longer than a sequence are cut into whole sequences and a rest. The
rests are placed by a dot-product rule: the next one to enter a sequence is
the one whose needs, as shares of the limits, point most in the direction of
the room that is left.

Texts are tokenised and packed in the task that reads them, so nothing is
shuffled, and a task holds the rests of `WINDOW` examples at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchline.llm.text import utf8
from touchline.llm.tokens import token_ids

#: Rests that are placed together; more fill sequences better and take more memory (about 3 KB each).
WINDOW = 10_000
#: Pieces per Arrow batch that a task hands back.
OUT_ROWS = 2_000


def place(needs: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Bins of row numbers of `needs`, each within `limits` in every column.

    Every single row must fit into an empty bin. Rows with equal needs are
    interchangeable, so each step compares kinds of rows, not rows.
    """
    kinds, kind_of = np.unique(needs, axis=0, return_inverse=True)
    order = np.argsort(kind_of.ravel(), kind="stable")
    left = np.bincount(kind_of.ravel(), minlength=len(kinds))
    following = np.concatenate([[0], np.cumsum(left)[:-1]])
    shares = kinds / limits
    bins = []
    while len(kinds):
        room, members = limits.copy(), []
        while True:
            # Kinds are sorted by their first need, so those that are too large in it stand at the end.
            end = np.searchsorted(kinds[:, 0], room[0], side="right")
            fits = np.flatnonzero((left[:end] > 0) & (kinds[:end, 1:] <= room[1:]).all(axis=1))
            if not fits.size:
                break
            best = fits[np.argmax(shares[fits] @ (room / limits))]
            members.append(int(order[following[best]]))
            following[best] += 1
            left[best] -= 1
            room = room - kinds[best]
        if not members:
            break
        bins.append(members)
        if 2 * np.count_nonzero(left) < len(left):
            some = left > 0
            kinds, left, following, shares = kinds[some], left[some], following[some], shares[some]
    return bins


class _Output:
    """Collects pieces and turns them into Arrow batches."""

    def __init__(self, id_type: pa.DataType, first_sequence: int):
        self.id_type, self.sequence, self.rows = id_type, first_sequence, []

    def add(self, segments: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total, loss in segments:
            self.rows.append((doc, start, len(ids) // 4, ids, total, loss, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        while self.rows and len(self.rows) >= least:
            columns = zip(*self.rows[:OUT_ROWS])
            del self.rows[:OUT_ROWS]
            kinds = [self.id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack(
    examples: DataFrame,
    tokenizer: str,
    *,
    id_col: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    length: int = 2048,
    max_segments: int = 128,
    max_loss_tokens: int | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Cut and place every example; one row per piece.

    An example's ids are those of `prompt` (if a column is named) and of
    `text`, then `end_id`. Columns: doc_id, start (ids of the example before
    this piece), length, ids (little-endian unsigned 32-bit numbers), doc_tokens
    (ids of the whole example), loss_tokens (ids of the piece after the
    prompt), sequence_id, offset (in the sequence, without gaps from 0).

    Null and empty texts give the end id alone. Repeated rows are packed
    each on its own, with the same ids. An empty table gives no rows. Other
    columns are left out, whatever their names. `max_loss_tokens` below
    `length` also bounds the size of the pieces into which long examples are
    cut, so that each fits a sequence. `tokenizer` is a file that every
    executor can read.
    """
    most = min(length, max_loss_tokens or length)
    limits = np.array([length, max_segments, most], float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end, out, rests = token_ids(tokenizer), np.array([end_id], "<u4").tobytes(), None, []

        def flush() -> None:
            needs = np.array([(len(r[2]) // 4, 1, r[4]) for r in rests], float)
            for members in place(needs, limits):
                out.add([rests[i] for i in members])
            rests.clear()

        for batch in batches:
            if out is None:
                out = _Output(batch.column(0).type, TaskContext.get().partitionId() << 33)
            prompts = table.of(utf8(batch.column(2))) if prompt else repeat(b"")
            for doc, free, body in zip(batch.column(0).to_pylist(), prompts, table.of(utf8(batch.column(1)))):
                ids = free + body + end
                total = len(ids) // 4
                for start in range(0, total, most):
                    part = ids[4 * start : 4 * (start + most)]
                    size = len(part) // 4
                    piece = (doc, start, part, total, min(size, max(0, start + size - len(free) // 4)))
                    if size == length:
                        out.add([piece])
                    else:
                        rests.append(piece)
                if len(rests) >= WINDOW:
                    flush()
                if len(out.rows) >= OUT_ROWS:
                    yield from out.batches(OUT_ROWS)
        if rests:
            flush()
        if out:
            yield from out.batches(1)

    columns = [F.col(id_col).alias("doc_id"), F.col(text).cast("string").alias("text")]
    rows = examples.select(*columns, *([F.col(prompt).cast("string").alias("prompt")] if prompt else []))
    names = ("start long", "length long", "ids binary", "doc_tokens long", "loss_tokens long", "sequence_id long", "offset long")
    schema = StructType([StructField("doc_id", rows.schema["doc_id"].dataType)])
    for name, kind in map(str.split, names):
        schema = schema.add(name, kind)
    return rows.mapInArrow(run, schema)
