"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Maps the UTF-8 bytes of a text to itself with A-Z in lower case; other letters stay.
LOWER_ASCII = bytes(range(256)).lower()
#: Texts of a batch that are copied out of it at a time.
COPIED = 200


def free_name(name: str, frame: DataFrame) -> str:
    """`name`, or a longer one if the frame already has such a column."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty.

    A batch can hold thousands of long texts, so only a few are copied at once.
    """
    for first in range(0, len(texts), COPIED):
        for value in texts.slice(first, COPIED).cast(pa.binary()).to_pylist():
            yield value or b""


def written(rows: DataFrame, path: str) -> DataFrame:
    """The rows, written as a table. Unlike a checkpoint it is compressed."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)
