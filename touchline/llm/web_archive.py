"""Web archives (WARC) with a capture index of two levels.

Pages are written as one compressed record each; a page whose content was
already captured becomes a short revisit record that refers to the first one.

The index lists captures by URL key: the host with its labels reversed, then the
path, so that a site's pages stand together. Sorted lines are compressed in
blocks, and a small directory keeps the first key and the place of every block.
A search goes through the directory by bisection, reads the blocks in question
and then only the records that it found.

Files are read and written from the workers with `pyarrow.fs`, so the folder can
be in any store that it knows (local or mounted, HDFS, S3, Google Cloud). A task
that runs again writes new files; only those of tasks that ended well are listed.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, islice
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Captures per compressed block of the index.
BLOCK = 2_000
#: Neighbouring records are read together up to this many bytes.
RANGE_BYTES = 8_000_000
#: Bytes of a file whose records one task reads.
SPLIT_BYTES = 64_000_000
#: Bytes of content in a batch that a task hands back.
BATCH_BYTES = 16_000_000

RECORD_SCHEMA = (
    "url string, id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def url_key(url: str) -> Column:
    """Sort key of a URL: reversed host, a bracket, then the rest; scheme, port and fragment don't count. Null gives ''."""
    parts = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    key = F.when(F.col(url).rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))).otherwise(F.col(url))
    return F.coalesce(key, F.lit(""))


class _File:
    """A new file of a folder, to which compressed members are appended."""

    def __init__(self, folder: str, ending: str):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.name, self.size = f"{uuid4().hex}{ending}", 0
        self.out = files.open_output_stream(f"{path}/{self.name}", compression=None)

    def add(self, data: bytes) -> tuple[int, int]:
        """Append one member; returns its offset and length."""
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.size += len(member)
        return self.size - len(member), len(member)


def _record(url: str | None, page: str | None, payload: bytes, digest: str, first: str | None) -> bytes:
    """One WARC record; with `first`, a revisit of the page of that id."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    name = lambda value: f"<urn:page:{quote(value or '', safe='')}>"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {name(page)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%~''')}")
    if first is not None:
        lines += [f"WARC-Refers-To: {name(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """The fields of RECORD_SCHEMA; a response whose content doesn't fit its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: unquote(name.removeprefix("<urn:page:").removesuffix(">")) or None
    refers_to = page(fields["WARC-Refers-To"]) if kind == "revisit" else None
    return fields.get("WARC-Target-URI"), page(fields["WARC-Record-ID"]), kind, refers_to, size, digest, None if kind == "revisit" else payload


def write_archive(
    pages: DataFrame, folder: str, *, id_col: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0
) -> None:
    """Write every page as a record under `folder`, and index the records. The folder must be new.

    Of pages with equal content of `least_bytes` or more, the one with the smallest
    id is a response and the others revisit it. Pages without id are never referred
    to, but revisit one with an id. Null content counts as empty, and a null URL is found under the
    key ''. Repeated rows get a record each; if they share the smallest id, all
    are responses. An empty table gives an empty archive. Other columns are left out.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    # Only content that stands on several pages needs a reference.
    same = rows.where((F.length("payload") >= least_bytes)).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    marked = rows.join(same.where("n > 1").select("digest", "first"), "digest", "left")
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first").cast("string"))
    marked = marked.select(url_key("url").alias("key"), "url", F.col("id").cast("string").alias("id"), "payload", "digest", refers_to.alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            file = file or _File(f"{folder}/records", ".warc.gz")
            places = []
            for address, page, content, digest, first in zip(*(batch.column(i).to_pylist() for i in range(1, 6))):
                places.append(file.add(_record(address, page, content, b32encode(digest).decode(), first)))
            offsets, lengths = ([place[i] for place in places] for i in (0, 1))
            columns = [batch.column(0), pa.array([file.name] * len(places), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "file", "offset", "length"])
        if file:
            file.out.close()

    marked.mapInArrow(write, "key string, file string, offset long, length long").write.parquet(f"{folder}/captures")
    write_index(pages.sparkSession.read.parquet(f"{folder}/captures"), folder)


def write_index(captures: DataFrame, folder: str) -> None:
    """Sort captures (key, file, offset, length) into compressed blocks, with a directory for each task's blocks."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        file, blocks, last = None, [], ""
        while block := list(islice(lines, BLOCK)):
            file = file or _File(f"{folder}/index", ".blocks")
            blocks.append((block[0][0], *file.add("\n".join(map(json.dumps, block)).encode())))
            last = block[-1][0]
        if file:
            file.out.close()
            directory = _File(f"{folder}/index", ".directory")
            directory.add(json.dumps(blocks).encode())
            directory.out.close()
            names = [[blocks[0][0]], [last], [file.name], [directory.name]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in names], names=["first", "last", "blocks", "directory"])

    order = ("key", "file", "offset")
    ranges = captures.select("key", "file", "offset", "length").repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.mapInArrow(write, "first string, last string, blocks string, directory string").write.parquet(f"{folder}/parts")


def find_captures(keys: DataFrame, folder: str) -> DataFrame:
    """(key, file, offset, length) of every capture whose URL key is among `keys`, a table with that one column.

    Repeated keys are searched once. Workers hold the list of index parts, which has one row for each
    task that wrote the index; a task searches the directory and the blocks of one part at a time.
    """
    spark = keys.sparkSession
    parts = spark.read.parquet(f"{folder}/parts").orderBy("first", "last").collect()
    firsts, lasts = [part["first"] for part in parts], [part["last"] for part in parts]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                part = bisect_left(lasts, key)
                while part < len(parts) and firsts[part] <= key:
                    found.append((part, key))
                    part += 1
            columns = [pa.array([row[0] for row in found], pa.int32()), pa.array([row[1] for row in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(f"{folder}/index")
        wanted = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for number, rows in groupby(wanted, lambda row: row[0]):
            with files.open_input_stream(f"{root}/{parts[number]['directory']}", compression="gzip") as stream:
                blocks = json.loads(stream.read())
            starts = [block[0] for block in blocks]
            with files.open_input_file(f"{root}/{parts[number]['blocks']}") as data:
                at, lines, keys = -1, [], []
                for _, key in rows:
                    block, found = max(0, bisect_left(starts, key) - 1), []
                    while block < len(blocks) and starts[block] <= key:
                        if block != at:
                            packed = data.read_at(blocks[block][2], blocks[block][1])
                            lines = [json.loads(line) for line in zlib.decompress(packed, 31).decode().split("\n")]
                            at, keys = block, [line[0] for line in lines]
                        line = bisect_left(keys, key)
                        while line < len(lines) and keys[line] == key:
                            found.append(lines[line])
                            line += 1
                        block += 1
                    if found:
                        types = (pa.string(), pa.string(), pa.int64(), pa.int64())
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names=["key", "file", "offset", "length"])

    chosen = keys.toDF("key").where("key IS NOT NULL").distinct().mapInArrow(choose, "part int, key string")
    return chosen.repartition("part").sortWithinPartitions("part", "key").mapInArrow(search, "key string, file string, offset long, length long")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records of `captures`, as in RECORD_SCHEMA.

    Revisits have no payload, but the size and digest of the page's whole content.
    Records are read by their byte ranges in file order, neighbours together.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(f"{folder}/records")
        wanted = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        records, size = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            text, number = pa.string(), pa.int64()
            types = (text, text, text, text, number, text, pa.binary())
            names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

        for name, rows in groupby(wanted, lambda row: row[0]):
            with files.open_input_file(f"{root}/{name}") as data:
                for ranges in _neighbours(rows):
                    start, end = ranges[0][0], sum(ranges[-1])
                    packed = data.read_at(end - start, start)
                    for offset, length in ranges:
                        records.append(_parse(zlib.decompress(packed[offset - start : offset - start + length], 31)))
                        size += len(records[-1][-1] or b"") + 200
                        if size > BATCH_BYTES:
                            yield batch_of(records)
                            records, size = [], 0
        if records:
            yield batch_of(records)

    places = captures.select("file", "offset", "length", F.floor(F.col("offset") / SPLIT_BYTES).alias("split"))
    ordered = places.repartition("file", "split").sortWithinPartitions("file", "offset")
    return ordered.select("file", "offset", "length").mapInArrow(read, RECORD_SCHEMA)


def _neighbours(rows: Iterator[tuple]) -> Iterator[list[tuple[int, int]]]:
    """Groups of (offset, length) that lie side by side, of RANGE_BYTES or a little more."""
    group: list[tuple[int, int]] = []
    for _, offset, length in rows:
        if group and (offset != sum(group[-1]) or offset - group[0][0] > RANGE_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_archive(spark: SparkSession, folder: str, urls: DataFrame | None = None) -> DataFrame:
    """Records of the archive at `folder`: those captured under the URLs of `urls` (a table with a column url), or all."""
    if urls is None:
        return read_records(spark.read.parquet(f"{folder}/captures"), folder)
    return read_records(find_captures(urls.select(url_key("url")), folder), folder)
