import gzip
import hashlib
import random
from base64 import b32encode
from collections import Counter
from pathlib import Path

import pytest

from touchline.llm import web_archive
from touchline.llm.web_archive import read_archive, url_key, write_archive

SCHEMA = "page_id long, url string, html string, digest string"


def expected(rows, least=0):
    first = {}
    for page, _, html, _ in rows:
        if page is not None and len((html or "").encode()) >= least:
            first[html or ""] = min(page, first.get(html or "", page))
    out = Counter()
    for page, _, html, _ in rows:
        body = (html or "").encode()
        target = first.get(html or "", page)
        digest = b32encode(hashlib.sha1(body).digest()).decode()
        kind = ("response", None) if target == page else ("revisit", str(target))
        out[(None if page is None else str(page), *kind, len(body), digest)] += 1
    return out


def found(records):
    return Counter((row.id, row.record_type, row.refers_to, row.payload_bytes, row.payload_digest) for row in records)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    bodies = ["", "<p>é\r\n\r\nb</p>", "x" * 50_000, None, *(f"<b>{i}</b>" for i in range(40))]
    urls = [None, "", "not a url", "http://a.example.com/x?q=ä b#top", "HTTPS://user@A.example.com:8443/x?q=ä b", "http://example.com"]
    urls += [f"http://{host}.example.org/{i}" for host in "abc" for i in range(20)] + ["http://hot.example.org/"] * 60
    pages = [(i, rng.choice(urls), rng.choice(bodies), "clash") for i in range(300)]
    return pages + pages[7:9] + [(None, "http://example.com", "<b>3</b>", ""), (None, None, "alone", "")]


@pytest.mark.parametrize("block, least", [(2000, 0), (3, 20)])
def test_every_page_comes_back_by_its_url(spark, scratch, monkeypatch, rows, block, least):
    monkeypatch.setattr(web_archive, "BLOCK", block)
    monkeypatch.setattr(web_archive, "RANGE_BYTES", 1000)
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    write_archive(pages, scratch + "/a", least_bytes=least)
    records = read_archive(spark, scratch + "/a", pages).collect()
    assert found(records) == expected(rows, least) == found(read_archive(spark, scratch + "/a").collect())
    html = {(str(page), (body or "").encode()) for page, _, body, _ in rows if page is not None}
    assert {(r.id, bytes(r.payload)) for r in records if r.id and r.record_type == "response"} <= html


def test_search_finds_only_what_was_asked_for(spark, scratch, rows):
    write_archive(spark.createDataFrame(rows, SCHEMA), scratch + "/a")
    asked = spark.createDataFrame([("http://hot.example.org/",), ("http://hot.example.org/",), ("http://absent.example.org/",)], "url string")
    got = read_archive(spark, scratch + "/a", asked).collect()
    assert sorted(int(r.id) for r in got) == sorted(page for page, url, _, _ in rows if url == "http://hot.example.org/")


def test_files_are_plain_warc(spark, scratch):
    write_archive(spark.createDataFrame([(1, "http://example.com/ü", "<p>hi</p>", "")], SCHEMA), scratch + "/a")
    [file] = Path(scratch, "a", "records").glob("*.warc.gz")
    head, http, body = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n")[:3]
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Target-URI: http://example.com/%C3%BC\r\n" in head
    assert f"Content-Length: {len(http) + 4 + len(body)}".encode() in head and body == b"<p>hi</p>"


def test_keys_put_a_site_together(spark):
    urls = ["http://www.Example.com/a/b?c=d#e", "https://example.com:80", "mailto:x", None]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r.key for r in frame.select(url_key("url").alias("key")).collect()] == ["com,example,www)/a/b?c=d", "com,example)", "mailto:x", ""]


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], SCHEMA)
    write_archive(pages, scratch + "/a")
    assert read_archive(spark, scratch + "/a", pages).collect() == []
