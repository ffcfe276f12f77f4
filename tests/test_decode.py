"""Decoding rules for topic messages, and the quarantine of messages that are not clean events."""

from pyspark.sql import functions as F

from touchline.schema import ARCHIVE_COLUMNS
from touchline.sources.feed import classify_messages, decode_events

# Messages made up for the test: clean, mistyped, unparsable and odd ones.
MESSAGES = [
    (0, 1, '{"id": "a", "index": 3, "location": [60.0, 40.5], "duration": NaN, "match_id": 7, "team": "X"}'),
    (0, 2, '{"id": "b", "index": 12.0, "match_id": 7, "team": "X", "unknown": 1}'),
    (0, 3, '{"id": "c", "minute": "12", "match_id": 7}'),
    (0, 4, '{"id": "d", "index": 4, "match_id": 7, "team": "Real Ca\\u00f1ada "}'),
    (1, 1, '{"id": "e", "index": 5, "loca'),
    (1, 2, ""),
    (1, 3, '[{"id": "f"}]'),
    (1, 4, '{"id": "g", "under_pressure": "true", "tactics": {"formation": 442}, "match_id": 8}'),
    (1, 5, "{}"),
]


def messages(spark):
    rows = [(p, o, v.encode("utf-8")) for p, o, v in MESSAGES]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary")


def test_decoded_fields(spark):
    out = {(r.partition, r.offset): r for r in decode_events(messages(spark)).collect()}
    a = out[(0, 1)]
    assert a.id == "a" and a["index"] == 3 and a.location == "[60.0,40.5]" and a.match_id == 7
    assert a.duration != a.duration  # NaN stays NaN
    b = out[(0, 2)]
    assert b.id == "b" and b["index"] is None and b.team == "X"
    c = out[(0, 3)]
    assert c.minute is None and c.match_id == 7
    assert out[(0, 4)].team == "Real Cañada "  # text kept byte for byte
    for key in [(1, 1), (1, 2), (1, 3)]:
        assert all(out[key][c] is None for c in ARCHIVE_COLUMNS)
    g = out[(1, 4)]
    assert g.under_pressure is None and g.match_id == 8


def test_decoded_columns(spark):
    df = decode_events(messages(spark))
    assert df.columns == ["partition", "offset"] + ARCHIVE_COLUMNS
    assert dict(df.dtypes)["match_id"] == "bigint"


def test_quarantine_reasons(spark):
    classified = classify_messages(messages(spark)).where(F.col("reason").isNotNull())
    reasons = {(r.partition, r.offset): r.reason for r in classified.collect()}
    assert reasons == {
        (0, 2): "mistyped",
        (0, 3): "mistyped",
        (1, 1): "unparsable",
        (1, 2): "unparsable",
        (1, 3): "unparsable",
        (1, 4): "mistyped",
    }


def test_quarantine_query_splits_all_messages(spark, data_dir):
    from touchline.plans import topic
    from touchline.sources.tables import read_feed

    root = f"{data_dir}/sf0.01"
    bad = topic.decode_quarantine(spark, root)
    assert set(r.reason for r in bad.collect()) <= {"unparsable", "mistyped"}
    total = read_feed(spark, f"{root}/feed_messages.parquet").count()
    clean = classify_messages(read_feed(spark, f"{root}/feed_messages.parquet")).where(F.col("reason").isNull())
    assert clean.count() + bad.count() == total


def test_live_job_quarantine_sink(spark, data_dir, scratch):
    from touchline.sources.feed import read_feed_stream
    from touchline.streaming.archive import LiveJob, ingest_tag, read_archive, start_live_job
    from touchline.streaming.live import changelog_writer

    root = f"{data_dir}/sf0.01"
    checkpoint = f"{scratch}/cp"
    job = LiveJob(f"{scratch}/archive", ingest_tag(spark, checkpoint), quarantine_sink=changelog_writer(f"{scratch}/q"))
    messages = read_feed_stream(spark, f"{root}/feed_messages.parquet")
    start_live_job(messages, job, checkpoint, available_now=True, quarantine=True).awaitTermination()
    assert read_archive(spark, job.archive_path).count() == 4813
    from touchline.plans import topic

    expected = topic.decode_quarantine(spark, root).collect()
    got = spark.read.parquet(f"{scratch}/q").drop("batch").collect()
    assert sorted(got) == sorted(expected)
