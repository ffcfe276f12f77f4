"""Streaming jobs end with the same rows as the batch operators over the same messages."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from touchline.operators import alerts, stats
from touchline.plans import live
from touchline.schema import ARCHIVE_COLUMNS
from touchline.sources.feed import decode_events, read_feed_stream
from touchline.sources.tables import read_feed
from touchline.streaming import live as live_streams
from touchline.streaming.archive import LiveJob, archive_batch, ingest_tag, read_archive, start_live_job


def topic_files(spark, data_dir, scratch, per_file):
    """The topic dump copied into files of at most `per_file` messages, so a stream takes several batches."""
    out = f"{scratch}/topic"
    read_feed(spark, f"{data_dir}/sf0.01/feed_messages.parquet").write.option("maxRecordsPerFile", per_file).parquet(out)
    return out


def decoded_batch(spark, data_dir, folder="sf0.01"):
    return decode_events(read_feed(spark, f"{data_dir}/{folder}/feed_messages.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_stream_equals_batch_decode(spark, data_dir, folder):
    archived = live.stream_archive_events(spark, f"{data_dir}/{folder}")
    assert_same_rows(archived.collect(), decoded_batch(spark, data_dir, folder).collect())


def test_retried_batch_does_not_duplicate(spark, data_dir, scratch):
    batch = decoded_batch(spark, data_dir).limit(300)
    archive = f"{scratch}/archive"
    archive_batch(batch, 7, archive, "t")
    archive_batch(batch, 7, archive, "t")
    archive_batch(batch.limit(10), 8, archive, "t")
    assert read_archive(spark, archive).count() == 310


def test_batch_with_just_the_archive_columns_is_written_as_it_is(spark, data_dir, scratch, monkeypatch):
    batch = decoded_batch(spark, data_dir).limit(20).localCheckpoint()
    other = batch.select(F.lit("x").alias("reason"), *reversed(batch.columns))
    selected = []
    select = type(batch).select
    with monkeypatch.context() as patch:
        patch.setattr(type(batch), "select", lambda df, *columns: selected.append(df) or select(df, *columns))
        archive_batch(batch, 0, f"{scratch}/same", "t")
        assert not selected
        archive_batch(other, 0, f"{scratch}/other", "t")
        assert selected == [other]
    for name in ("same", "other"):
        assert_same_rows(read_archive(spark, f"{scratch}/{name}").collect(), batch.collect())


def test_restart_after_failure_mid_batch(spark, data_dir, scratch):
    topic = topic_files(spark, data_dir, scratch, 700)
    checkpoint = f"{scratch}/checkpoint"
    job = LiveJob(archive_path=f"{scratch}/archive", tag=ingest_tag(spark, checkpoint))

    def failing(batch, epoch_id):
        if epoch_id == 2:
            archive_batch(batch.where(F.col("offset") % 3 == 0), epoch_id, job.archive_path, job.tag)
            raise RuntimeError("stopped part-way through a batch")
        job(batch, epoch_id)

    first = start_live_job(read_feed_stream(spark, topic, 1), failing, checkpoint, available_now=True)
    try:
        first.awaitTermination()
    except StreamingQueryException:
        pass
    assert ingest_tag(spark, checkpoint) == job.tag
    start_live_job(read_feed_stream(spark, topic, 1), job, checkpoint, available_now=True).awaitTermination()
    assert_same_rows(read_archive(spark, job.archive_path).collect(), decoded_batch(spark, data_dir).collect())


def test_capped_batches_never_exceed_the_cap(spark, data_dir, scratch):
    topic = topic_files(spark, data_dir, scratch, 400)
    sizes = []

    def count(batch, epoch_id):
        sizes.append(batch.count())

    query = start_live_job(read_feed_stream(spark, topic, 1), count, f"{scratch}/cp", available_now=True)
    query.awaitTermination()
    assert max(sizes) <= 400 and sum(sizes) == 4813 and len(sizes) > 1


def run_stateful(spark, aggregated, scratch, keys):
    query = live_streams.start_stateful(aggregated, f"{scratch}/state", f"{scratch}/cp", available_now=True)
    query.awaitTermination()
    return live_streams.read_changelog(spark, f"{scratch}/state", keys)


def stream_of(spark, data_dir, scratch):
    topic = topic_files(spark, data_dir, scratch, 900)
    return decode_events(read_feed_stream(spark, topic, 1))


def test_team_stats_stream_equals_batch(spark, data_dir, scratch):
    result = run_stateful(spark, live_streams.team_stats_stream(stream_of(spark, data_dir, scratch)), scratch, ["team"])
    expected = stats.team_stats(decoded_batch(spark, data_dir))
    assert_same_rows(result.select(*expected.columns).collect(), expected.collect())


def test_match_state_stream_equals_batch(spark, data_dir, scratch):
    result = run_stateful(
        spark, live_streams.match_state_stream(stream_of(spark, data_dir, scratch)), scratch, ["match_id", "team"]
    )
    expected = stats.match_team_stats(decoded_batch(spark, data_dir).where("match_id IS NOT NULL"))
    assert_same_rows(result.select(*expected.columns).collect(), expected.collect())


def test_dashboard_stream_equals_batch(spark, data_dir, scratch):
    players = live_streams.player_totals_stream(stream_of(spark, data_dir, scratch))
    result = stats.dashboard_of_players(run_stateful(spark, players, scratch, ["team", "player"]))
    expected = stats.dashboard_stats(decoded_batch(spark, data_dir))
    assert_same_rows(result.select(*expected.columns).collect(), expected.collect())


def test_alert_streams_equal_batch(spark, data_dir, scratch):
    decoded = stream_of(spark, data_dir, scratch)
    rates = run_stateful(spark, live_streams.shot_rate_stream(decoded), f"{scratch}/r", ["match_id"])
    expected = alerts.shot_rate_alerts(decoded_batch(spark, data_dir), threshold=0.0)
    assert_same_rows(rates.select(*expected.columns).collect(), expected.collect())
    chances = run_stateful(spark, live_streams.big_chance_stream(decoded, 0.5), f"{scratch}/c", ["match_id"])
    expected = alerts.big_chance_alerts(decoded_batch(spark, data_dir), threshold=0.5)
    assert_same_rows(chances.select(*expected.columns).collect(), expected.collect())


def test_players_approx_within_error(spark, data_dir):
    approx = {r.team: r.players_active_approx for r in live.live_players_active_approx(spark, f"{data_dir}/sf0.1").collect()}
    exact = {
        r.team: r.n
        for r in decode_events(read_feed(spark, f"{data_dir}/sf0.1/feed_messages.parquet"))
        .groupBy("team")
        .agg(F.count_distinct("player").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    errors = [abs(approx[t] - n) / n if n else float(approx[t] != 0) for t, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_cumulative_stats_include_archive(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    result = live.stream_cumulative_match_stats(spark, root)
    history = spark.read.parquet(f"{root}/event_history.parquet").select(*ARCHIVE_COLUMNS)
    feed = decoded_batch(spark, data_dir).select(*ARCHIVE_COLUMNS)
    ids = feed.where("match_id IS NOT NULL").select("match_id").distinct()
    expected = stats.match_team_stats(history.unionByName(feed).join(ids, "match_id", "left_semi"))
    assert_same_rows(result.select(*expected.columns).collect(), expected.collect())


def test_live_predictions_follow_the_rule(spark, data_dir):
    rows = live.stream_match_predictions(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    agree = sum(r.prediction == (1.0 if r.avg_xg > 0.1 else 0.0) for r in rows)
    assert agree >= 0.95 * len(rows)


def test_changelog_compaction_keeps_current_rows(spark, data_dir, scratch):
    state = run_stateful(spark, live_streams.match_state_stream(stream_of(spark, data_dir, scratch)), scratch, ["match_id", "team"])
    compacted = live_streams.compact_changelog(spark, f"{scratch}/state", ["match_id", "team"], f"{scratch}/compacted")
    assert_same_rows(compacted.select(*state.columns).collect(), state.collect())


def test_stateful_stream_survives_restart(spark, data_dir, scratch):
    feed = read_feed(spark, f"{data_dir}/sf0.01/feed_messages.parquet")
    topic = f"{scratch}/topic"
    feed.where(F.col("partition") < 3).write.parquet(f"{topic}/part-a")
    decoded = decode_events(spark.readStream.schema(feed.schema).parquet(f"{topic}/*"))
    aggregated = live_streams.match_state_stream(decoded)
    live_streams.start_stateful(aggregated, f"{scratch}/state", f"{scratch}/cp", available_now=True).awaitTermination()
    feed.where(F.col("partition") >= 3).write.parquet(f"{topic}/part-b")
    decoded = decode_events(spark.readStream.schema(feed.schema).parquet(f"{topic}/*"))
    aggregated = live_streams.match_state_stream(decoded)
    live_streams.start_stateful(aggregated, f"{scratch}/state", f"{scratch}/cp", available_now=True).awaitTermination()
    result = live_streams.read_changelog(spark, f"{scratch}/state", ["match_id", "team"])
    expected = stats.match_team_stats(decoded_batch(spark, data_dir).where("match_id IS NOT NULL"))
    assert_same_rows(result.select(*expected.columns).collect(), expected.collect())


def test_archive_jobs_run_over_the_live_layout(spark, data_dir, scratch):
    from touchline.plans import reports
    from touchline.streaming.archive import seed_archive
    from touchline.sources.tables import read_history

    root = f"{data_dir}/sf0.01"
    folder = f"{scratch}/tables"
    seed_archive(read_history(spark, f"{root}/event_history.parquet"), f"{folder}/event_history.parquet")
    expected = reports.team_stats(spark, root)
    assert_same_rows(reports.team_stats(spark, folder).collect(), expected.collect())


def test_empty_batch_passes_through_the_live_job(spark, data_dir, scratch):
    from touchline.streaming.archive import ARCHIVE_STREAM_SCHEMA

    seen = []

    def record(df, epoch_id):
        seen.append((epoch_id, df.count()))

    job = LiveJob(
        archive_path=f"{scratch}/archive",
        tag="t",
        feed_sink=record,
        stats_sink=record,
        cumulative_sink=record,
        predictions_sink=record,
        model_store=f"{scratch}/no-models",
    )
    job(spark.createDataFrame([], ARCHIVE_STREAM_SCHEMA), 3)
    assert seen == [(3, 0), (3, 0), (3, 0)]
    assert read_archive(spark, job.archive_path).count() == 0


def test_batch_is_cached_only_for_several_readers(spark, monkeypatch):
    from touchline.streaming import archive

    cached = []
    monkeypatch.setattr(archive, "archive_batch", lambda batch, *rest: cached.append(batch.storageLevel.useMemory))
    batch = spark.createDataFrame([(0, 1)], "partition int, offset long")
    LiveJob(archive_path="unused", tag="t")(batch, 0)
    LiveJob(archive_path="unused", tag="t", quarantine_sink=lambda df, e: None)(
        batch.selectExpr("*", "'' AS value", "'unparsable' AS reason"), 1
    )
    assert cached == [False, True]


def test_processing_time_trigger_paces_capped_batches(spark, data_dir, scratch):
    import time
    from datetime import datetime
    topic = topic_files(spark, data_dir, scratch, 1000)
    sizes = []
    query = start_live_job(
        read_feed_stream(spark, topic, 1), lambda df, e: sizes.append(df.count()), f"{scratch}/cp", processing_time="2 seconds"
    )
    deadline = time.time() + 60
    while sum(sizes) < 4813 and time.time() < deadline:
        time.sleep(0.5)
    progress = [p for p in query.recentProgress if p["numInputRows"] > 0]
    query.stop()
    assert sum(sizes) == 4813 and max(sizes) <= 1000
    starts = [datetime.fromisoformat(p["timestamp"].replace("Z", "+00:00")) for p in progress]
    # Paced by the 2-second trigger, not back to back; a batch after an overrun may start at once.
    assert len(starts) >= 4
    assert (starts[-1] - starts[0]).total_seconds() >= 2 * (len(starts) - 2)
