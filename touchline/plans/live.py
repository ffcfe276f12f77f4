"""Streaming jobs over a topic dump: each drains the topic to the end and returns its final result.

The topic is read with the file source (Kafka in production, see
`touchline.sources.feed.read_kafka_stream`); runs use a fresh folder under
the shared folder for their checkpoint, archive and result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.ml import outcome_model
from touchline.operators import catalogue, features
from touchline.operators.stats import dashboard_of_players
from touchline.ml.drift import feature_shifts
from touchline.ml.store import save_report
from touchline.plans.models import fit_outcome_model, fit_team_model, model_store, outcome_training_rows
from touchline.plans.tables import Tables
from touchline.sources.feed import decode_events, read_feed_stream
from touchline.sources.tables import table_path
from touchline.schema import FEATURE_NAMES
from touchline.session import run_dir, shared_dir
from touchline.streaming import closing, live, ordering
from touchline.sources.tables import read_history
from touchline.streaming.archive import LiveJob, ingest_tag, read_archive, seed_archive, start_live_job
from touchline.streaming.live import changelog_writer, read_changelog
from touchline.streaming.totals import seed_totals
from touchline.streaming.windows import read_window_tables, window_tables_sink

# Files of the topic folder read per micro-batch: bounds a batch when the topic
# dump is a large folder of files (with Kafka, cap offsets per trigger instead).
FILES_PER_TRIGGER = 64


def _decoded_stream(spark: SparkSession, root: str) -> DataFrame:
    messages = read_feed_stream(spark, table_path(root, "feed_messages"), FILES_PER_TRIGGER)
    return decode_events(messages, keep=("partition", "offset"))


def _delivered_stream(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages with their delivery time and raw value."""
    messages = read_feed_stream(spark, table_path(root, "feed_messages"), FILES_PER_TRIGGER)
    return decode_events(messages.withColumnRenamed("timestamp", "delivered_at"), keep=("partition", "offset", "delivered_at", "value"))


def _run_stateful(spark: SparkSession, aggregated: DataFrame, name: str) -> str:
    run = run_dir(spark, name)
    query = live.start_stateful(aggregated, f"{run}/state", f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    return f"{run}/state"


def stream_archive_events(spark: SparkSession, root: str) -> DataFrame:
    """Archive every topic message through the live job; the archive's final content."""
    run = run_dir(spark, "archive")
    checkpoint = f"{run}/checkpoint"
    job = LiveJob(
        archive_path=f"{run}/archive",
        tag=ingest_tag(spark, checkpoint),
        feed_sink=changelog_writer(f"{run}/feed"),
    )
    messages = read_feed_stream(spark, table_path(root, "feed_messages"), FILES_PER_TRIGGER)
    start_live_job(messages, job, checkpoint, available_now=True).awaitTermination()
    return read_archive(spark, job.archive_path)


def stream_window_tables_live(spark: SparkSession, root: str) -> DataFrame:
    """The five-minute window tables of the topic, kept up by the live job batch by batch."""
    run = run_dir(spark, "live-windows")
    checkpoint = f"{run}/checkpoint"
    job = LiveJob(
        archive_path=f"{run}/archive",
        tag=ingest_tag(spark, checkpoint),
        matches_sink=window_tables_sink(Tables(spark, root).kickoffs, f"{run}/tables"),
    )
    messages = read_feed_stream(spark, table_path(root, "feed_messages"), FILES_PER_TRIGGER)
    start_live_job(messages, job, checkpoint, available_now=True).awaitTermination()
    return read_window_tables(spark, f"{run}/tables")


def closed_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each five-minute window of the topic as published when it closed, beside the events that came too late for it."""
    run = run_dir(spark, "closed-windows")
    decoded, kickoffs = _delivered_stream(spark, root), Tables(spark, root).kickoffs
    closing.start_closing_windows(decoded, kickoffs, run, f"{run}/checkpoint", available_now=True).awaitTermination()
    return closing.read_window_closings(spark, run, f"{run}/checkpoint")


def live_ordered_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the topic: released in index order within its match, late or repeated."""
    run = run_dir(spark, "ordered-events")
    messages = _delivered_stream(spark, root).withColumn("value", F.col("value").cast("string"))
    ordering.start_ordering(messages, run, f"{run}/checkpoint", available_now=True).awaitTermination()
    return ordering.read_ordered_events(spark, run, f"{run}/checkpoint").drop("value")


def live_halftime_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each live match's result as foreseen from its first half.

    Trains the outcome model on the archive's first halves and scores the same
    features of the live matches. `label` is the real result, if known, and
    in_training tells whether the model has seen the match. The accuracy over
    the others goes to the model's reports.
    """
    t = Tables(spark, root)
    saved, _, trained_on = fit_outcome_model(spark, root)
    first_half = features.first_half_features(stream_archive_events(spark, root), t.sides)
    shown = ("match_id", "home_shots", "away_shots", "home_xg", "away_xg")
    predicted = outcome_model.predict(saved.load(), first_half, keys=shown)
    labels = catalogue.label_by_result(t.fixtures_latest).select("match_id", "label")
    seen = trained_on.select("match_id", F.lit(True).alias("seen"))
    found = predicted.join(labels, "match_id", "left").join(seen, "match_id", "left").select(
        "match_id",
        *[F.col(name).cast("double").alias(name) for name in shown[1:]],
        "label",
        F.coalesce("seen", F.lit(False)).alias("in_training"),
        "prediction",
        "p_home_win",
        "p_draw",
        "p_away_win",
    ).checkpoint()
    unseen = found.where("label IS NOT NULL AND NOT in_training")
    accuracy = F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    save_report(unseen.agg(F.count("match_id").alias("matches"), accuracy), model_store(spark, "outcome", root), "halftime")
    return found


def retrain_on_drift(spark: SparkSession, root: str) -> DataFrame:
    """Compare the live matches' first halves with those of the training matches, and retrain if a feature drifted.

    The new model learns from both and becomes the newest; otherwise the saved one stays.
    """
    shared_dir(spark)
    t = Tables(spark, root)
    trained = outcome_training_rows(spark, root).checkpoint()
    live_halves = features.first_half_features(stream_archive_events(spark, root), t.sides)
    new = live_halves.join(trained.select("match_id"), "match_id", "left_anti").checkpoint()
    shifts = feature_shifts(trained, new, FEATURE_NAMES).checkpoint()
    retrained = not shifts.where("drifted").isEmpty()
    if retrained:
        matches = trained.select("match_id", *FEATURE_NAMES).unionByName(new.select("match_id", *FEATURE_NAMES))
        fit_outcome_model(spark, root, rows=outcome_model.training_rows(matches, catalogue.label_by_result(t.fixtures_latest)))
    return shifts.withColumn("retrained", F.lit(retrained))


def _cumulative_run(spark: SparkSession, root: str, with_model: bool) -> str:
    """Adopt the archive into the live layout (partitioned by match), then run the live job over the topic."""
    run = run_dir(spark, "cumulative")
    checkpoint = f"{run}/checkpoint"
    history = read_history(spark, table_path(root, "event_history"))
    seed_archive(history, f"{run}/archive")
    seed_totals(history, f"{run}/totals")
    store = None
    if with_model:
        store = model_store(spark, "team", root)
        fit_team_model(spark, root, store)
    job = LiveJob(
        archive_path=f"{run}/archive",
        tag=ingest_tag(spark, checkpoint),
        totals_path=f"{run}/totals",
        cumulative_sink=None if with_model else changelog_writer(f"{run}/result"),
        predictions_sink=changelog_writer(f"{run}/result") if with_model else None,
        model_store=store,
    )
    messages = read_feed_stream(spark, table_path(root, "feed_messages"), FILES_PER_TRIGGER)
    start_live_job(messages, job, checkpoint, available_now=True).awaitTermination()
    return f"{run}/result"


def stream_cumulative_match_stats(spark: SparkSession, root: str) -> DataFrame:
    """Match-to-date (match, team) statistics of every live match, archive included."""
    result = _cumulative_run(spark, root, with_model=False)
    return read_changelog(
        spark, result, ["match_id", "team"], "match_id bigint, team string, avg_xg double, event_count bigint"
    )


def stream_match_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every live (match, team) scored after each batch by the team model trained on the archive."""
    result = _cumulative_run(spark, root, with_model=True)
    return read_changelog(
        spark,
        result,
        ["match_id", "team"],
        "match_id bigint, team string, avg_xg double, event_count bigint, prediction double, probability_1 double",
    ).select("match_id", "team", "avg_xg", "event_count", "prediction", "probability_1")


def stream_batch_team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-team statistics over the whole live feed, updated every micro-batch."""
    state = _run_stateful(spark, live.team_stats_stream(_decoded_stream(spark, root)), "team-stats")
    return read_changelog(spark, state, ["team"])


def stream_match_state(spark: SparkSession, root: str) -> DataFrame:
    """Running (match, team) statistics over the live feed alone."""
    state = _run_stateful(spark, live.match_state_stream(_decoded_stream(spark, root)), "match-state")
    return read_changelog(spark, state, ["match_id", "team"])


def live_shot_rate_alerts(spark: SparkSession, root: str, threshold: float = 0.15) -> DataFrame:
    """Live matches whose shot share is above the threshold at the end of the stream."""
    state = _run_stateful(spark, live.shot_rate_stream(_decoded_stream(spark, root)), "shot-rate")
    return read_changelog(spark, state, ["match_id"]).where(F.col("shot_rate") > F.lit(threshold))


def live_big_chance_alerts(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Per live match, the highest-xG shot above the threshold."""
    state = _run_stateful(spark, live.big_chance_stream(_decoded_stream(spark, root), threshold), "big-chance")
    return read_changelog(
        spark,
        state,
        ["match_id"],
        "match_id bigint, index int, id string, team string, player string, xg double",
    )


def live_dashboard_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-team dashboard figures over the live feed."""
    state = _run_stateful(spark, live.player_totals_stream(_decoded_stream(spark, root)), "dashboard")
    return dashboard_of_players(read_changelog(spark, state, ["team", "player"]))


def live_players_active_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active players per team over the live feed."""
    state = _run_stateful(spark, live.players_active_approx_stream(_decoded_stream(spark, root)), "players")
    return read_changelog(spark, state, ["team"])
