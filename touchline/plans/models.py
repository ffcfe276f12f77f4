"""Model jobs: train, save, reload and apply the team and outcome forests.

Models live in versioned stores under the shared folder (spark.checkpoint.dir),
one store per model kind and data folder.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.ml import calibration, outcome_model, team_model
from touchline.ml.store import SavedModel, latest_model, save_model, save_report
from touchline.operators import catalogue, features, stats
from touchline.operators.form import FORM_FEATURES, form_features
from touchline.plans.reports import prematch_form
from touchline.plans.tables import Tables
from touchline.schema import FEATURE_NAMES, OUTCOME_CLASSES
from touchline.session import shared_dir

TEAM_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("avg_xg", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability_1", T.DoubleType()),
    ]
)

#: Kind of the outcome model that scores latest-window features.
LATEST_WINDOWS = "outcome-latest"
#: Kind of the outcome model that forecasts matches from both sides' form.
FORM = "outcome-form"


def model_store(spark: SparkSession, kind: str, root: str) -> str:
    """The store of model `kind` trained on the tables under `root`."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/models/{kind}-{tag}"


# --- team model ------------------------------------------------------------


def fit_team_model(spark: SparkSession, root: str, store: str | None = None) -> tuple[SavedModel, DataFrame] | None:
    """Train on the archive and publish a new version; None when the archive is absent or empty.

    The training rows (one per match and team) are materialized with a
    reliable checkpoint in the shared folder: the forest reads its input
    several times, and each read would otherwise rescan the archive.
    """
    shared_dir(spark)
    rows = team_model.training_rows(Tables(spark, root).history).checkpoint(eager=True)
    if rows.isEmpty():
        return None
    model = team_model.train(rows)
    saved = save_model(
        spark,
        store or model_store(spark, "team", root),
        model,
        team_model.TEAM_MODEL_TYPE,
        team_model.TEAM_CLASSES,
        team_model.TEAM_FEATURES,
    )
    return saved, rows


def train_team_model(spark: SparkSession, root: str) -> DataFrame:
    """Train, save and reload the team forest; every training row with its prediction."""
    fitted = fit_team_model(spark, root)
    if fitted is None:
        return spark.createDataFrame([], TEAM_RESULT_SCHEMA)
    saved, rows = fitted
    return team_model.score(saved.load(), rows)


def team_model_for(spark: SparkSession, root: str) -> PipelineModel:
    """The newest saved team model for `root`, trained first when none was saved."""
    store = model_store(spark, "team", root)
    saved = latest_model(spark, store)
    if saved is None:
        fitted = fit_team_model(spark, root, store)
        if fitted is None:
            raise RuntimeError("no team model and no archive to train one")
        saved = fitted[0]
    return saved.load()


def score_teams(spark: SparkSession, root: str) -> DataFrame:
    """Every archived (match, team) scored by the saved team model."""
    model = team_model_for(spark, root)
    scored = team_model.score(model, stats.match_team_stats(Tables(spark, root).history))
    return scored.select("match_id", "team", "prediction", "probability_1")


def retrain_if_ready(spark: SparkSession, root: str, min_events: int = 10000) -> DataFrame:
    """Retrain and replace the team model only when the archive holds more than `min_events` rows."""
    events = Tables(spark, root).history.count()
    retrained = events > min_events
    if retrained:
        fit_team_model(spark, root)
    return spark.createDataFrame([(events, retrained)], "events bigint, retrained boolean")


# --- outcome model ---------------------------------------------------------


def outcome_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """First-half features of played matches with their result label and balanced weight."""
    t = Tables(spark, root)
    first_half = features.first_half_features(t.history, t.sides)
    return outcome_model.training_rows(first_half, catalogue.label_by_result(t.fixtures_latest))


def fit_outcome_model(
    spark: SparkSession, root: str, rows: DataFrame | None = None
) -> tuple[SavedModel, PipelineModel, DataFrame]:
    """Train on first halves, those of the archive unless `rows` are given, and publish a new outcome bundle."""
    return _fit_and_save(spark, outcome_training_rows(spark, root) if rows is None else rows, model_store(spark, "outcome", root))


def fit_latest_outcome_model(spark: SparkSession, root: str) -> tuple[SavedModel, PipelineModel, DataFrame]:
    """Train on the latest-window features of played matches and publish a bundle beside that of first halves.

    A window of five minutes holds far smaller counts than a half, so such features need a model of their own.
    """
    t = Tables(spark, root)
    latest = features.align_features(features.match_features_latest(t.window_tables, t.sides))
    rows = outcome_model.training_rows(latest, catalogue.label_by_result(t.fixtures_latest))
    return _fit_and_save(spark, rows, model_store(spark, LATEST_WINDOWS, root))


def _fit_and_save(spark: SparkSession, rows: DataFrame, store: str) -> tuple[SavedModel, PipelineModel, DataFrame]:
    """The training rows (one per match) are checkpointed first, as the forest reads them several times."""
    shared_dir(spark)
    rows = rows.checkpoint(eager=True)
    model = outcome_model.train(rows)
    saved = save_model(
        spark,
        store,
        model,
        outcome_model.OUTCOME_MODEL_TYPE,
        OUTCOME_CLASSES,
        outcome_model.feature_order(model),
    )
    return saved, model, rows


def train_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the outcome bundle; every training match with label, prediction and probabilities."""
    _, model, rows = fit_outcome_model(spark, root)
    predicted = outcome_model.predict(model, rows, keys=("match_id", "label"))
    return predicted.select("match_id", "label", "prediction", "p_home_win", "p_draw", "p_away_win")


def backtest_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Each season's results as predicted from earlier matches alone; every season's accuracy goes to the model's reports."""
    shared_dir(spark)
    t = Tables(spark, root)
    labels = catalogue.label_by_result(t.fixtures_latest).select("match_id", "label")
    dates = t.fixtures_latest.select("match_id", "season_id", "match_date")
    matches = features.first_half_features(t.history, t.sides).join(labels, "match_id").join(dates, "match_id")
    tested = outcome_model.backtest(matches.checkpoint()).checkpoint()
    save_report(outcome_model.season_accuracy(tested), model_store(spark, "outcome", root), "backtest")
    return tested


def calibrate_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The backtest's probabilities, corrected by how earlier seasons' predictions turned out.

    Saves the correction learned from all seasons beside the outcome model, for matches to come, and reports the scores before and after.
    """
    dates = catalogue.fixtures_latest(Tables(spark, root).fixtures, ["match_date"])
    tested = backtest_outcome_model(spark, root).join(dates, "match_id").checkpoint()
    corrected = calibration.correct_seasons(tested).checkpoint()
    save_report(calibration.scores(corrected), model_store(spark, "outcome", root), "calibration")
    if not tested.isEmpty():
        model, store = calibration.fit_correction(tested), model_store(spark, "outcome-correction", root)
        save_model(spark, store, model, "IsotonicRegression", OUTCOME_CLASSES, calibration.RAW)
    names = ("home_win", "draw", "away_win")
    return corrected.select("match_id", "season_id", "label", *[f"raw_{n}" for n in names], *[f"p_{n}" for n in names])


def forecast_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Forecast every match without a result from both sides' form before the match day.

    The model is fitted on all matches with a result and saved as a bundle of its
    own. Classes aren't weighted, so that on average the probabilities equal the
    classes' shares. A trial fit on the earlier matches is tested on the later
    ones, and its accuracy goes to the model's reports.
    """
    shared_dir(spark)
    listed = Tables(spark, root).fixtures_latest
    labels = catalogue.label_by_result(listed).select("match_id", "label")
    form = form_features(prematch_form(spark, root)).checkpoint()
    played = form.join(labels, "match_id").join(listed.select("match_id", "match_date"), "match_id").checkpoint()
    if played.isEmpty():
        raise ValueError("no match with a result to learn from")
    store = model_store(spark, FORM, root)
    save_report(outcome_model.holdout_accuracy(played, FORM_FEATURES), store, "holdout")
    model = outcome_model.train(outcome_model.training_rows(form, labels), balanced=False, names=FORM_FEATURES)
    save_model(spark, store, model, outcome_model.OUTCOME_MODEL_TYPE, OUTCOME_CLASSES, outcome_model.feature_order(model))
    ahead = listed.select("match_id", "home_team", "away_team").join(labels, "match_id", "left_anti").join(form, "match_id")
    forecast = outcome_model.predict(model, ahead, keys=("match_id", "home_team", "away_team"))
    return forecast.select("match_id", "home_team", "away_team", "prediction", "p_home_win", "p_draw", "p_away_win")


def load_outcome_bundle(spark: SparkSession, store: str) -> SavedModel:
    """The newest saved outcome bundle in `store`; scoring without one is an error."""
    saved = latest_model(spark, store)
    if saved is None:
        raise FileNotFoundError(f"no outcome model saved in {store}")
    return saved


def outcome_bundle(spark: SparkSession, root: str) -> SavedModel:
    """The newest saved outcome bundle for `root`; an error when none was saved."""
    return load_outcome_bundle(spark, model_store(spark, "outcome", root))


def model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Metadata of the saved outcome bundle: model type, classes, save time, feature order; no row without one."""
    saved = latest_model(spark, model_store(spark, "outcome", root))
    return spark.createDataFrame(
        [(saved.model_type, sorted(saved.classes), saved.timestamp, saved.features)] if saved else [],
        "model_type string, classes array<string>, timestamp string, features array<string>",
    )


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each of the 16 features in the saved outcome forest."""
    return outcome_model.feature_importance(spark, outcome_bundle(spark, root).load())


def model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of training matches whose outcome the trained model predicts correctly."""
    trained = train_outcome_model(spark, root)
    return trained.agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("matches").cast("double")))


def _predict_latest(spark: SparkSession, root: str) -> DataFrame:
    """Every match's latest-window features scored by the newest saved model of such features."""
    saved = load_outcome_bundle(spark, model_store(spark, LATEST_WINDOWS, root))
    t = Tables(spark, root)
    latest = features.match_features_latest(t.window_tables, t.sides)
    return outcome_model.predict(saved.load(), features.align_features(latest, saved.features or FEATURE_NAMES))


def predict_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Every match's predicted outcome from its latest window features, with a class -> probability map."""
    return _predict_latest(spark, root).select("match_id", "prediction", "probabilities")


def score_match_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every match's predicted outcome with the three class probabilities as columns."""
    return _predict_latest(spark, root).select("match_id", "prediction", "p_home_win", "p_draw", "p_away_win")


def outcome_report(spark: SparkSession, root: str) -> DataFrame:
    """One readable line per (match, class): probability, '<team> Win' or 'Draw', predicted or not."""
    t = Tables(spark, root)
    predicted = predict_outcome(spark, root)
    sides = catalogue.assign_sides(t.history, t.sides)
    lines = predicted.join(sides, "match_id", "left").select(
        "match_id", "prediction", "home_team", "away_team", F.explode("probabilities").alias("outcome", "probability")
    )
    label = (
        F.when(F.col("outcome") == "home_win", F.concat(F.col("home_team"), F.lit(" Win")))
        .when(F.col("outcome") == "away_win", F.concat(F.col("away_team"), F.lit(" Win")))
        .when(F.col("outcome") == "draw", F.lit("Draw"))
        .otherwise(F.col("outcome"))
    )
    return lines.select(
        "match_id", "outcome", label.alias("label"), "probability", (F.col("outcome") == F.col("prediction")).alias("is_prediction")
    )


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """First-half features standardized with the mean and deviation of matches that have a result."""
    t = Tables(spark, root)
    # One row per match, read twice (fit, then scale): checkpointed rather than recomputed from the archive.
    shared_dir(spark)
    first_half = features.first_half_features(t.history, t.sides).checkpoint(eager=True)
    played = first_half.join(catalogue.label_by_result(t.fixtures_latest).select("match_id"), "match_id", "left_semi")
    return outcome_model.scale(outcome_model.scaler_fit(played), first_half)


# --- training and use in one run ---------------------------------------------


def train_and_describe(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the outcome model, then return its bundle's metadata."""
    fit_outcome_model(spark, root)
    return model_bundle(spark, root)


def train_and_rank_features(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the outcome model, then rank its features."""
    fit_outcome_model(spark, root)
    return feature_importance(spark, root)


def train_and_predict(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the outcome model of latest-window features, then predict every match."""
    fit_latest_outcome_model(spark, root)
    return predict_outcome(spark, root)


def train_and_score(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the outcome model of latest-window features, then score every match."""
    fit_latest_outcome_model(spark, root)
    return score_match_outcomes(spark, root)


def train_and_report(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the outcome model of latest-window features, then report every match in words."""
    fit_latest_outcome_model(spark, root)
    return outcome_report(spark, root)
