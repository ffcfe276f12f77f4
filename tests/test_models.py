"""Model jobs: training, versioned saving, reloading, scoring and the retraining gate."""

import datetime

import pytest
from pyspark.sql import functions as F

from touchline.ml import outcome_model
from touchline.ml.store import latest_model
from touchline.plans import models
from touchline.schema import FEATURE_NAMES, OUTCOME_CLASSES


def test_team_model_learns_the_rule(spark, data_dir):
    result = models.train_team_model(spark, f"{data_dir}/sf0.1").collect()
    agree = sum(r.prediction == r.label for r in result)
    assert agree >= 0.95 * len(result)
    assert all(0.0 <= r.probability_1 <= 1.0 for r in result)


def test_empty_archive_trains_nothing(spark, scratch):
    empty = f"{scratch}/empty"
    spark.createDataFrame([], "id string").write.parquet(f"{empty}/event_history.parquet")
    assert models.train_team_model(spark, empty).count() == 0
    absent = f"{scratch}/absent"
    assert models.train_team_model(spark, absent).count() == 0


@pytest.mark.parametrize("min_events, expected", [(10**9, False), (0, True)])
def test_retrain_gate(spark, data_dir, min_events, expected):
    root = f"{data_dir}/sf0.001"
    store = models.model_store(spark, "team", root)
    before = latest_model(spark, store)
    row = models.retrain_if_ready(spark, root, min_events=min_events).collect()[0]
    after = latest_model(spark, store)
    assert row.retrained is expected and row.events == 766
    changed = (before is None) != (after is None) or (before and after and before.version != after.version)
    assert bool(changed) is expected


def test_outcome_model_bundle_and_predictions(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    trained = models.train_outcome_model(spark, root)
    rows = trained.collect()
    assert rows and all(abs(r.p_home_win + r.p_draw + r.p_away_win - 1) < 1e-6 for r in rows)
    labels = [r.label for r in rows]
    majority = max(labels.count(c) for c in set(labels)) / len(labels)
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    assert accuracy >= majority
    bundle = models.model_bundle(spark, root).collect()[0]
    assert bundle.classes == OUTCOME_CLASSES and bundle.features == FEATURE_NAMES
    assert "RandomForest" in bundle.model_type
    importance = models.feature_importance(spark, root).collect()
    assert len(importance) == 16 and abs(sum(r.importance for r in importance) - 1) < 1e-6
    assert [r["rank"] for r in importance] == list(range(1, 17))


def test_latest_windows_are_scored_by_their_own_model(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    models.fit_outcome_model(spark, root)
    scored = {r.match_id: r for r in models.train_and_score(spark, root).collect()}
    models.fit_outcome_model(spark, root)  # a newer model of first halves changes nothing
    predicted = models.predict_outcome(spark, root).collect()
    assert len(predicted) == len(scored) > 0
    for r in predicted:
        other = scored[r.match_id]
        assert r.prediction == other.prediction and abs(sum(r.probabilities.values()) - 1) < 1e-6
        assert r.probabilities == {"home_win": other.p_home_win, "draw": other.p_draw, "away_win": other.p_away_win}
        assert r.probabilities[r.prediction] == max(r.probabilities.values())
    labels = {r.match_id: r.label for r in models.outcome_training_rows(spark, root).collect()}
    played = [(labels[i], r.prediction) for i, r in scored.items() if i in labels]
    common = max(sum(label == c for label, _ in played) for c in OUTCOME_CLASSES)
    assert sum(a == b for a, b in played) >= common - 0.05 * len(played)


def test_outcome_report_names(spark, data_dir):
    report = models.train_and_report(spark, f"{data_dir}/sf0.01").collect()
    assert report and all(r.label.endswith(" Win") or r.label == "Draw" for r in report)
    per_match = {}
    for r in report:
        per_match.setdefault(r.match_id, []).append(r)
    assert all(sum(x.is_prediction for x in rows) == 1 for rows in per_match.values())


def test_scaled_features_match_sample_statistics(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scaled = models.scale_features(spark, root)
    from touchline.operators import catalogue, features
    from touchline.plans.tables import Tables

    t = Tables(spark, root)
    first = features.first_half_features(t.history, t.fixtures_latest)
    played = first.join(catalogue.label_by_result(t.fixtures_latest).select("match_id"), "match_id", "left_semi")
    st = played.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURE_NAMES], *[F.stddev_samp(c).alias(f"s_{c}") for c in FEATURE_NAMES]).collect()[0]
    raw = {r.match_id: r for r in first.collect()}
    for r in scaled.collect():
        for c in FEATURE_NAMES:
            sd = st[f"s_{c}"]
            want = 0.0 if not sd else (raw[r.match_id][c] - st[f"m_{c}"]) / sd
            assert abs(r[c] - want) < 1e-6


def test_label_metadata_keeps_three_classes(spark):
    df = spark.createDataFrame([(1, "draw", 1.0), (2, "draw", 1.0)], "match_id bigint, label string, weight double")
    labelled = df.select("*", outcome_model._label_index())
    meta = labelled.schema[outcome_model.LABEL_INDEX].metadata
    assert meta["ml_attr"]["vals"] == OUTCOME_CLASSES


def test_scoring_without_a_bundle_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        models.load_outcome_bundle(spark, f"{scratch}/no-models")
    for job in (models.predict_outcome, models.score_match_outcomes, models.feature_importance):
        with pytest.raises(FileNotFoundError):
            job(spark, scratch)
    assert models.model_bundle(spark, scratch).count() == 0


def test_backtest_learns_from_earlier_matches_only(spark):
    def tested(last_label):
        rows = []
        for i in range(24):
            season, label = i // 8, ("home_win", "away_win", "home_win", "draw")[i % 4]
            label = last_label if season == 2 else label
            rows.append((i, season, datetime.date(2020 + season, 1, 1 + i % 8), label, *[float((i * k) % 5) for k in range(1, 17)]))
        schema = "match_id long, season_id int, match_date date, label string, " + ", ".join(f"{n} double" for n in FEATURE_NAMES)
        result = outcome_model.backtest(spark.createDataFrame(rows, schema))
        return {r.match_id: r for r in result.collect()}, outcome_model.season_accuracy(result).orderBy("season_id").collect()

    found, accuracy = tested("draw")
    assert sorted(found) == list(range(8, 24))
    assert {(r.season_id, r.train_matches, r.baseline) for r in found.values()} == {(1, 8, "home_win"), (2, 16, "home_win")}
    assert all(abs(r.p_home_win + r.p_draw + r.p_away_win - 1) < 1e-6 for r in found.values())
    assert [(r.season_id, r.matches, r.baseline_accuracy) for r in accuracy] == [(1, 8, 0.5), (2, 8, 0.0)]
    other, _ = tested("away_win")
    assert all(other[i].prediction == found[i].prediction and other[i].p_draw == found[i].p_draw for i in found)
