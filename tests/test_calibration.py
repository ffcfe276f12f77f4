"""Corrected probabilities and drift of features."""

import datetime

import numpy as np

from touchline.ml.calibration import correct_seasons, scores
from touchline.ml.drift import feature_shifts
from touchline.schema import OUTCOME_CLASSES

SCHEMA = "match_id long, season_id int, match_date date, label string, p_away_win double, p_draw double, p_home_win double"


def predictions(seed=1, last=None):
    """Made-up seasons whose predictions are far too sure of themselves."""
    rng, rows = np.random.default_rng(seed), []
    for i in range(1500):
        season, real = i // 500, rng.dirichlet([4, 3, 5])
        sure = real**3 / (real**3).sum()
        label = str(rng.choice(OUTCOME_CLASSES, p=real))
        rows.append((i, season, datetime.date(2020 + season, 1, 1 + i % 28), last if last and season == 2 else label, *map(float, sure)))
    return rows


def test_correction_helps_and_uses_earlier_seasons_only(spark):
    found = correct_seasons(spark.createDataFrame(predictions(), SCHEMA)).checkpoint()
    rows = {r.match_id: r for r in found.collect()}
    assert sorted(rows) == list(range(500, 1500))
    assert all(abs(r.p_home_win + r.p_draw + r.p_away_win - 1) < 1e-6 for r in rows.values())
    for season in scores(found).collect():
        assert season.brier_after < season.brier_before and season.log_loss_after < season.log_loss_before
    other = correct_seasons(spark.createDataFrame(predictions(last="draw"), SCHEMA)).collect()
    assert {r.match_id: r.p_draw for r in other} == {i: r.p_draw for i, r in rows.items()}


def test_nothing_to_learn_from(spark):
    first = spark.createDataFrame(predictions()[:40], SCHEMA)
    assert correct_seasons(first).collect() == [] and correct_seasons(first.limit(0)).collect() == []


def test_shift_is_exact_and_finds_planted_drift(spark):
    rng = np.random.default_rng(3)
    old = np.stack([rng.normal(size=400), rng.integers(0, 5, 400)], axis=1)
    new = np.stack([rng.normal(size=150) + 1.0, rng.integers(0, 5, 150)], axis=1)
    frame = lambda rows: spark.createDataFrame(rows.tolist(), "a double, b double")
    found = {r.feature: r for r in feature_shifts(frame(old), frame(new), ["a", "b"]).collect()}
    for at, name in enumerate("ab"):
        shares = [[np.mean(side[:, at] <= v) for v in np.concatenate([old, new])[:, at]] for side in (old, new)]
        assert abs(found[name].shift - np.abs(np.subtract(*shares)).max()) < 1e-12
        assert (found[name].trained_matches, found[name].new_matches) == (400, 150)
    assert found["a"].drifted and not found["b"].drifted
    assert not any(r.drifted or r.shift for r in feature_shifts(frame(old), frame(old), ["a", "b"]).collect())
    for trained, fresh in ((frame(old), frame(new).limit(0)), (frame(old).limit(0), frame(new).limit(0))):
        assert {(r.shift, r.drifted, r.new_matches) for r in feature_shifts(trained, fresh, ["a", "b"]).collect()} == {(None, False, 0)}
