"""Probabilities corrected by how earlier predictions turned out.

For each class an isotonic regression maps the predicted probability to the share
of matches that ended so. The map never falls, and a season is corrected only by
what was known before it began.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schema import OUTCOME_CLASSES

RAW = [f"p_{name}" for name in OUTCOME_CLASSES]


def fit_correction(predicted: DataFrame) -> PipelineModel:
    """Learn the correction from predictions (p_<class>) and their label."""
    known = predicted.select(*RAW, *[(F.col("label") == name).cast("double").alias(f"was_{name}") for name in OUTCOME_CLASSES])
    stages = [IsotonicRegression(featuresCol=f"p_{name}", labelCol=f"was_{name}", predictionCol=f"c_{name}") for name in OUTCOME_CLASSES]
    return Pipeline(stages=stages).fit(known)


def correct(model: PipelineModel, predicted: DataFrame) -> DataFrame:
    """The predictions with p_<class> corrected and the former values as raw_<class>; a row of zeros stays as it was."""
    total = sum((F.col(f"c_{name}") for name in OUTCOME_CLASSES), F.lit(0.0))
    found = model.transform(predicted).withColumn("_total", total)
    others = [c for c in predicted.columns if c not in RAW]
    raw = [F.col(f"p_{name}").alias(f"raw_{name}") for name in OUTCOME_CLASSES]
    corrected = [
        F.when(F.col("_total") > 0, F.col(f"c_{name}") / F.col("_total")).otherwise(F.col(f"p_{name}")).alias(f"p_{name}")
        for name in OUTCOME_CLASSES
    ]
    return found.select(*others, *raw, *corrected)


def correct_seasons(tested: DataFrame) -> DataFrame:
    """Correct each season of a backtest by the rows dated before its first one; seasons without such rows are left out.

    `tested` has match_id, season_id, match_date, label and p_<class>, and
    should be checkpointed, as each season reads it again.
    """
    starts = tested.groupBy("season_id").agg(F.min("match_date").alias("start")).dropna().orderBy("start").collect()
    result = None
    for season_id, start in starts:
        earlier = tested.where(F.col("match_date") < F.lit(start))
        if earlier.isEmpty():
            continue
        found = correct(fit_correction(earlier), tested.where(F.col("season_id") == season_id))
        result = found if result is None else result.unionByName(found)
    if result is None:
        nothing = tested.limit(0)
        return nothing.select("*", *[F.col(f"p_{name}").alias(f"raw_{name}") for name in OUTCOME_CLASSES])
    return result


def scores(corrected: DataFrame) -> DataFrame:
    """Brier score and log loss of each season, before and after the correction."""
    figures = []
    for kind, prefix in (("before", "raw"), ("after", "p")):
        hits = [(F.col(f"{prefix}_{name}"), (F.col("label") == name).cast("double")) for name in OUTCOME_CLASSES]
        brier = sum(((p - was) * (p - was) for p, was in hits), F.lit(0.0))
        loss = -F.log(F.greatest(sum((p * was for p, was in hits), F.lit(0.0)), F.lit(1e-15)))
        figures += [F.avg(brier).alias(f"brier_{kind}"), F.avg(loss).alias(f"log_loss_{kind}")]
    return corrected.groupBy("season_id").agg(F.count("match_id").alias("matches"), *figures)
