"""Whether new matches still resemble those that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values of a feature are compared in this many ranges of about equal size, each in a task of its own.
RANGES = 50


def feature_shifts(trained: DataFrame, new: DataFrame, names: list[str]) -> DataFrame:
    """Per feature: trained_matches, new_matches, shift and drifted.

    shift is the largest difference, over all values v, between the shares of
    trained and of new matches whose feature is at most v (the two-sample
    Kolmogorov-Smirnov distance), exact; null if either side is empty. A feature drifted if
    the shift exceeds 2 * sqrt(1 / trained_matches + 1 / new_matches), which hardly happens by chance.
    """
    both = trained.select(*names, F.lit(0).alias("_new")).unionByName(new.select(*names, F.lit(1).alias("_new")))
    values = both.unpivot(["_new"], names, "feature", "value").groupBy("feature", "value").agg(
        F.count_if(F.col("_new") == 0).alias("trained"), F.count_if(F.col("_new") == 1).alias("new")
    )
    # Quantile summaries cut the values into ranges: counts are added up over the ranges, then within each.
    edges = F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 1000).alias("edges")
    values = values.join(values.groupBy("feature").agg(edges), "feature")
    values = values.withColumn("range", F.size(F.filter("edges", lambda edge: edge < F.col("value")))).drop("edges")
    ranges = values.groupBy("feature", "range").agg(*[F.sum(c).alias(c) for c in ("trained", "new")])
    before, whole = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("feature")
    ranges = ranges.select(
        "feature",
        "range",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("trained", "new")],
        *[F.sum(c).over(whole).alias(f"{c}_matches") for c in ("trained", "new")],
    )
    within = Window.partitionBy("feature", "range").orderBy("value")
    share = lambda c: F.try_divide(F.col(f"{c}_before") + F.sum(c).over(within), F.col(f"{c}_matches"))
    apart = values.join(ranges, ["feature", "range"]).select(
        "feature", "trained_matches", "new_matches", F.abs(share("trained") - share("new")).alias("apart")
    )
    limit = 2 * F.sqrt(1 / F.col("trained_matches") + 1 / F.col("new_matches"))
    found = apart.groupBy("feature", "trained_matches", "new_matches").agg(F.max("apart").alias("shift"))
    found = found.withColumn("drifted", F.when(F.col("shift").isNull(), False).otherwise(F.col("shift") > limit))
    # A feature has no values if both sides are empty.
    listed = both.sparkSession.createDataFrame([(name,) for name in names], "feature string").join(found, "feature", "left")
    return listed.fillna(0, ["trained_matches", "new_matches"]).fillna(False, ["drifted"])
