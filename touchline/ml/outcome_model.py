"""The three-way match outcome forest over the 16 home/away features.

Training rows are first-half features labelled with the real result. The
pipeline standardizes the features (training mean and sample deviation; a
constant feature scales to 0), then fits a forest of 10 trees of depth 5
with balanced class weights n / (classes * class count).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.schema import FEATURE_NAMES, OUTCOME_CLASSES

OUTCOME_MODEL_TYPE = "RandomForestClassifier"
LABEL_INDEX = "label_index"


def _label_index(label: str = "label") -> F.Column:
    index = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(OUTCOME_CLASSES))):
        index = F.when(F.col(label) == name, F.lit(float(i))).otherwise(index)
    # Nominal metadata fixes the number of classes even if one is missing from the data.
    meta = {"ml_attr": {"type": "nominal", "name": LABEL_INDEX, "vals": OUTCOME_CLASSES}}
    return index.alias(LABEL_INDEX, metadata=meta)


def training_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of matches that have a result, with `label`, its index and a balanced weight.

    Class counts are one row per class (three at most), so joining them back
    is a broadcast of a bounded table.
    """
    labelled = features.join(labels.select("match_id", "label"), "match_id")
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_count"))
    everything = Window.partitionBy()
    weights = counts.select(
        "label",
        (F.sum("_count").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("_count"))).alias(
            "weight"
        ),
    )
    return labelled.join(F.broadcast(weights), "label").select("*", _label_index())


def pipeline(names: list[str] = FEATURE_NAMES, balanced: bool = True, seed: int = 42) -> Pipeline:
    assembler = VectorAssembler(inputCols=names, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    forest = RandomForestClassifier(
        labelCol=LABEL_INDEX, featuresCol="features", numTrees=10, maxDepth=5, seed=seed
    )
    if balanced:
        forest.setWeightCol("weight")
    return Pipeline(stages=[assembler, scaler, forest])


def train(rows: DataFrame, balanced: bool = True, seed: int = 42, names: list[str] = FEATURE_NAMES) -> PipelineModel:
    return pipeline(names, balanced=balanced, seed=seed).fit(rows)


def holdout_accuracy(matches: DataFrame, names: list[str], share: float = 0.8) -> DataFrame:
    """Accuracy on the latest matches of a model fitted on the earlier `share`, beside their most common label.

    `matches` has the features, label and match_date. One row; no row if all matches fall on one day.
    """
    # The middle of the split decides little, so an approximate quantile of the dates serves.
    cut = matches.agg(F.percentile_approx(F.unix_date("match_date"), share)).first()[0]
    earlier, later = matches.where(F.unix_date("match_date") < cut), matches.where(F.unix_date("match_date") >= cut)
    common = earlier.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    if common is None:
        return matches.sparkSession.createDataFrame([], "matches bigint, accuracy double, baseline_accuracy double")
    model = train(training_rows(earlier.drop("label"), earlier), balanced=False, names=names)
    right = lambda guess: F.avg((guess == F.col("label")).cast("double"))
    return predict(model, later, keys=("match_id", "label")).agg(
        F.count("match_id").alias("matches"), right(F.col("prediction")).alias("accuracy"), right(F.lit(common.label)).alias("baseline_accuracy")
    )


def feature_order(model: PipelineModel) -> list[str]:
    """Feature names in the order the fitted assembler reads them."""
    return list(model.stages[0].getInputCols())


def predict(model: PipelineModel, features: DataFrame, keys: tuple[str, ...] = ("match_id",)) -> DataFrame:
    """keys, prediction (class name), p_home_win, p_draw, p_away_win and a class -> probability map."""
    scored = model.transform(features)
    probs = vector_to_array("probability")
    classes = F.array(*[F.lit(c) for c in OUTCOME_CLASSES])
    named = {c: F.element_at(probs, i + 1) for i, c in enumerate(OUTCOME_CLASSES)}
    return scored.select(
        *keys,
        F.element_at(classes, F.col("prediction").cast("int") + 1).alias("prediction"),
        named["home_win"].alias("p_home_win"),
        named["draw"].alias("p_draw"),
        named["away_win"].alias("p_away_win"),
        F.map_from_arrays(classes, probs).alias("probabilities"),
    )


def backtest(matches: DataFrame) -> DataFrame:
    """Predict each season by a model fitted only on the matches before its first one.

    `matches` has the features, label, season_id and match_date of every match
    with a result, and should be checkpointed, as each season reads it again.
    A season without earlier matches gives no row. Beside each prediction
    stand the size of its training set and that set's most common label.
    """
    spark = matches.sparkSession
    seasons = matches.groupBy("season_id").agg(F.min("match_date").alias("start")).dropna().orderBy("start").collect()
    result = spark.createDataFrame(
        [],
        "match_id bigint, season_id int, train_matches bigint, label string, baseline string, prediction string, "
        "p_home_win double, p_draw double, p_away_win double",
    )
    for season_id, start in seasons:
        earlier = matches.where(F.col("match_date") < F.lit(start))
        counts = earlier.groupBy("label").count().orderBy(F.col("count").desc(), "label").collect()  # three rows at most
        if not counts:
            continue
        model = train(training_rows(earlier.drop("label"), earlier))
        played = matches.where(F.col("season_id") == season_id)
        predicted = predict(model, played, keys=("match_id", "season_id", "label")).select(
            "*", F.lit(sum(row["count"] for row in counts)).cast("long").alias("train_matches"), F.lit(counts[0].label).alias("baseline")
        )
        result = result.unionByName(predicted.select(*result.columns))
    return result


def season_accuracy(tested: DataFrame) -> DataFrame:
    """Per season of a backtest: matches, share predicted right, and share that the baseline gets right."""
    right = lambda guess: F.avg((F.col(guess) == F.col("label")).cast("double"))
    return tested.groupBy("season_id").agg(
        F.count("match_id").alias("matches"), right("prediction").alias("accuracy"), right("baseline").alias("baseline_accuracy")
    )


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(rank, feature, importance) of the fitted forest, highest first, ties by name."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    rows = list(zip(feature_order(model), [float(v) for v in values]))
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select(F.row_number().over(w).alias("rank"), "feature", "importance")


def scaler_fit(train_rows: DataFrame, names: list[str] = FEATURE_NAMES) -> PipelineModel:
    """Assembler + standard scaler fitted on the training rows."""
    assembler = VectorAssembler(inputCols=names, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="scaled", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler]).fit(train_rows)


def scale(fitted: PipelineModel, rows: DataFrame, names: list[str] = FEATURE_NAMES) -> DataFrame:
    """match_id and each feature standardized with the fitted mean and deviation."""
    scaled = vector_to_array(F.col("scaled"))
    out = fitted.transform(rows)
    return out.select("match_id", *[F.element_at(scaled, i + 1).alias(n) for i, n in enumerate(names)])
