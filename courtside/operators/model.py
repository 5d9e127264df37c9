"""Selection forecast: hold-out, feature matrix, split, random forest, metrics.

Training runs on Spark MLlib, distributed over the labelled player seasons;
only the fitted forest lives on the driver. The train/test split is a seeded
hash of each row's key, so it does not change with partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

FEATURES = ["PTS", "REB", "AST", "STL", "BLK", "TOV", "FG3M", "TS_PCT", "USG_PCT", "PIE",
            "PER", "WS"]
KEY = ["PLAYER_NAME", "SEASON_YEAR"]
HELD_OUT_YEARS = (2023,)
SEED = 42
TRAIN_FRACTION = 0.8

# Forest settings: 100 Gini trees on bootstrap samples, about sqrt(12) features
# tried per split, grown as deep as MLlib allows. Node ids are cached on the
# executors and up to 1 GiB of split statistics is gathered per pass, so deep
# trees take fewer passes over the data.
FOREST_PARAMS = dict(numTrees=100, impurity="gini", featureSubsetStrategy="sqrt",
                     bootstrap=True, subsamplingRate=1.0, maxDepth=30, maxBins=64,
                     minInstancesPerNode=1, seed=SEED, cacheNodeIds=True, maxMemoryInMB=1024)

_HASH_SPACE = 1 << 30


def with_part(rows: DataFrame, held_out: Iterable[int] = HELD_OUT_YEARS) -> DataFrame:
    """Add ``part``: 'score' for rows of a held-out event year, else 'train'."""
    years = [int(y) for y in held_out]
    return rows.withColumn(
        "part", F.when(F.col("SEASON_YEAR").isin(*years), F.lit("score")).otherwise(F.lit("train")))


def season_holdout(training: DataFrame, held_out: Iterable[int] = HELD_OUT_YEARS) -> DataFrame:
    """Mark each labelled row 'score' (a held-out event year) or 'train'."""
    return with_part(training, held_out).select(*KEY, "AS", "part")


def model_features(training: DataFrame) -> DataFrame:
    """The twelve features as doubles with missing values set to 0.0."""
    return training.select(
        *KEY, "TEAM_ABBREVIATION", "AS",
        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def train_test_split(rows: DataFrame, seed: int = SEED,
                     train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: 'train' with probability ``train_fraction``, else 'test'.

    The draw is a seeded 64-bit hash of the row key mapped to [0, 1), so every
    rerun, on any partitioning, gives the same split.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY])
    u = F.pmod(h, F.lit(_HASH_SPACE)).cast("double") / float(_HASH_SPACE)
    return rows.withColumn("split", F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test")))


def forest_pipeline(features: list[str] = FEATURES, **overrides) -> Pipeline:
    params = dict(FOREST_PARAMS, **overrides)
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestClassifier(labelCol="AS", featuresCol="features", predictionCol="PRED_AS",
                               **params)])


def fit_forest(train_rows: DataFrame, features: list[str] = FEATURES, **overrides) -> PipelineModel:
    """Fit the forest on labelled rows; the rows are persisted for the fit's
    many passes and released afterwards."""
    data = train_rows.select(*features, "AS").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return forest_pipeline(features, **overrides).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a PRED_AS column (0.0 or 1.0); input columns are kept."""
    return model.transform(rows).drop("features", "rawPrediction", "probability")


def forest_scores(model: PipelineModel, split_rows: DataFrame) -> DataFrame:
    """Accuracy of the model on each split."""
    scored = predict(model, split_rows)
    return (scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("PRED_AS") == F.col("AS")).cast("double")).alias("accuracy"))
        .select("split", "n_rows", "accuracy"))


def season_predictions(model: PipelineModel, score_rows: DataFrame) -> DataFrame:
    return predict(model, score_rows).select(*KEY, "TEAM_ABBREVIATION", "AS",
                                             F.col("PRED_AS").cast("double").alias("PRED_AS"))


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision and recall, each named for what it is."""
    a, p = F.col("AS") == 1.0, F.col("PRED_AS") == 1.0
    counts = predictions.agg(
        F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"), F.count_if(~a & ~p).alias("tn"))
    c = F.col
    return counts.select(
        "tp", "fp", "fn", "tn",
        F.try_divide((c("tp") + c("tn")).cast("double"),
                     c("tp") + c("fp") + c("fn") + c("tn")).alias("accuracy"),
        F.try_divide(c("tp").cast("double"), c("tp") + c("fp")).alias("precision_rate"),
        F.try_divide(c("tp").cast("double"), c("tp") + c("fn")).alias("recall_rate"))


def selection_backtest(rows: DataFrame, side_by_side: int = 4, **overrides) -> DataFrame:
    """How the model would have done in every event year with selections: for each, a
    forest learns from all other years and predicts that year's rows.

    ``rows`` are the model features, stored, as every forest reads them. The years are
    few and bounded by the calendar; ``side_by_side`` forests are trained at a time, so
    that the cluster's free tasks of one help another. A year's predictions are stored
    as soon as its forest is trained, so the result refers to no forest and no more than
    those in training are in memory.
    """
    years = sorted(r[0] for r in rows.where("AS = 1").select("SEASON_YEAR").distinct().collect())
    total = rows.count()

    def scored(year: int) -> DataFrame:
        forest = fit_forest(rows.where(F.col("SEASON_YEAR") != year), **overrides)
        found = predict(forest, rows.where(F.col("SEASON_YEAR") == year)).select("SEASON_YEAR", "AS", "PRED_AS")
        return materialize(found, "backtest-year")

    with ThreadPoolExecutor(side_by_side) as pool:
        parts = list(pool.map(inheritable_thread_target(rows.sparkSession)(scored), years))
    if not parts:
        parts = [rows.limit(0).select("SEASON_YEAR", "AS", F.lit(0.0).alias("PRED_AS"))]
    a, p = F.col("AS") == 1.0, F.col("PRED_AS") == 1.0
    n = F.count("*")
    return reduce(DataFrame.unionAll, parts).groupBy("SEASON_YEAR").agg(
        (F.lit(total) - n).alias("n_train"), n.alias("n_rows"), F.count_if(a).alias("n_selected"),
        F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"), F.count_if(a & ~p).alias("fn"), F.count_if(~a & ~p).alias("tn"))


DEFENSE_FEATURES = ["DREB", "DEF_RATING", "DWS"]


def defense_model_trial(split_rows: DataFrame, score_rows: DataFrame, defense: DataFrame) -> DataFrame:
    """The held-out rows' predictions of two forests that differ only in whether they
    see the defensive features (``defense``, by name and year; missing values are 0)."""
    def with_defense(rows: DataFrame) -> DataFrame:
        return rows.join(defense, KEY, "left").withColumns({x: F.coalesce(x, F.lit(0.0)) for x in DEFENSE_FEATURES})

    train, scored = with_defense(split_rows.where("split = 'train'")), with_defense(score_rows)
    base = predict(fit_forest(train), scored).withColumnRenamed("PRED_AS", "PRED_BASE")
    both = predict(fit_forest(train, FEATURES + DEFENSE_FEATURES), base)
    return both.select(*KEY, "TEAM_ABBREVIATION", "AS", *DEFENSE_FEATURES, "PRED_BASE", F.col("PRED_AS").alias("PRED_DEFENSE"))


def prediction_report(predictions: DataFrame) -> DataFrame:
    """Actual and predicted selections, each marked right or wrong, misses first."""
    kept = predictions.where((F.col("AS") == 1.0) | (F.col("PRED_AS") == 1.0))
    return (kept.select("PLAYER_NAME", "TEAM_ABBREVIATION", "AS", "PRED_AS",
                        F.when(F.col("AS") == F.col("PRED_AS"), F.lit("yes"))
                        .otherwise(F.lit("no")).alias("CORRECT_PRED"))
            .orderBy("CORRECT_PRED", "PLAYER_NAME"))
