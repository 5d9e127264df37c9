"""Principal-component view of the held-out season.

Standardisation uses per-season means and population deviations computed as
one grouped aggregate and joined back by broadcast (one row per season). The
components come from MLlib's PCA, fitted distributed over the standardised
rows; only the 12 x 2 loadings and the variance shares reach the driver. Each
component is signed so its largest absolute loading is positive, which makes
the result independent of the eigen solver's sign choice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.model import FEATURES, KEY

Z = [f"z_{f}" for f in FEATURES]


def standardize(rows: DataFrame, group: str = "SEASON_YEAR", keep: tuple[str, ...] = ()) -> DataFrame:
    """z-scores of the twelve features within each season; 0 where a feature
    does not vary. ``keep`` names further columns that go along."""
    stats = rows.groupBy(group).agg(
        *[F.avg(f).alias(f"_m_{f}") for f in FEATURES],
        *[F.stddev_pop(f).alias(f"_s_{f}") for f in FEATURES])
    joined = rows.join(F.broadcast(stats), group)
    z = []
    for f in FEATURES:
        sd = F.col(f"_s_{f}")
        z.append(F.when(sd.isNull() | (sd == 0), F.lit(0.0))
                 .otherwise((F.col(f) - F.col(f"_m_{f}")) / sd).alias(f"z_{f}"))
    return joined.select(*KEY, *keep, *z)


@dataclass
class Components:
    loadings: np.ndarray  # shape (features, k); column j is component j + 1
    explained_variance_ratio: np.ndarray


def sign_fixed(loadings: np.ndarray) -> np.ndarray:
    """Flip each column so its entry of largest absolute value is positive
    (ties: the earliest feature)."""
    out = loadings.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def fit_components(z_rows: DataFrame, k: int = 2) -> Components:
    assembled = VectorAssembler(inputCols=Z, outputCol="_z").transform(z_rows.select(*Z))
    model = PCA(k=k, inputCol="_z", outputCol="_pc").fit(assembled)
    return Components(sign_fixed(model.pc.toArray()), model.explainedVariance.toArray())


def pca_scores(z_rows: DataFrame, comps: Components) -> DataFrame:
    """PC1 and PC2: dot products of each row's z values with the components."""
    def dot(j: int):
        terms = [F.col(z) * float(comps.loadings[i, j]) for i, z in enumerate(Z)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total
    return z_rows.select(*KEY, dot(0).alias("PC1"), dot(1).alias("PC2"))


def pca_loadings(spark: SparkSession, comps: Components) -> DataFrame:
    """One row per (component, feature): loading, its rank by size within the
    component, and the component's share of variance."""
    rows = [(j + 1, i, f, float(comps.loadings[i, j]), float(comps.explained_variance_ratio[j]))
            for j in range(comps.loadings.shape[1]) for i, f in enumerate(FEATURES)]
    schema = T.StructType([T.StructField("component", T.IntegerType()),
                           T.StructField("_order", T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("loading", T.DoubleType()),
                           T.StructField("explained_variance_ratio", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    w = Window.partitionBy("component").orderBy(F.desc(F.abs("loading")), "_order")
    return df.select("component", "feature", "loading",
                     F.row_number().over(w).cast("int").alias("loading_rank"),
                     "explained_variance_ratio")


def pca_cohorts(scores: DataFrame, predictions: DataFrame) -> DataFrame:
    """Players in component space with true and predicted selection, cohort, and
    whether they sit strictly nearer the other class's centroid."""
    joined = scores.join(predictions.select(*KEY, "AS", "PRED_AS"), KEY)
    cents = joined.groupBy("SEASON_YEAR").agg(
        *[F.avg(F.when(F.col("AS") == v, F.col(pc))).alias(f"_{pc}_{n}")
          for v, n in ((1.0, "pos"), (0.0, "neg")) for pc in ("PC1", "PC2")])
    j = joined.join(F.broadcast(cents), "SEASON_YEAR")
    pos = F.col("AS") == 1.0

    def d2(which: str):
        return (F.pow(F.col("PC1") - F.col(f"_PC1_{which}"), 2)
                + F.pow(F.col("PC2") - F.col(f"_PC2_{which}"), 2))
    own = F.when(pos, d2("pos")).otherwise(d2("neg"))
    other = F.when(pos, d2("neg")).otherwise(d2("pos"))
    cohort = (F.when(pos & (F.col("PRED_AS") == 1.0), "both")
              .when(pos, "missed")
              .when(F.col("PRED_AS") == 1.0, "model_only")
              .otherwise("neither"))
    return j.select(*KEY, "PC1", "PC2", "AS", "PRED_AS", cohort.alias("cohort"),
                    F.coalesce(other < own, F.lit(False)).alias("borderline"))
