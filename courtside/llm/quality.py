"""Quality scores of documents by random Fourier features and ridge regression.

Cosines of random projections of a document's statistics approximate a Gaussian
kernel, so a linear fit on them separates classes that no single statistic does.
The normal equations are sums over documents and are added up by Spark; only
their total, of fixed size, is solved in one place. Isotonic calibration turns
the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.language_id import held_back
from courtside.llm.word_hashes import utf8
from courtside.session import materialize

STATISTICS = ("log words", "word length", "distinct words", "repeated lines", "words a line", "upper case",
              "digits", "sentence marks", "other marks", "bars", "beyond ASCII", "white space")
COSINES = 200
WIDTH = 2.0  # of the Gaussian kernel, in standard deviations
RIDGE = 1.0
BINS = 400  # calibration sees fitted values from -0.5 to 1.5 in so many steps


def byte_classes() -> np.ndarray:
    """For every byte, which of the counted kinds it belongs to."""
    kinds = np.zeros((256, 7))
    for i, own in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-", b"!#$%&*+/<=>@\\^_`~(){}[]", b"|", bytes(range(128, 256)), b" \t\n\r\v\f")):
        kinds[list(own), i] = 1
    return kinds


KINDS = byte_classes()


def statistics(text: bytes) -> list[float]:
    """The numbers that ``STATISTICS`` names; zeros for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = text.splitlines()
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ KINDS / len(text)
    return [float(np.log1p(len(words))), min(30.0, len(text) / len(words)), len(set(words)) / len(words),
            1 - len(set(lines)) / len(lines), min(100.0, len(words) / len(lines)), *map(float, shares)]


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([statistics(text) for text in utf8(batch.column(1))], pa.list_(pa.float64()))], ["id", "x"])


class Kernel:
    """Maps statistics to random cosines, their linear terms and a constant."""

    def __init__(self, means: np.ndarray, spreads: np.ndarray):
        rng = np.random.default_rng(0)
        self.means, self.spreads = means, np.where(spreads > 1e-9, spreads, 1.0)
        self.directions = rng.normal(size=(len(means), COSINES)) / WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, COSINES)
        self.weights = np.zeros(COSINES + len(means) + 1)

    def __call__(self, column: pa.Array) -> np.ndarray:
        x = np.array(column.to_pylist(), float).reshape(-1, len(self.means))
        x = np.clip((x - self.means) / self.spreads, -5, 5)
        return np.hstack([np.cos(x @ self.directions + self.phases) * np.sqrt(2 / COSINES), x, np.ones((len(x), 1))])


def equations(kernel: Kernel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A partition's share of the normal equations, one row per cell; the last
    column is the right-hand side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(kernel.weights)
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = kernel(batch.column(0))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy(zero_copy_only=False).astype(float)])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])
    return run


def fitted(kernel: Kernel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kernel(batch.column(1)) @ kernel.weights)], ["id", "fit"])
    return run


def isotonic(values: list[float], weights: list[float]) -> list[float]:
    """Nearest non-decreasing sequence, by pooling neighbours out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, n = pools.pop()
            own = pools[-1]
            own[0] = (own[0] * own[1] + value * weight) / (own[1] + weight)
            own[1] += weight
            own[2] += n
    return [value for value, _, n in pools for _ in range(int(n))]


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``score`` (0 to 1, higher:
    label 1 is likelier) and ``predicted`` (1 from ``threshold`` on).

    The regression learns from three fifths of the labelled documents and the
    calibration from another; the last is held out. Null and empty texts have
    all statistics 0 and are scored like others. Without labels to learn from
    every score is 0.5. A document with several labels counts once for each.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    measured = materialize(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(measure, f"id {kind}, x array<double>"), "text-statistics")
    marks = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("marked"), F.col(label_col).cast("double").alias("y"))
    known = materialize(measured.join(marks, F.col("id") == F.col("marked")).where(~held_back("id", 5, 0)).select("id", "x", "y"), "labelled-statistics")
    moments = known.agg(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]).first()
    result = [F.col("id").alias(id_col), held_back("id", 5, 0).alias("held_out")]
    if moments[0] is None:
        half = F.lit(0.5)
        return measured.select(*result, half.alias("score"), (half >= threshold).cast("int").alias("predicted"))
    kernel = Kernel(*np.array(moments, float).reshape(2, -1))

    spare = held_back("id", 5, 1)
    cells = (known.where(~spare).select("x", "y").mapInArrow(equations(kernel), "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    size = len(kernel.weights)
    total = np.zeros(size * (size + 1))
    total[cells["cell"].to_numpy(int)] = cells["value"]
    total = total.reshape(size, size + 1)
    kernel.weights = np.linalg.solve(total[:, :size] + RIDGE * np.eye(size), total[:, size])

    step = F.least(F.greatest(F.floor((F.col("fit") + 0.5) * (BINS / 2)), F.lit(0)), F.lit(BINS - 1)).cast("int")
    tried = known.where(spare).select(F.struct("id", "y").alias("id"), "x").mapInArrow(fitted(kernel), f"id struct<id:{kind},y:double>, fit double")
    seen = sorted(tuple(r) for r in tried.groupBy(step.alias("bin")).agg(F.avg("id.y"), F.count("*")).collect())
    if seen:
        levels = isotonic([y for _, y, _ in seen], [n for _, _, n in seen])
        curve = np.interp(np.arange(BINS), [b for b, _, _ in seen], levels)
    else:
        curve = np.clip((np.arange(BINS) + 0.5) / (BINS / 2) - 0.5, 0, 1)
    score = F.element_at(F.array(*[F.lit(float(v)) for v in curve]), step + 1)
    return (measured.mapInArrow(fitted(kernel), f"id {kind}, fit double").select("id", score.alias("score"))
            .select(*result, "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
