"""Mixing of sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mix over its present
share. A document's number of copies is drawn from the Poisson distribution with
that mean by inverting it at a uniform number hashed from the document, so a
rerun draws the same mix and no task needs to know the others' draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize


def tempered_weights(docs: DataFrame, exponent: float = 0.5, source_col: str = "source") -> DataFrame:
    """Target weights (``source``, ``weight``) that flatten the sources' sizes:
    document count to the power ``exponent`` (1 keeps the mix, 0 levels it)."""
    return (docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
            .select("source", F.pow("n", F.lit(float(exponent))).alias("weight")))


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float = 1.0,
                     source_col: str = "source") -> DataFrame:
    """Mean copies per document of each source (``source``, ``rate``), such that
    the mix holds ``epochs`` times as many documents as ``docs`` and sources
    stand in proportion to ``weights``. Sources without a weight, or with one
    that is null or not positive, get rate 0; weights of absent sources are
    shared among those present. A null source counts as a source of its own."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    given = weights.groupBy(F.col("source").alias("named")).agg(F.max("weight").alias("weight"))
    sized = materialize(
        counts.join(given, F.col("source").eqNullSafe(F.col("named")), "left")
        .select("source", "n", F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0).alias("weight")),
        "source-sizes")
    total = sized.agg(F.sum("n"), F.sum("weight")).first()
    if not total[1]:
        return sized.select("source", F.lit(0.0).alias("rate"))
    return sized.select("source", (F.col("weight") / total[1] * total[0] * epochs / F.col("n")).alias("rate"))


LARGEST_DRAW = 64.0  # larger rates are the sum of several draws with equal means


def poisson_steps(rate):
    """Distribution function of a Poisson variable at 0, 1, 2, ... as an array
    that ends where the rest of the probability is below double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc, k):
        log_p = acc["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = acc["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.array_append(acc["steps"], total).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])).otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus in random order: the columns of ``docs`` and ``copy_no``
    (1, 2, ...; replaces an input column of that name).

    The draw depends on seed, id and text, so repeated rows are repeated alike
    and documents without an id draw by their text. Rates as in
    ``repetition_rates``.
    """
    rates = materialize(
        repetition_rates(docs, weights, epochs, source_col)
        .withColumn("draws", F.greatest(F.ceil(F.col("rate") / LARGEST_DRAW), F.lit(1).cast("long")))
        .select(F.col("source").alias("rated"), "draws", poisson_steps(F.col("rate") / F.col("draws")).alias("steps")), "mixing-rates")
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))

    def drawn_copies(draw):
        uniform = F.shiftrightunsigned(draw, 11) * F.lit(2.0 ** -53)
        return F.size(F.filter("steps", lambda step: step <= uniform)).cast("long")

    further = F.aggregate(F.sequence(F.lit(2).cast("long"), F.col("draws")), F.lit(0).cast("long"),
                          lambda copies, i: copies + drawn_copies(F.xxhash64("draw", i)))
    copies = drawn_copies(F.col("draw")) + F.when(F.col("draws") > 1, further).otherwise(0)
    kept = [c for c in docs.columns if c != "copy_no"]
    drawn = (docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                         F.col(source_col).alias("drawn_from"), key.alias("draw"))
             .join(rates, F.col("drawn_from").eqNullSafe(F.col("rated")))
             .select("row", "draw", copies.alias("copies")).where("copies > 0")
             .select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy_no")))
    place = F.xxhash64(F.lit(seed + 1), F.col("draw"), F.col("copy_no"))
    return (drawn.withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select("row.*", "copy_no"))
