"""Consecutive global ranks without a single-task window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
into one task. Instead the rows are cut into ordered buckets of the primary
key (approximate quantiles, a bounded list of numbers), each bucket is ranked
on its own in parallel, and a tiny table of bucket sizes gives every bucket
its starting offset. Values that hold a large share of rows (a hot value, or
null) get a bucket of their own, split again by the first tie-breaker, so a
hot value never lands whole in one task either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize


def global_rank(df: DataFrame, rank_col: str, primary: Column, descending: bool,
                tie_breakers: Sequence[str], buckets: int = 64,
                accuracy: int = 10000) -> DataFrame:
    """Add ``rank_col`` = 1..n in the order ``primary`` (descending or ascending,
    nulls last), then ``tie_breakers`` ascending. The order must be total."""
    key = (-primary if descending else primary).cast("double")
    # Three passes read the input (quantiles, bucket sizes, ranks): store it once.
    keyed = materialize(df.withColumn("_rank_key", key), "rank-input")
    probs = [i / buckets for i in range(1, buckets)]
    row = keyed.select(F.percentile_approx("_rank_key", probs, accuracy).alias("q")).first()
    bounds = sorted({float(x) for x in (row.q or []) if x is not None})
    k = F.col("_rank_key")
    below = F.lit(0)
    for b in bounds:
        below = below + F.when(k > F.lit(b), 1).otherwise(0)
    on_bound = F.array_contains(F.array(*[F.lit(b) for b in bounds]), k) if bounds else F.lit(False)
    bucket = (F.when(k.isNull(), F.lit(2 * len(bounds) + 2))
              .otherwise(below * 2 + F.when(on_bound, 1).otherwise(0)))
    first_tie = F.col(tie_breakers[0]) if tie_breakers else F.lit(None)
    sub = F.when(k.isNull() | on_bound, first_tie)
    keyed = keyed.withColumn("_rank_bucket", bucket).withColumn("_rank_sub", sub)

    # One row per bucket: bounded by the number of buckets times the distinct
    # tie-breaker values of hot buckets, so a global window here is cheap.
    sizes = keyed.groupBy("_rank_bucket", "_rank_sub").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_rank_bucket", F.asc_nulls_first("_rank_sub"))
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    joined = keyed.join(
        F.broadcast(offsets.withColumnsRenamed({"_rank_bucket": "_ob", "_rank_sub": "_os"})),
        (F.col("_rank_bucket") == F.col("_ob")) & F.col("_rank_sub").eqNullSafe(F.col("_os")))
    within = Window.partitionBy("_rank_bucket", "_rank_sub").orderBy(
        F.asc_nulls_last("_rank_key"), *[F.asc(t) for t in tie_breakers])
    return (joined.withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop("_rank_key", "_rank_bucket", "_rank_sub", "_ob", "_os", "_offset"))
