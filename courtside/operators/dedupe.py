"""Ordered de-duplication and upserts.

Keeping "the latest version of each key" is written as a grouped ``max_by`` over
a struct of the row, not as a ``row_number`` window: the aggregate is computed
partially on the map side, so a key repeated across many pulls (or one hot key
holding a large share of rows) is reduced before the shuffle instead of being
sorted whole inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.ids import pad_game_id


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    by = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in rest])
    chosen = F.max_by(row, by) if latest else F.min_by(row, by)
    return (df.groupBy(*keys).agg(chosen.alias("_row"))
            .select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest])
            .select(*df.columns))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (ties must be
    broken by the last order column, which should be unique)."""
    return _pick(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    return _pick(df, keys, order, latest=False)


def current_lines(df: DataFrame, entity: str) -> DataFrame:
    """Merge landed pulls into one current row per (entity, padded GAME_ID).

    The row with the greatest ``ingested_at`` wins, ties by the greatest
    ``log_seq``. Merging is associative and idempotent (a max), so merging pulls
    one at a time, in any batching, or a pull twice gives the same table.
    """
    padded = df.withColumn("GAME_ID", pad_game_id("GAME_ID"))
    return latest_per_key(padded, [entity, "GAME_ID"], ["ingested_at", "log_seq"])


def merge_pull(current: DataFrame, pull: DataFrame, entity: str) -> DataFrame:
    """Merge one more landed pull into a stored current table."""
    return current_lines(current.unionByName(pull.select(*current.columns)), entity)
