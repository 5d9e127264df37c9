"""Validated ingest of landed game-log files.

Rows are read with the declared schema (a missing or mistyped column fails the
job before anything is written), each row is checked once, valid rows are
stored partitioned by SEASON and invalid rows go to a quarantine table with the
first rule they break. Output rows plus quarantined rows equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.dates import iso_date
from courtside.functions.ids import pad_game_id
from courtside.operators.quality import game_log_reason, player_log_reason
from courtside.sources.tables import COUNT_COLUMNS

GAME_LOG_INGEST_COLUMNS = (["log_seq", "SEASON", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME",
                            "GAME_ID", "GAME_DATE", "MATCHUP", "WL", "MIN"] + COUNT_COLUMNS
                           + ["ingested_at"])
PLAYER_LOG_INGEST_COLUMNS = (["log_seq", "SEASON", "PLAYER_ID", "PLAYER_NAME", "TEAM_ID",
                              "TEAM_ABBREVIATION", "GAME_ID", "GAME_DATE", "MATCHUP", "WL", "MIN"]
                             + COUNT_COLUMNS + ["FANTASY_PTS", "ingested_at"])


def _typed(df: DataFrame, columns: list[str]) -> DataFrame:
    return (df.withColumn("GAME_ID", pad_game_id("GAME_ID"))
            .withColumn("GAME_DATE", iso_date("GAME_DATE"))
            .select(*columns))


def _store(spark: SparkSession, checked: DataFrame, columns: list[str], out_root: str,
           name: str) -> DataFrame:
    valid = _typed(checked.where(F.col("reason").isNull()), columns)
    valid.write.mode("overwrite").partitionBy("SEASON").parquet(f"{out_root}/{name}")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{out_root}/{name}_quarantine")
    schema = T.StructType([f for f in valid.schema.fields])
    return spark.read.schema(schema).parquet(f"{out_root}/{name}").select(*columns)


def ingest_game_logs(spark: SparkSession, game_logs: DataFrame, season_segments: DataFrame,
                     out_root: str) -> DataFrame:
    """Store valid team game-log rows under ``out_root``/game_logs (partitioned by
    SEASON) and invalid ones under game_logs_quarantine; return the stored rows."""
    checked = game_log_reason(game_logs, season_segments)
    return _store(spark, checked, GAME_LOG_INGEST_COLUMNS, out_root, "game_logs")


def ingest_player_logs(spark: SparkSession, player_game_logs: DataFrame,
                       season_segments: DataFrame, out_root: str) -> DataFrame:
    """As :func:`ingest_game_logs`, for player stat lines."""
    checked = player_log_reason(player_game_logs, season_segments)
    return _store(spark, checked, PLAYER_LOG_INGEST_COLUMNS, out_root, "player_game_logs")


def read_seasons(spark: SparkSession, path: str, schema: T.StructType, first_year: int,
                 last_year: int) -> DataFrame:
    """Stored rows of the seasons that start in ``first_year`` to ``last_year``.

    The filter on the partition column prunes whole folders before any file is
    opened. Seasons without rows add none; a range that ends before it starts is empty."""
    seasons = [f"{year}-{(year + 1) % 100:02d}" for year in range(first_year, last_year + 1)]
    return spark.read.schema(schema).parquet(path).where(F.col("SEASON").isin(seasons)).select(*schema.names)
