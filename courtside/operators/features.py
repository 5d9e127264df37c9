"""The player season feature table used by labels and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arith import exact_avg

FEATURE_TABLE_COLUMNS = ["SEASON", "PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "TEAM_ABBREVIATION",
                         "GP", "MIN", "PTS", "REB", "AST", "STL", "BLK", "TOV", "FG3M",
                         "TS_PCT", "USG_PCT", "PIE", "PER", "WS"]


def player_season_rates(box_with_season: DataFrame) -> DataFrame:
    """Unweighted per-game means of shooting efficiency, usage and impact per
    player season; games sat out carry nulls and are skipped."""
    return box_with_season.groupBy("SEASON", "PLAYER_ID").agg(
        exact_avg("TS_PCT").alias("TS_PCT"), exact_avg("USG_PCT").alias("USG_PCT"),
        exact_avg("PIE").alias("PIE"))


def merge_left_wins(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where a column present on both sides keeps the
    left copy: clashing right-hand columns are dropped before the join."""
    clashing = [x for x in right.columns if x in left.columns and x not in keys]
    return left.join(right.drop(*clashing), keys)


def feature_table(player_totals: DataFrame, rates: DataFrame, ratings: DataFrame,
                  sort: bool = True) -> DataFrame:
    """Totals, mean rates and ratings per rated player season with box scores,
    in the 19-column order the model and labels use."""
    keys = ["SEASON", "PLAYER_ID"]
    merged = merge_left_wins(merge_left_wins(player_totals, rates, keys), ratings, keys)
    out = merged.select(*FEATURE_TABLE_COLUMNS)
    return out.orderBy("SEASON", "PLAYER_ID") if sort else out
