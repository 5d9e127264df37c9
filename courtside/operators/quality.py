"""Data-quality reports and row validation for the landed game-log feeds.

Reports are two-level aggregates: first per line (team or player and padded
game), then per season, so every shuffle carries partially aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.dates import is_iso_date
from courtside.functions.ids import GAME_ID_WIDTH, pad_game_id
from courtside.functions.markup import EDGE_SPACE
from courtside.operators.game_logs import game_log_upsert, player_log_upsert

# The statistics that identify a version of a player line.
LINE_STATS = ["MIN", "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST",
              "STL", "BLK", "TOV", "PF", "PTS", "PLUS_MINUS"]


def _broken(cond: Column) -> Column:
    """A rule is broken only when its comparison is definitely true (a
    comparison involving null does not break it)."""
    return F.coalesce(cond, F.lit(False))


def _known_season(df: DataFrame, season_segments: DataFrame) -> DataFrame:
    # The season calendar is a fixed reference table (one row per season).
    seasons = season_segments.select(F.col("season").alias("_known")).distinct()
    return df.join(F.broadcast(seasons), F.col("SEASON") == F.col("_known"), "left")


def game_log_reason(df: DataFrame, season_segments: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule a team game-log row breaks, or null."""
    checked = _known_season(df, season_segments)
    reason = (F.when(~is_iso_date("GAME_DATE"), F.lit("bad_date"))
              .when(F.col("_known").isNull(), F.lit("unknown_season")))
    return checked.withColumn("reason", reason).drop("_known")


def player_log_reason(df: DataFrame, season_segments: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule a player stat line breaks, or null."""
    c = F.col
    checked = _known_season(df, season_segments)
    reason = (F.when(~is_iso_date("GAME_DATE"), F.lit("bad_date"))
              .when(c("_known").isNull(), F.lit("unknown_season"))
              .when(c("MIN").isNull(), F.lit("no_minutes"))
              .when(_broken(c("PTS") != 2 * c("FGM") + c("FG3M") + c("FTM")), F.lit("points_mismatch"))
              .when(_broken(c("REB") != c("OREB") + c("DREB")), F.lit("rebounds_mismatch"))
              .when(_broken(c("FGM") > c("FGA")) | _broken(c("FG3M") > c("FG3A"))
                    | _broken(c("FG3M") > c("FGM")) | _broken(c("FTM") > c("FTA")),
                    F.lit("makes_exceed_attempts")))
    return checked.withColumn("reason", reason).drop("_known")


def player_log_rejects(player_game_logs: DataFrame, season_segments: DataFrame) -> DataFrame:
    """Player game-log rows that fail validation, with the first rule broken."""
    return (player_log_reason(player_game_logs, season_segments)
            .where(F.col("reason").isNotNull())
            .select("log_seq", "PLAYER_ID", "GAME_ID", "SEASON", "reason"))


def game_log_quality_report(game_logs: DataFrame) -> DataFrame:
    """Per season: repeated rows, missing or bad dates, short ids, unplayed games."""
    c = F.col
    per_line = (game_logs.withColumn("_gid", pad_game_id("GAME_ID"))
                .groupBy("SEASON", "TEAM_ID", "_gid").agg(
                    F.count(F.lit(1)).alias("_n"),
                    F.count_if(c("GAME_DATE").isNull()).alias("_null_dates"),
                    F.count_if(c("GAME_DATE").isNotNull() & ~is_iso_date("GAME_DATE")).alias("_bad_dates"),
                    F.count_if(F.length("GAME_ID") < GAME_ID_WIDTH).alias("_short"),
                    F.count_if(c("WL").isNull()).alias("_unplayed"),
                    F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")))
    return (per_line.groupBy("SEASON").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count_distinct("_gid").alias("games"),
        F.count(F.lit(1)).alias("team_games"),
        F.sum("_null_dates").cast("long").alias("null_dates"),
        F.sum("_bad_dates").cast("long").alias("bad_dates"),
        F.sum("_short").cast("long").alias("short_ids"),
        F.sum("_unplayed").cast("long").alias("unplayed"),
        F.min("_first").alias("first_ingested"), F.max("_last").alias("last_ingested"))
        .select("SEASON", "n_rows", "games", "team_games",
                (c("n_rows") - c("team_games")).alias("repeated_rows"),
                "null_dates", "bad_dates", "short_ids", "unplayed",
                "first_ingested", "last_ingested"))


def player_log_quality_report(player_game_logs: DataFrame) -> DataFrame:
    """Per season: repeated and corrected lines, missing minutes or dates, short
    ids and untrimmed names."""
    c = F.col
    per_line = (player_game_logs.withColumn("_gid", pad_game_id("GAME_ID"))
                .groupBy("SEASON", "PLAYER_ID", "_gid").agg(
                    F.count(F.lit(1)).alias("_n"),
                    F.count_distinct(F.struct(*LINE_STATS)).alias("_versions"),
                    F.count_if(c("MIN").isNull()).alias("_null_min"),
                    F.count_if(c("GAME_DATE").isNull()).alias("_null_dates"),
                    F.count_if(F.length("GAME_ID") < GAME_ID_WIDTH).alias("_short"),
                    F.count_if(c("PLAYER_NAME") != F.regexp_replace("PLAYER_NAME", EDGE_SPACE, ""))
                    .alias("_untrimmed"),
                    F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")))
    return (per_line.groupBy("SEASON").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("player_games"),
        F.count_if(c("_versions") > 1).alias("corrected_lines"),
        F.sum("_null_min").cast("long").alias("null_minutes"),
        F.sum("_null_dates").cast("long").alias("null_dates"),
        F.sum("_short").cast("long").alias("short_ids"),
        F.sum("_untrimmed").cast("long").alias("untrimmed_names"),
        F.min("_first").alias("first_ingested"), F.max("_last").alias("last_ingested"))
        .select("SEASON", "n_rows", "player_games",
                (c("n_rows") - c("player_games")).alias("repeated_rows"),
                "corrected_lines", "null_minutes", "null_dates", "short_ids",
                "untrimmed_names", "first_ingested", "last_ingested"))


def stat_corrections(player_game_logs: DataFrame) -> DataFrame:
    """Player lines whose statistics changed between pulls, with the columns that
    differ between the earliest and the latest landed row."""
    stats = F.struct(*LINE_STATS)
    order = F.struct("ingested_at", "log_seq")
    lines = (player_game_logs.withColumn("GAME_ID", pad_game_id("GAME_ID"))
             .groupBy("PLAYER_ID", "GAME_ID").agg(
                 F.count_distinct(stats).alias("n_versions"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"),
                 F.min_by(stats, order).alias("_first"),
                 F.max_by(stats, order).alias("_last"))
             .where(F.col("n_versions") > 1))
    diffs = F.array(*[F.when(~F.col(f"_first.{s}").eqNullSafe(F.col(f"_last.{s}")), F.lit(s))
                      for s in sorted(LINE_STATS)])
    return lines.select("PLAYER_ID", "GAME_ID", "n_versions", "first_ingested_at",
                        "last_ingested_at",
                        F.filter(diffs, lambda x: x.isNotNull()).alias("changed_columns"))


def team_player_reconciliation(game_logs: DataFrame, player_game_logs: DataFrame) -> DataFrame:
    """Each played team game of the current log against the sum of its current
    player lines."""
    c = F.col
    teams = game_log_upsert(game_logs, ["SEASON", "WL", "PTS", "REB", "AST"]).where(c("WL").isNotNull())
    players = (player_log_upsert(player_game_logs, ["TEAM_ID", "PTS", "REB", "AST"])
               .groupBy("TEAM_ID", "GAME_ID").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.sum("PTS").alias("player_pts"), F.sum("REB").alias("player_reb"),
        F.sum("AST").alias("player_ast")))
    joined = teams.join(players, ["TEAM_ID", "GAME_ID"], "left")
    def z(x: str) -> Column:
        return F.coalesce(c(x), F.lit(0)).cast("long")

    out = joined.select(
        "TEAM_ID", "GAME_ID", "SEASON",
        c("PTS").alias("team_pts"), z("player_pts").alias("player_pts"),
        c("REB").alias("team_reb"), z("player_reb").alias("player_reb"),
        c("AST").alias("team_ast"), z("player_ast").alias("player_ast"),
        z("n_players").alias("n_players"))
    same = ((c("team_pts") == c("player_pts")) & (c("team_reb") == c("player_reb"))
            & (c("team_ast") == c("player_ast")) & (F.col("n_players") > 0))
    return out.withColumn("consistent", F.coalesce(same, F.lit(False)))
