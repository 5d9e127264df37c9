"""Team and player game logs: cleaning, current versions and season totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.dates import iso_date
from courtside.functions.ids import pad_game_id
from courtside.functions.markup import EDGE_SPACE
from courtside.operators.dedupe import current_lines, first_per_key
from courtside.sources.tables import COUNT_COLUMNS, TOTAL_COLUMNS

# Calendar window kept by the cleaned game log: game years 1996-2022 and the
# months October to February (the part of a season before the mid-season break,
# as the source pipeline approximates it).
CLEAN_YEARS = (1996, 2022)
CLEAN_MONTHS = ("10", "11", "12", "01", "02")

GAME_LOG_UPSERT_COLUMNS = (
    ["TEAM_ID", "GAME_ID", "log_seq", "SEASON", "TEAM_ABBREVIATION", "TEAM_NAME",
     "GAME_DATE", "MATCHUP", "WL", "MIN"] + COUNT_COLUMNS + ["ingested_at"])

PLAYER_LOG_UPSERT_COLUMNS = (
    ["PLAYER_ID", "GAME_ID", "log_seq", "SEASON", "PLAYER_NAME", "TEAM_ID",
     "TEAM_ABBREVIATION", "GAME_DATE", "MATCHUP", "WL", "MIN"] + COUNT_COLUMNS
    + ["FANTASY_PTS", "ingested_at"])


def clean_date_pattern(years: tuple[int, int] = CLEAN_YEARS,
                       months: tuple[str, ...] = CLEAN_MONTHS) -> str:
    """Regular expression for 'YYYY-MM-...' texts inside the kept window."""
    year_alt = "|".join(str(y) for y in range(years[0], years[1] + 1))
    return f"^({year_alt})-({'|'.join(months)})-.+"


def clean_game_logs(game_logs: DataFrame, years: tuple[int, int] = CLEAN_YEARS,
                    months: tuple[str, ...] = CLEAN_MONTHS) -> DataFrame:
    """One row per game: the first landed row (smallest log_seq) of each padded
    GAME_ID, kept only when its date lies in the calendar window.

    De-duplication comes before the date test, so a game whose first row fails
    the test is dropped even when the other team's row would pass. Running the
    job on its own output changes nothing.
    """
    rows = game_logs.select(
        pad_game_id("GAME_ID").alias("GAME_ID"), "TEAM_ID", "TEAM_ABBREVIATION",
        F.col("GAME_DATE").cast("string").alias("GAME_DATE"), "SEASON", "log_seq")
    first = first_per_key(rows, ["GAME_ID"], ["log_seq"])
    return (first.where(F.col("GAME_DATE").rlike(clean_date_pattern(years, months)))
            .select("GAME_ID", "TEAM_ID", "TEAM_ABBREVIATION",
                    F.try_to_date(F.substring("GAME_DATE", 1, 10), "yyyy-MM-dd")
                    .alias("GAME_DATE"),
                    "SEASON", "log_seq"))


def _keep(columns: list[str], wanted: list[str] | None, entity: str) -> list[str]:
    """The columns a caller needs, in table order, always with the merge keys."""
    if wanted is None:
        return columns
    must = {entity, "GAME_ID", "ingested_at", "log_seq"}
    return [c for c in columns if c in must or c in wanted]


def game_log_upsert(game_logs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current team game log: one row per (TEAM_ID, padded GAME_ID), latest pull wins.

    ``columns`` limits the carried columns (keys are always kept); the row struct
    a merge carries is opaque to column pruning, so callers that need a few
    columns should name them and the scan reads only those.
    """
    cols = _keep(GAME_LOG_UPSERT_COLUMNS, columns, "TEAM_ID")
    return current_lines(game_logs.select(*cols), "TEAM_ID").select(*cols)


def player_log_upsert(player_game_logs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current player game log: one row per (PLAYER_ID, padded GAME_ID); a later
    pull's scorer correction replaces the earlier line. ``columns`` as in
    :func:`game_log_upsert`."""
    cols = _keep(PLAYER_LOG_UPSERT_COLUMNS, columns, "PLAYER_ID")
    return current_lines(player_game_logs.select(*cols), "PLAYER_ID").select(*cols)


def _pre_break(rows: DataFrame, season_segments: DataFrame) -> DataFrame:
    """Rows dated on or before their season's last pre-break day.

    ``season_segments`` is a reference calendar with one row per season; it does
    not grow with the data, so it is broadcast.
    """
    cutoffs = season_segments.select(F.col("season").alias("_season"),
                                     F.col("last_pre_break_date").alias("_cutoff"))
    return (rows.withColumn("_date", iso_date("GAME_DATE"))
            .join(F.broadcast(cutoffs), F.col("SEASON") == F.col("_season"))
            .where(F.col("_date") <= F.col("_cutoff"))
            .drop("_season", "_cutoff"))


def _sums() -> list:
    return ([F.count(F.lit(1)).alias("GP"),
             F.coalesce(F.sum("MIN"), F.lit(0)).cast("double").alias("MIN")]
            + [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in TOTAL_COLUMNS])


def team_segment_totals(game_logs: DataFrame, season_segments: DataFrame) -> DataFrame:
    """Pre-break season totals per team, as the season-segment feed returns them.

    Both sides of every played game count for their own team; unplayed games
    (WL null) and undated rows do not count.
    """
    rows = (game_log_upsert(game_logs, ["SEASON", "GAME_DATE", "WL", "MIN"] + TOTAL_COLUMNS)
            .where(F.col("WL").isNotNull() & F.col("GAME_DATE").isNotNull()))
    kept = _pre_break(rows, season_segments)
    return (kept.groupBy("TEAM_ID", "SEASON").agg(*_sums())
            .select("TEAM_ID", "SEASON", "GP", "MIN", *TOTAL_COLUMNS))


def player_segment_totals(player_game_logs: DataFrame, season_segments: DataFrame) -> DataFrame:
    """Pre-break season totals per player.

    Name and team come from the player's last game of the segment (latest date,
    then greatest GAME_ID), so a player traded at the deadline belongs to the
    last team played for.
    """
    lines = (player_log_upsert(player_game_logs, ["SEASON", "GAME_DATE", "PLAYER_NAME", "TEAM_ID",
                                                  "TEAM_ABBREVIATION", "MIN"] + TOTAL_COLUMNS)
             .where(F.col("GAME_DATE").isNotNull()))
    kept = _pre_break(lines, season_segments)
    last_team = F.max_by(
        F.struct(F.regexp_replace("PLAYER_NAME", EDGE_SPACE, "").alias("PLAYER_NAME"),
                 "TEAM_ID", "TEAM_ABBREVIATION"),
        F.struct("_date", "GAME_ID"))
    return (kept.groupBy("PLAYER_ID", "SEASON").agg(last_team.alias("_last"), *_sums())
            .select("SEASON", "PLAYER_ID", "_last.PLAYER_NAME", "_last.TEAM_ID",
                    "_last.TEAM_ABBREVIATION", "GP", "MIN", *TOTAL_COLUMNS))
