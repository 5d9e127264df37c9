"""Reference SQL (DuckDB dialect) for the game-log jobs, over views named after
the landed tables. Used by the tests to check the Spark jobs independently.

Fragments named ``*_CTE`` are common-table expressions that the composed
queries of other modules reuse.
"""

from __future__ import annotations


def pad(expr: str) -> str:
    """SQL for a game id left-padded with '0' to ten characters, never cut."""
    return f"(CASE WHEN length({expr}) < 10 THEN lpad({expr}, 10, '0') ELSE {expr} END)"


def iso_date(expr: str) -> str:
    """SQL for a strict 'YYYY-MM-DD' date, null otherwise."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE END)")


STATS = ["MIN", "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST", "STL",
         "BLK", "TOV", "PF", "PTS", "PLUS_MINUS"]
TOTALS = ["PTS", "FGM", "FGA", "FG3M", "FTM", "FTA", "OREB", "REB", "AST", "STL", "BLK", "TOV", "PF"]
_STATS = ", ".join(STATS)

CLEAN_GAME_LOGS_CTE = f"""
clean_game_logs AS (
  SELECT GAME_ID, TEAM_ID, TEAM_ABBREVIATION,
         CAST(substr(GAME_DATE, 1, 10) AS DATE) AS GAME_DATE, SEASON, log_seq
  FROM (
    SELECT {pad('GAME_ID')} AS GAME_ID, TEAM_ID, TEAM_ABBREVIATION, GAME_DATE, SEASON, log_seq,
           row_number() OVER (PARTITION BY {pad('GAME_ID')} ORDER BY log_seq) AS rn
    FROM game_logs)
  WHERE rn = 1
    AND regexp_matches(GAME_DATE, '^(199[6-9]|200[0-9]|201[0-9]|202[0-2])-(10|11|12|01|02)-.+'))
"""
CLEAN_GAME_LOGS_SQL = f"WITH {CLEAN_GAME_LOGS_CTE} SELECT * FROM clean_game_logs"

GAME_LOG_UPSERT_CTE = f"""
game_log_upsert AS (
  SELECT TEAM_ID, GAME_ID, log_seq, SEASON, TEAM_ABBREVIATION, TEAM_NAME, GAME_DATE, MATCHUP, WL,
         {_STATS}, ingested_at
  FROM (
    SELECT * REPLACE ({pad('GAME_ID')} AS GAME_ID),
           row_number() OVER (PARTITION BY TEAM_ID, {pad('GAME_ID')}
                              ORDER BY ingested_at DESC, log_seq DESC) AS rn
    FROM game_logs)
  WHERE rn = 1)
"""
GAME_LOG_UPSERT_SQL = f"WITH {GAME_LOG_UPSERT_CTE} SELECT * FROM game_log_upsert"

PLAYER_LOG_UPSERT_CTE = f"""
player_log_upsert AS (
  SELECT PLAYER_ID, GAME_ID, log_seq, SEASON, PLAYER_NAME, TEAM_ID, TEAM_ABBREVIATION, GAME_DATE,
         MATCHUP, WL, {_STATS}, FANTASY_PTS, ingested_at
  FROM (
    SELECT * REPLACE ({pad('GAME_ID')} AS GAME_ID),
           row_number() OVER (PARTITION BY PLAYER_ID, {pad('GAME_ID')}
                              ORDER BY ingested_at DESC, log_seq DESC) AS rn
    FROM player_game_logs)
  WHERE rn = 1)
"""
PLAYER_LOG_UPSERT_SQL = f"WITH {PLAYER_LOG_UPSERT_CTE} SELECT * FROM player_log_upsert"

_SUMS = ",\n         ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in TOTALS)

TEAM_SEGMENT_TOTALS_CTE = f"""
team_segment_totals AS (
  SELECT u.TEAM_ID, u.SEASON, count(*) AS GP, CAST(coalesce(sum(u.MIN), 0) AS DOUBLE) AS MIN,
         {_SUMS}
  FROM game_log_upsert u JOIN season_segments s ON u.SEASON = s.season
  WHERE u.WL IS NOT NULL AND u.GAME_DATE IS NOT NULL
    AND {iso_date('u.GAME_DATE')} <= s.last_pre_break_date
  GROUP BY u.TEAM_ID, u.SEASON)
"""
TEAM_SEGMENT_TOTALS_SQL = (f"WITH {GAME_LOG_UPSERT_CTE}, {TEAM_SEGMENT_TOTALS_CTE} "
                           "SELECT * FROM team_segment_totals")

PLAYER_SEGMENT_TOTALS_CTE = f"""
player_segment_totals AS (
  SELECT u.SEASON, u.PLAYER_ID,
         arg_max_null(trim(u.PLAYER_NAME), ({iso_date('u.GAME_DATE')}, u.GAME_ID)) AS PLAYER_NAME,
         arg_max_null(u.TEAM_ID, ({iso_date('u.GAME_DATE')}, u.GAME_ID)) AS TEAM_ID,
         arg_max_null(u.TEAM_ABBREVIATION, ({iso_date('u.GAME_DATE')}, u.GAME_ID)) AS TEAM_ABBREVIATION,
         count(*) AS GP, CAST(coalesce(sum(u.MIN), 0) AS DOUBLE) AS MIN,
         {_SUMS}
  FROM player_log_upsert u JOIN season_segments s ON u.SEASON = s.season
  WHERE u.GAME_DATE IS NOT NULL AND {iso_date('u.GAME_DATE')} <= s.last_pre_break_date
  GROUP BY u.SEASON, u.PLAYER_ID)
"""
PLAYER_SEGMENT_TOTALS_SQL = (f"WITH {PLAYER_LOG_UPSERT_CTE}, {PLAYER_SEGMENT_TOTALS_CTE} "
                             "SELECT * FROM player_segment_totals")
