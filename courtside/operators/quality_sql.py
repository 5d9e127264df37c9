"""Reference SQL (DuckDB dialect) for the quality reports, validation, ingest and
label-side audits, over views named after the landed tables."""

from __future__ import annotations

from courtside.operators.game_logs_sql import (GAME_LOG_UPSERT_CTE, PLAYER_LOG_UPSERT_CTE, STATS,
                                               iso_date, pad)

_STATS = ", ".join(STATS)

GAME_LOG_QUALITY_REPORT_SQL = f"""
SELECT SEASON, count(*) AS n_rows, count(DISTINCT {pad('GAME_ID')}) AS games,
       count(DISTINCT (TEAM_ID, {pad('GAME_ID')})) AS team_games,
       count(*) - count(DISTINCT (TEAM_ID, {pad('GAME_ID')})) AS repeated_rows,
       count(*) FILTER (WHERE GAME_DATE IS NULL) AS null_dates,
       count(*) FILTER (WHERE GAME_DATE IS NOT NULL AND {iso_date('GAME_DATE')} IS NULL) AS bad_dates,
       count(*) FILTER (WHERE length(GAME_ID) < 10) AS short_ids,
       count(*) FILTER (WHERE WL IS NULL) AS unplayed,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM game_logs GROUP BY SEASON
"""

PLAYER_LOG_QUALITY_REPORT_SQL = f"""
WITH lines AS (
  SELECT SEASON, PLAYER_ID, {pad('GAME_ID')} AS g, count(DISTINCT ({_STATS})) AS versions
  FROM player_game_logs GROUP BY ALL)
SELECT p.SEASON, count(*) AS n_rows,
       count(DISTINCT (PLAYER_ID, {pad('GAME_ID')})) AS player_games,
       count(*) - count(DISTINCT (PLAYER_ID, {pad('GAME_ID')})) AS repeated_rows,
       (SELECT count(*) FROM lines l WHERE l.SEASON = p.SEASON AND l.versions > 1) AS corrected_lines,
       count(*) FILTER (WHERE MIN IS NULL) AS null_minutes,
       count(*) FILTER (WHERE GAME_DATE IS NULL) AS null_dates,
       count(*) FILTER (WHERE length(GAME_ID) < 10) AS short_ids,
       count(*) FILTER (WHERE regexp_matches(PLAYER_NAME, '^\\s|\\s$')) AS untrimmed_names,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM player_game_logs p GROUP BY p.SEASON
"""

_CHANGED = ", ".join(
    f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in sorted(STATS))

STAT_CORRECTIONS_SQL = f"""
WITH r AS (SELECT *, {pad('GAME_ID')} AS g FROM player_game_logs),
agg AS (
  SELECT PLAYER_ID, g, count(DISTINCT ({_STATS})) AS n_versions,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
         arg_min(log_seq, (ingested_at, log_seq)) AS first_seq,
         arg_max(log_seq, (ingested_at, log_seq)) AS last_seq
  FROM r GROUP BY PLAYER_ID, g HAVING count(DISTINCT ({_STATS})) > 1)
SELECT a.PLAYER_ID, a.g AS GAME_ID, a.n_versions, a.first_ingested_at, a.last_ingested_at,
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
FROM agg a JOIN r f ON f.log_seq = a.first_seq JOIN r l ON l.log_seq = a.last_seq
"""

TEAM_PLAYER_RECONCILIATION_SQL = f"""
WITH {GAME_LOG_UPSERT_CTE}, {PLAYER_LOG_UPSERT_CTE},
p AS (SELECT TEAM_ID, GAME_ID, count(*) AS n, sum(PTS) AS pts, sum(REB) AS reb, sum(AST) AS ast
      FROM player_log_upsert GROUP BY TEAM_ID, GAME_ID)
SELECT t.TEAM_ID, t.GAME_ID, t.SEASON, t.PTS AS team_pts, CAST(coalesce(p.pts, 0) AS BIGINT) AS player_pts,
       t.REB AS team_reb, CAST(coalesce(p.reb, 0) AS BIGINT) AS player_reb,
       t.AST AS team_ast, CAST(coalesce(p.ast, 0) AS BIGINT) AS player_ast,
       coalesce(p.n, 0) AS n_players,
       coalesce(t.PTS = coalesce(p.pts, 0) AND t.REB = coalesce(p.reb, 0)
                AND t.AST = coalesce(p.ast, 0), false) AS consistent
FROM game_log_upsert t LEFT JOIN p ON p.TEAM_ID = t.TEAM_ID AND p.GAME_ID = t.GAME_ID
WHERE t.WL IS NOT NULL
"""

PLAYER_LOG_REASON_CTE = f"""
player_checked AS (
  SELECT p.*,
    CASE WHEN {iso_date('p.GAME_DATE')} IS NULL THEN 'bad_date'
         WHEN p.SEASON NOT IN (SELECT season FROM season_segments) OR p.SEASON IS NULL THEN 'unknown_season'
         WHEN p.MIN IS NULL THEN 'no_minutes'
         WHEN coalesce(p.PTS <> 2 * p.FGM + p.FG3M + p.FTM, false) THEN 'points_mismatch'
         WHEN coalesce(p.REB <> p.OREB + p.DREB, false) THEN 'rebounds_mismatch'
         WHEN coalesce(p.FGM > p.FGA, false) OR coalesce(p.FG3M > p.FG3A, false)
              OR coalesce(p.FG3M > p.FGM, false) OR coalesce(p.FTM > p.FTA, false)
              THEN 'makes_exceed_attempts'
    END AS reason
  FROM player_game_logs p)
"""

PLAYER_LOG_REJECTS_SQL = (f"WITH {PLAYER_LOG_REASON_CTE} SELECT log_seq, PLAYER_ID, GAME_ID, SEASON, "
                          "reason FROM player_checked WHERE reason IS NOT NULL")

PLAYER_LOG_INGEST_SQL = f"""
WITH {PLAYER_LOG_REASON_CTE}
SELECT log_seq, SEASON, PLAYER_ID, PLAYER_NAME, TEAM_ID, TEAM_ABBREVIATION, {pad('GAME_ID')} AS GAME_ID,
       {iso_date('GAME_DATE')} AS GAME_DATE, MATCHUP, WL, {_STATS}, FANTASY_PTS, ingested_at
FROM player_checked WHERE reason IS NULL
"""

GAME_LOG_INGEST_SQL = f"""
SELECT log_seq, SEASON, TEAM_ID, TEAM_ABBREVIATION, TEAM_NAME, {pad('GAME_ID')} AS GAME_ID,
       {iso_date('GAME_DATE')} AS GAME_DATE, MATCHUP, WL, {_STATS}, ingested_at
FROM game_logs
WHERE {iso_date('GAME_DATE')} IS NOT NULL AND SEASON IN (SELECT season FROM season_segments)
"""

LIVE_SEASON_LOG_STREAM_SQL = f"""
WITH {PLAYER_LOG_UPSERT_CTE}
SELECT PLAYER_ID, GAME_ID, log_seq, SEASON, PLAYER_NAME, TEAM_ID, GAME_DATE, MIN, FGM, FGA, FG3M,
       FTM, FTA, OREB, REB, AST, STL, BLK, TOV, PF, PTS, ingested_at
FROM player_log_upsert
"""

NAMESAKE_REPORT_SQL = """
WITH ids AS (SELECT DISTINCT trim(PLAYER_NAME) AS PLAYER_NAME, SEASON, PLAYER_ID FROM player_game_logs)
SELECT PLAYER_NAME, SEASON, count(*) AS n_players, list_sort(list(PLAYER_ID)) AS player_ids
FROM ids GROUP BY PLAYER_NAME, SEASON HAVING count(*) > 1
"""

PAGE_FETCH_AUDIT_SQL = """
SELECT url, min(event_year) AS event_year, count(*) AS fetches,
       count(*) FILTER (WHERE status_code = 200 AND html IS NOT NULL) AS good,
       count(*) FILTER (WHERE NOT (status_code = 200 AND html IS NOT NULL)) AS failed,
       count(DISTINCT html) FILTER (WHERE status_code = 200 AND html IS NOT NULL) AS distinct_html,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) FILTER (WHERE status_code = 200 AND html IS NOT NULL) AS last_good_at
FROM selection_pages GROUP BY url
"""

SEASON_CALENDAR_SQL = f"""
WITH t AS (SELECT SEASON, count(*) AS n, min({iso_date('GAME_DATE')}) AS first_d,
                  max({iso_date('GAME_DATE')}) AS last_d
           FROM game_logs GROUP BY SEASON),
p AS (SELECT SEASON, count(*) AS n FROM player_game_logs GROUP BY SEASON),
o AS (SELECT g.SEASON, count(*) AS n FROM game_logs g JOIN season_segments s ON g.SEASON = s.season
      WHERE {iso_date('g.GAME_DATE')} < s.opening_date OR {iso_date('g.GAME_DATE')} > s.last_game_date
      GROUP BY g.SEASON)
SELECT s.season AS SEASON, s.start_year,
       printf('%d-%02d', s.start_year, (s.start_year + 1) % 100) AS label_from_start_year,
       s.season = printf('%d-%02d', s.start_year, (s.start_year + 1) % 100) AS label_ok,
       s.event_year, CAST(substr(s.season, 1, 4) AS INTEGER) + 1 = s.event_year AS event_year_ok,
       s.opening_date, s.last_pre_break_date, s.last_game_date, s.event_held,
       coalesce(t.n, 0) AS team_rows, coalesce(p.n, 0) AS player_rows,
       t.first_d AS first_landed_date, t.last_d AS last_landed_date, coalesce(o.n, 0) AS team_rows_outside
FROM season_segments s LEFT JOIN t ON t.SEASON = s.season LEFT JOIN p ON p.SEASON = s.season
LEFT JOIN o ON o.SEASON = s.season
"""

SEASON_INGEST_READ_SQL = f"""
SELECT * FROM ({GAME_LOG_INGEST_SQL}) WHERE CAST(SEASON[1:4] AS INT) BETWEEN 1996 AND 2022
"""
