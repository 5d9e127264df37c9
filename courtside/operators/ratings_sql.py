"""Reference SQL (DuckDB dialect) for the rating and feature jobs, composed from
the game-log and box-score fragments. Used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from courtside.operators.box_scores_sql import (BOX_SCORES_WITH_SEASON_CTE, CHECKED_RESPONSES_CTE,
                                                PLAYER_BOX_SCORES_CTE, PLAYER_DEFENSE_CTE,
                                                TEAM_BOX_SCORES_CTE)
from courtside.operators.game_logs_sql import (CLEAN_GAME_LOGS_CTE, GAME_LOG_UPSERT_CTE,
                                               PLAYER_LOG_UPSERT_CTE, PLAYER_SEGMENT_TOTALS_CTE,
                                               TEAM_SEGMENT_TOTALS_CTE, TOTALS)


def d(a: str, b: str) -> str:
    """Real division; null for a zero denominator or a null operand."""
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


def sq(x: str) -> str:
    return f"(({x}) * ({x}))"


_TM = ", ".join(f"t.{c} AS {c}_TM" for c in ["GP", "MIN"] + TOTALS)
_LG = ["GP", "FGM", "FGA", "FTM", "FTA", "PF", "PTS", "AST", "OREB", "REB", "TOV"]

RATING_BASE_CTE = f"""
{CLEAN_GAME_LOGS_CTE}, {GAME_LOG_UPSERT_CTE}, {PLAYER_LOG_UPSERT_CTE},
{TEAM_SEGMENT_TOTALS_CTE}, {PLAYER_SEGMENT_TOTALS_CTE},
{CHECKED_RESPONSES_CTE}, {PLAYER_BOX_SCORES_CTE}, {TEAM_BOX_SCORES_CTE}, {BOX_SCORES_WITH_SEASON_CTE},
team_rates AS (
  SELECT b.TEAM_ID, g.SEASON, avg(b.PACE) AS PACE_TM, avg(b.OREB_PCT) AS OREB_PCT_TM
  FROM team_box_scores b JOIN clean_game_logs g ON b.GAME_ID = g.GAME_ID AND b.TEAM_ID = g.TEAM_ID
  GROUP BY b.TEAM_ID, g.SEASON),
team_context AS (
  SELECT t.TEAM_ID, t.SEASON, {_TM}, r.PACE_TM, r.OREB_PCT_TM
  FROM team_segment_totals t JOIN team_rates r ON t.TEAM_ID = r.TEAM_ID AND t.SEASON = r.SEASON),
league_totals AS (
  SELECT SEASON, avg(PACE_TM) AS PACE_LG,
         {", ".join(f"CAST(sum({c}_TM) AS BIGINT) AS {c}_LG" for c in _LG)}
  FROM team_context GROUP BY SEASON),
league_constants AS (
  SELECT *,
    2.0/3.0 - {d(d('0.5 * AST_LG', 'FGM_LG'), d('2 * FGM_LG', 'FTM_LG'))} AS factor,
    {d('PTS_LG', 'FGA_LG - OREB_LG + TOV_LG + 0.44 * FTA_LG')} AS VOP,
    {d('REB_LG - OREB_LG', 'REB_LG')} AS DRB,
    {d('PTS_LG', 'FGA_LG + 0.44 * FTA_LG + TOV_LG')} AS PPP_LG,
    {d('PTS_LG', 'GP_LG')} AS PPG_LG
  FROM league_totals),
player_possessions AS (
  SELECT PLAYER_ID, SEASON, CAST(coalesce(sum(POSS), 0) AS BIGINT) AS POSS_SUM,
         CAST(coalesce(sum(PACE), 0) AS DOUBLE) AS PACE_SUM
  FROM box_scores_with_season GROUP BY PLAYER_ID, SEASON),
player_context AS (
  SELECT p.PLAYER_ID, p.SEASON, p.TEAM_ID, p.PLAYER_NAME, p.GP, p.MIN,
         {", ".join(f"p.{c}" for c in TOTALS)},
         t.MIN_TM, t.PTS_TM, t.FGM_TM, t.FGA_TM, t.FG3M_TM, t.FTM_TM, t.FTA_TM, t.OREB_TM,
         t.AST_TM, t.TOV_TM, t.PACE_TM, t.OREB_PCT_TM, l.PACE_LG, l.FTM_LG, l.FTA_LG, l.PF_LG,
         l.factor, l.VOP, l.DRB, l.PPP_LG, l.PPG_LG
  FROM player_segment_totals p
  JOIN team_context t ON p.TEAM_ID = t.TEAM_ID AND p.SEASON = t.SEASON
  JOIN league_constants l ON p.SEASON = l.SEASON
  WHERE (p.PLAYER_ID, p.SEASON) IN (SELECT (PLAYER_ID, SEASON) FROM player_possessions)),
team_terms AS (
  SELECT *, {d('Team_Scoring_Poss', 'FGA_TM + FTA_TM * 0.4 + TOV_TM')} AS Team_Play
  FROM (SELECT TEAM_ID, SEASON, FGA_TM, FTA_TM, TOV_TM,
               FGM_TM + (1 - {sq('1 - ' + d('FTM_TM', 'FTA_TM'))}) * FTA_TM * 0.4 AS Team_Scoring_Poss
        FROM team_context)),
team_scoring_terms AS (
  SELECT TEAM_ID, SEASON, Team_Scoring_Poss, Team_Play,
         {d('(1 - o) * Team_Play', '(1 - o) * Team_Play + o * (1 - Team_Play)')} AS Team_ORB_Weight
  FROM (SELECT tt.TEAM_ID, tt.SEASON, tt.Team_Scoring_Poss, tt.Team_Play, tc.OREB_PCT_TM AS o
        FROM team_terms tt
        JOIN team_context tc ON tt.TEAM_ID = tc.TEAM_ID AND tt.SEASON = tc.SEASON)),
parts_1 AS (
  SELECT c.*, s.Team_Scoring_Poss, s.Team_Play, s.Team_ORB_Weight,
         {d('MIN', 'MIN_TM / 5.0')} AS share
  FROM player_context c JOIN team_scoring_terms s ON c.TEAM_ID = s.TEAM_ID AND c.SEASON = s.SEASON),
parts_2 AS (
  SELECT *,
    share * 1.14 * {d('AST_TM - AST', 'FGM_TM')}
      + {d(d('AST_TM', 'MIN_TM') + ' * MIN * 5 - AST', d('FGM_TM', 'MIN_TM') + ' * MIN * 5 - FGM')}
        * (1 - share) AS qAST
  FROM parts_1),
parts_3 AS (
  SELECT *,
    1 - 0.5 * {d('PTS - FTM', '2 * FGA')} * qAST AS own,
    {d('(PTS_TM - FTM_TM) - (PTS - FTM)', '2 * (FGA_TM - FGA)')} AS mates
  FROM parts_2),
scoring_parts AS (
  SELECT *,
    FGM * own AS FG_Part, 0.5 * mates * AST AS AST_Part,
    (1 - {sq('1 - ' + d('FTM', 'FTA'))}) * 0.4 * FTA AS FT_Part,
    OREB * Team_ORB_Weight * Team_Play AS ORB_Part,
    1 - {d('OREB_TM', 'Team_Scoring_Poss')} * Team_ORB_Weight * Team_Play AS keep
  FROM parts_3),
produced AS (
  SELECT *,
    2 * (FGM + 0.5 * FG3M) * own AS PProd_FG_Part,
    2 * {d('FGM_TM - FGM + 0.5 * (FG3M_TM - FG3M)', 'FGM_TM - FGM')} * 0.5 * mates * AST AS PProd_AST_Part,
    {d('ORB_Part * PTS_TM', 'Team_Scoring_Poss')} AS PProd_ORB_Part,
    (FG_Part + AST_Part + FT_Part) * keep + ORB_Part AS ScPoss,
    (FGA - FGM) * (1 - 1.07 * OREB_PCT_TM) AS FGxPoss,
    {sq('1 - ' + d('FTM', 'FTA'))} * 0.4 * FTA AS FTxPoss
  FROM scoring_parts),
possessions AS (
  SELECT *,
    (PProd_FG_Part + PProd_AST_Part + FTM) * keep + PProd_ORB_Part AS PProd,
    ScPoss + FGxPoss + FTxPoss + TOV AS TotPoss
  FROM produced),
win_shares AS (
  SELECT *, {d('Marginal_Offense', 'Marginal_PPW')} AS WS
  FROM (SELECT *, PProd - 0.92 * PPP_LG * TotPoss AS Marginal_Offense,
               0.32 * PPG_LG * {d('PACE_TM', 'PACE_LG')} AS Marginal_PPW
        FROM possessions)),
uper AS (
  SELECT *, {d('PACE_LG', 'PACE_TM')} * uPER AS aPER
  FROM (SELECT *, {d('1', 'MIN')} * (FG3M + (2.0/3.0) * AST + (2 - factor * r) * FGM
           + FTM * 0.5 * (1 + (1 - r) + (2.0/3.0) * r)
           - VOP * TOV - VOP * DRB * (FGA - FGM)
           - VOP * 0.44 * (0.44 + 0.56 * DRB) * (FTA - FTM)
           + VOP * (1 - DRB) * (REB - OREB) + VOP * DRB * OREB + VOP * STL + VOP * DRB * BLK
           - PF * ({d('FTM_LG', 'PF_LG')} - 0.44 * {d('FTA_LG', 'PF_LG')} * VOP)) AS uPER
        FROM (SELECT *, {d('AST_TM', 'FGM_TM')} AS r FROM player_context WHERE MIN > 0))),
per AS (
  SELECT u.*, {d('u.aPER * 15', 'm.aPER_LG')} AS PER
  FROM uper u JOIN (SELECT SEASON, avg(aPER) AS aPER_LG FROM uper GROUP BY SEASON) m
    ON u.SEASON = m.SEASON),
advanced_stats AS (
  SELECT p.PLAYER_NAME, p.PLAYER_ID, p.SEASON, p.PER, w.WS
  FROM per p JOIN win_shares w ON p.PLAYER_ID = w.PLAYER_ID AND p.SEASON = w.SEASON),
player_season_rates AS (
  SELECT SEASON, PLAYER_ID, avg(TS_PCT) AS TS_PCT, avg(USG_PCT) AS USG_PCT, avg(PIE) AS PIE
  FROM box_scores_with_season GROUP BY SEASON, PLAYER_ID),
feature_table AS (
  SELECT t.SEASON, t.PLAYER_ID, t.PLAYER_NAME, t.TEAM_ID, t.TEAM_ABBREVIATION, t.GP, t.MIN, t.PTS,
         t.REB, t.AST, t.STL, t.BLK, t.TOV, t.FG3M, r.TS_PCT, r.USG_PCT, r.PIE, a.PER, a.WS
  FROM player_segment_totals t
  JOIN player_season_rates r ON t.SEASON = r.SEASON AND t.PLAYER_ID = r.PLAYER_ID
  JOIN advanced_stats a ON t.SEASON = a.SEASON AND t.PLAYER_ID = a.PLAYER_ID)
"""


def _q(select: str) -> str:
    return f"WITH {RATING_BASE_CTE} {select}"


TEAM_CONTEXT_SQL = _q("SELECT * FROM team_context")
LEAGUE_CONSTANTS_SQL = _q("SELECT * FROM league_constants")
PLAYER_POSSESSIONS_SQL = _q("SELECT * FROM player_possessions")
PLAYER_CONTEXT_SQL = _q("SELECT * FROM player_context")
TEAM_SCORING_TERMS_SQL = _q("SELECT * FROM team_scoring_terms")
PER_SQL = _q("SELECT PLAYER_ID, SEASON, TEAM_ID, uPER, aPER, PER FROM per")
SCORING_PARTS_SQL = _q("SELECT PLAYER_ID, SEASON, TEAM_ID, qAST, FG_Part, AST_Part, FT_Part, "
                       "ORB_Part FROM scoring_parts")
POINTS_PRODUCED_SQL = _q("SELECT PLAYER_ID, SEASON, PProd_FG_Part, PProd_AST_Part, PProd_ORB_Part, "
                         "PProd FROM possessions")
TOTAL_POSSESSIONS_SQL = _q("SELECT PLAYER_ID, SEASON, ScPoss, FGxPoss, FTxPoss, TotPoss FROM possessions")
WIN_SHARES_SQL = _q("SELECT PLAYER_ID, SEASON, Marginal_Offense, Marginal_PPW, WS FROM win_shares")
ADVANCED_STATS_SQL = _q("SELECT * FROM advanced_stats")
WS_LEADERBOARD_SQL = _q(
    "SELECT row_number() OVER (ORDER BY WS DESC NULLS LAST, SEASON, PLAYER_ID) AS ws_rank, "
    "PLAYER_ID, SEASON, PLAYER_NAME, WS FROM advanced_stats")
RATING_SUMMARY_SQL = _q("""
SELECT coalesce(t.SEASON, a.SEASON) AS SEASON, coalesce(t.n, 0) AS team_seasons,
       coalesce(a.rated, 0) AS rated, coalesce(a.null_per, 0) AS null_per,
       coalesce(a.null_ws, 0) AS null_ws, a.mean_per, a.min_ws, a.max_ws
FROM (SELECT SEASON, count(*) AS n FROM team_context GROUP BY SEASON) t
FULL JOIN (SELECT SEASON, count(*) AS rated, count(*) FILTER (WHERE PER IS NULL) AS null_per,
                  count(*) FILTER (WHERE WS IS NULL) AS null_ws, avg(PER) AS mean_per,
                  min(WS) AS min_ws, max(WS) AS max_ws
           FROM advanced_stats GROUP BY SEASON) a ON t.SEASON = a.SEASON
""")
PLAYER_SEASON_RATES_SQL = _q("SELECT * FROM player_season_rates")
FEATURE_TABLE_SQL = _q("SELECT * FROM feature_table")
TOTAL_WIN_SHARES_SQL = f"""
WITH {RATING_BASE_CTE}, {PLAYER_DEFENSE_CTE},
defense AS (
  SELECT d.PLAYER_ID, g.SEASON, avg(d.DEF_RATING) AS DEF_RATING
  FROM player_defense d JOIN clean_game_logs g ON d.GAME_ID = g.GAME_ID AND d.TEAM_ID = g.TEAM_ID
  GROUP BY d.PLAYER_ID, g.SEASON),
rated AS (
  SELECT c.*, d.DEF_RATING, c.PACE_TM * c.MIN_TM / 240 AS DEF_POSS
  FROM player_context c LEFT JOIN defense d ON c.PLAYER_ID = d.PLAYER_ID AND c.SEASON = d.SEASON
  WHERE c.MIN > 0),
halves AS (
  SELECT r.*, w.WS AS OWS, {d(d('r.MIN', 'r.MIN_TM') + ' * DEF_POSS * (1.08 * r.VOP - DEF_RATING / 100)',
                             '0.32 * r.PPG_LG * ' + d('r.PACE_TM', 'r.PACE_LG'))} AS DWS
  FROM rated r JOIN win_shares w ON r.PLAYER_ID = w.PLAYER_ID AND r.SEASON = w.SEASON)
SELECT PLAYER_ID, SEASON, PLAYER_NAME, TEAM_ID, DEF_RATING, DEF_POSS, DWS, OWS, OWS + DWS AS TOTAL_WS FROM halves
"""
