"""Reference SQL (DuckDB dialect) for the box-score jobs, over views named after
the landed tables. Used by the tests to check the Spark jobs independently."""

from __future__ import annotations

from courtside.operators.game_logs_sql import CLEAN_GAME_LOGS_CTE

CHECKED_RESPONSES_CTE = """
valid_bodies AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
  FROM box_score_responses),
with_sets AS (
  SELECT *,
    list_filter(CAST(json_extract(doc, '$.resultSets') AS JSON[]),
                lambda x: json_extract_string(x, '$.name') = 'PlayerStats')[1] AS ps,
    list_filter(CAST(json_extract(doc, '$.resultSets') AS JSON[]),
                lambda x: json_extract_string(x, '$.name') = 'TeamStats')[1] AS ts
  FROM valid_bodies),
checked AS (
  SELECT response_id, game_id, requested_at, status_code, body, ps, ts,
    CASE WHEN body IS NULL OR trim(body, ' \t\n\r') = '' THEN 'no_body'
         WHEN doc IS NULL THEN 'not_json'
         WHEN NOT coalesce(ps IS NOT NULL AND ts IS NOT NULL
                  AND json_array_length(ps, '$.headers') > 0 AND json_array_length(ps, '$.rowSet') > 0
                  AND json_array_length(ts, '$.headers') > 0 AND json_array_length(ts, '$.rowSet') > 0,
                  false) THEN 'no_rows'
    END AS reason
  FROM with_sets),
chosen AS (
  SELECT c.* FROM checked c
  JOIN (SELECT game_id, arg_min(response_id, (requested_at, response_id)) AS response_id
        FROM checked WHERE reason IS NULL GROUP BY game_id) w USING (response_id))
"""


def _field(name: str, kind: str) -> str:
    raw = f"json_extract_string(row, '$[' || (list_position(headers, '{name}') - 1) || ']')"
    if kind == "string":
        return f"{raw} AS {name}"
    if kind == "double":
        return f"TRY_CAST({raw} AS DOUBLE) AS {name}"
    if kind == "bigint":
        return f"CAST(TRY_CAST({raw} AS DOUBLE) AS BIGINT) AS {name}"
    return (f"(TRY_CAST(split_part({raw}, ':', 1) AS DOUBLE) "
            f"+ TRY_CAST(split_part({raw}, ':', 2) AS DOUBLE) / 60.0) AS {name}")


_PLAYER = [("GAME_ID", "string"), ("TEAM_ID", "bigint"), ("TEAM_ABBREVIATION", "string"),
           ("PLAYER_ID", "bigint"), ("PLAYER_NAME", "string"), ("COMMENT", "string"),
           ("MIN", "minutes"), ("POSS", "bigint"), ("PACE", "double"), ("OREB_PCT", "double"),
           ("TS_PCT", "double"), ("USG_PCT", "double"), ("PIE", "double")]
_TEAM = [("GAME_ID", "string"), ("TEAM_ID", "bigint"), ("TEAM_ABBREVIATION", "string"),
         ("MIN", "minutes"), ("POSS", "bigint"), ("PACE", "double"), ("OREB_PCT", "double"),
         ("PIE", "double")]


def _rows_cte(name: str, which: str, fields) -> str:
    cols = ",\n         ".join(_field(n, k) for n, k in fields)
    return f"""
{name} AS (
  SELECT {cols}, response_id
  FROM (SELECT DISTINCT response_id, headers, row FROM (
          SELECT response_id, CAST(json_extract({which}, '$.headers') AS VARCHAR[]) AS headers,
                 unnest(CAST(json_extract({which}, '$.rowSet') AS JSON[])) AS row
          FROM chosen)))
"""


PLAYER_BOX_SCORES_CTE = _rows_cte("player_box_scores", "ps", _PLAYER)
TEAM_BOX_SCORES_CTE = _rows_cte("team_box_scores", "ts", _TEAM)

# As the player box scores, with the rating that only the defensive win shares need.
PLAYER_DEFENSE_CTE = _rows_cte("player_defense", "ps", [
    ("GAME_ID", "string"), ("TEAM_ID", "bigint"), ("PLAYER_ID", "bigint"), ("DEF_RATING", "double")])

PLAYER_BOX_SCORES_SQL = (f"WITH {CHECKED_RESPONSES_CTE}, {PLAYER_BOX_SCORES_CTE} "
                         "SELECT * FROM player_box_scores")
TEAM_BOX_SCORES_SQL = (f"WITH {CHECKED_RESPONSES_CTE}, {TEAM_BOX_SCORES_CTE} "
                       "SELECT * FROM team_box_scores")
BOX_SCORE_REJECTS_SQL = (f"WITH {CHECKED_RESPONSES_CTE} SELECT response_id, game_id, requested_at, "
                         "status_code, reason FROM checked WHERE reason IS NOT NULL")

BOX_SCORES_WITH_SEASON_CTE = """
box_scores_with_season AS (
  SELECT p.GAME_ID, p.TEAM_ID, p.PLAYER_ID, p.PLAYER_NAME, p.MIN, p.POSS, p.PACE, p.OREB_PCT,
         p.TS_PCT, p.USG_PCT, p.PIE, g.SEASON
  FROM player_box_scores p JOIN clean_game_logs g ON p.GAME_ID = g.GAME_ID AND p.TEAM_ID = g.TEAM_ID)
"""
BOX_SCORES_WITH_SEASON_SQL = (
    f"WITH {CLEAN_GAME_LOGS_CTE}, {CHECKED_RESPONSES_CTE}, {PLAYER_BOX_SCORES_CTE}, "
    f"{BOX_SCORES_WITH_SEASON_CTE} SELECT * FROM box_scores_with_season")

RESPONSE_FETCH_AUDIT_SQL = f"""
WITH {CHECKED_RESPONSES_CTE}
SELECT game_id, count(*) AS attempts, count(*) FILTER (WHERE reason IS NULL) AS loadable,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       min(requested_at) FILTER (WHERE reason IS NULL) AS first_loaded_at,
       count(*) FILTER (WHERE reason IS NULL) > 0 AS loaded
FROM checked GROUP BY game_id
"""

GAMES_TO_FETCH_SQL = f"""
WITH {CLEAN_GAME_LOGS_CTE}, {CHECKED_RESPONSES_CTE},
summary AS (SELECT game_id, count(*) AS attempts, max(requested_at) AS last_requested_at,
                   count(*) FILTER (WHERE reason IS NULL) AS n_ok
            FROM checked GROUP BY game_id)
SELECT g.GAME_ID, g.GAME_DATE, g.SEASON, coalesce(s.attempts, 0) AS attempts, s.last_requested_at
FROM clean_game_logs g LEFT JOIN summary s ON s.game_id = g.GAME_ID
WHERE coalesce(s.n_ok, 0) = 0
"""

BOX_SCORE_COVERAGE_SQL = f"""
WITH {CLEAN_GAME_LOGS_CTE}, {CHECKED_RESPONSES_CTE},
ok AS (SELECT DISTINCT game_id FROM checked WHERE reason IS NULL)
SELECT g.SEASON, count(*) AS games, count(ok.game_id) AS loaded,
       count(*) - count(ok.game_id) AS missing, count(ok.game_id) / count(*) AS coverage
FROM clean_game_logs g LEFT JOIN ok ON ok.game_id = g.GAME_ID
GROUP BY g.SEASON
"""
