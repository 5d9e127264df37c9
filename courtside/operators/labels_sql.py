"""Reference SQL (DuckDB dialect) for name repair, over views named after the
landed tables. Used by the tests to check the Spark job independently.

DuckDB's ``strip_accents`` removes combining marks after canonical
decomposition but keeps letters without a decomposition, so those are spelled
out first, as the repair rule lists them. ``strip_accents`` also strips marks
from letters of other scripts, which the repair rule keeps, so this SQL states
the rule for Latin-script names (all landed names are).
"""

from __future__ import annotations

from courtside.functions.names import LETTER_SPELLINGS


def _spelled(expr: str) -> str:
    for letter, spelling in LETTER_SPELLINGS.items():
        expr = f"replace({expr}, '{letter}', '{spelling}')"
    return expr


NORMALIZE_NAMES_SQL = f"""
WITH names AS (
  SELECT DISTINCT regexp_replace(PLAYER_NAME, '^\\s+|\\s+$', '', 'g') AS raw_name
  FROM player_game_logs),
aliases AS (
  SELECT alias_token, min(canonical_name) AS canonical_name
  FROM name_aliases WHERE alias_token IS NOT NULL GROUP BY alias_token)
SELECT n.raw_name,
       coalesce(a.canonical_name, strip_accents({_spelled('n.raw_name')})) AS repaired_name
FROM names n LEFT JOIN aliases a ON split_part(n.raw_name, ' ', 1) = a.alias_token
"""

AWARD_PAGE_CALENDAR_SQL = """
WITH years AS (
  SELECT CAST(y AS INTEGER) AS event_year FROM range(1996, 2024) t(y)
  WHERE y NOT IN (SELECT event_year FROM season_segments WHERE NOT event_held)),
cut AS (
  SELECT *, length(url) - strpos(reverse(url), reverse(event_year::VARCHAR)) - 3 AS before
  FROM selection_pages WHERE contains(url, event_year::VARCHAR)),
fetched AS (
  SELECT url[:before] || '{}' || url[before + 5:] AS series, event_year, status_code = 200 AND html IS NOT NULL AS good, fetched_at
  FROM cut)
SELECT s.series, y.event_year, replace(s.series, '{}', y.event_year::VARCHAR) AS url, count(f.series) AS fetches,
       coalesce(bool_or(f.good), false) AS landed, max(f.fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT series FROM fetched) s CROSS JOIN years y
LEFT JOIN fetched f ON f.series = s.series AND f.event_year = y.event_year
GROUP BY s.series, y.event_year
"""
