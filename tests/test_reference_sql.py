"""Each job against its reference SQL at the small scale and on the odd tables
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from courtside.operators import box_scores_sql as bsql
from courtside.operators import game_logs_sql as gsql
from courtside.operators import labels_sql as lsql
from courtside.operators import quality_sql as qsql
from courtside.operators import ratings_sql as rsql
from courtside.plans import jobs

from tests.compare import assert_same_rows

CASES = {
    "clean_game_logs": gsql.CLEAN_GAME_LOGS_SQL,
    "game_log_upsert": gsql.GAME_LOG_UPSERT_SQL,
    "player_log_upsert": gsql.PLAYER_LOG_UPSERT_SQL,
    "team_segment_totals": gsql.TEAM_SEGMENT_TOTALS_SQL,
    "player_segment_totals": gsql.PLAYER_SEGMENT_TOTALS_SQL,
    "player_box_scores": bsql.PLAYER_BOX_SCORES_SQL,
    "team_box_scores": bsql.TEAM_BOX_SCORES_SQL,
    "box_score_rejects": bsql.BOX_SCORE_REJECTS_SQL,
    "box_scores_with_season": bsql.BOX_SCORES_WITH_SEASON_SQL,
    "response_fetch_audit": bsql.RESPONSE_FETCH_AUDIT_SQL,
    "games_to_fetch": bsql.GAMES_TO_FETCH_SQL,
    "box_score_coverage": bsql.BOX_SCORE_COVERAGE_SQL,
    "team_context": rsql.TEAM_CONTEXT_SQL,
    "league_constants": rsql.LEAGUE_CONSTANTS_SQL,
    "player_possessions": rsql.PLAYER_POSSESSIONS_SQL,
    "player_context": rsql.PLAYER_CONTEXT_SQL,
    "team_scoring_terms": rsql.TEAM_SCORING_TERMS_SQL,
    "per": rsql.PER_SQL,
    "scoring_parts": rsql.SCORING_PARTS_SQL,
    "points_produced": rsql.POINTS_PRODUCED_SQL,
    "total_possessions": rsql.TOTAL_POSSESSIONS_SQL,
    "win_shares": rsql.WIN_SHARES_SQL,
    "advanced_stats": rsql.ADVANCED_STATS_SQL,
    "ws_leaderboard": rsql.WS_LEADERBOARD_SQL,
    "rating_summary": rsql.RATING_SUMMARY_SQL,
    "player_season_rates": rsql.PLAYER_SEASON_RATES_SQL,
    "feature_table": rsql.FEATURE_TABLE_SQL,
    "game_log_quality_report": qsql.GAME_LOG_QUALITY_REPORT_SQL,
    "player_log_quality_report": qsql.PLAYER_LOG_QUALITY_REPORT_SQL,
    "stat_corrections": qsql.STAT_CORRECTIONS_SQL,
    "team_player_reconciliation": qsql.TEAM_PLAYER_RECONCILIATION_SQL,
    "player_log_rejects": qsql.PLAYER_LOG_REJECTS_SQL,
    "player_log_ingest": qsql.PLAYER_LOG_INGEST_SQL,
    "game_log_ingest": qsql.GAME_LOG_INGEST_SQL,
    "season_ingest_read": qsql.SEASON_INGEST_READ_SQL,
    "namesake_report": qsql.NAMESAKE_REPORT_SQL,
    "page_fetch_audit": qsql.PAGE_FETCH_AUDIT_SQL,
    "game_log_csv_roundtrip": gsql.CLEAN_GAME_LOGS_SQL,
    "award_page_calendar": lsql.AWARD_PAGE_CALENDAR_SQL,
    "total_win_shares": rsql.TOTAL_WIN_SHARES_SQL,
    "season_calendar": qsql.SEASON_CALENDAR_SQL,
    "normalize_names": lsql.NORMALIZE_NAMES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same_rows(getattr(jobs, name)(spark, root), CASES[name], root)


def test_only_the_asked_seasons_are_read(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    early, late, both = (jobs.season_ingest_read(spark, root, *years) for years in ((1996, 2005), (2006, 2022), (1996, 2022)))
    assert early.count() + late.count() == both.count() > early.count() > 0
    assert early.unionAll(late).exceptAll(both).isEmpty()
    assert {path.split("SEASON=")[1][:7] for path in (r.f for r in early.selectExpr("_metadata.file_path f").distinct().collect())} == {
        r.SEASON for r in early.select("SEASON").distinct().collect()}
    plan = early._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [SEASON" in plan
    none = jobs.season_ingest_read(spark, root, 2005, 2004)
    assert none.isEmpty() and none.schema == both.schema
