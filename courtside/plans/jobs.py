"""Named jobs: each takes a session and the folder of landed tables and returns
the job's result as a DataFrame (nothing is collected). Jobs whose result is a
table for later steps store it under the session's checkpoint folder and return
the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import box_scores, calendar, comparables, game_logs, labels, model, pca, quality, ratings
from courtside.plans import forecast
from courtside.plans.season import SeasonPlan
from courtside.session import materialize, new_workspace
from courtside.sources import csv, ingest
from courtside.sources.current import CurrentLog
from courtside.sources.tables import Feeds


def _plan(spark: SparkSession, root: str) -> SeasonPlan:
    return SeasonPlan.from_path(spark, root)


def _held_out_plan(spark: SparkSession, root: str) -> SeasonPlan:
    """A plan restricted to the held-out seasons, for jobs that only describe them."""
    return SeasonPlan.from_path(spark, root, model.HELD_OUT_YEARS)


# Game logs -------------------------------------------------------------------
def clean_game_logs(spark: SparkSession, root: str) -> DataFrame:
    """One row per game (first landed row), ten-character ids, October-February games of 1996-2022."""
    return materialize(_plan(spark, root).clean_logs, "clean-game-logs")


def _merged_by_month(spark: SparkSession, logs: DataFrame, columns: list[str], entity: str) -> DataFrame:
    """The stored current table after the pulls of each month were merged in turn."""
    stored = CurrentLog(spark, new_workspace(spark, "current-log"), logs.schema, columns, entity)
    month = F.date_trunc("month", "ingested_at")
    for (landed,) in logs.select(month.alias("month")).distinct().orderBy("month").collect():
        stored.merge(logs.where(month == F.lit(landed)))
    return stored.rows()


def game_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current team game log: the latest landed version of each team game."""
    return _merged_by_month(spark, Feeds(spark, root).game_logs, game_logs.GAME_LOG_UPSERT_COLUMNS, "TEAM_ID")


def player_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current player game log: the latest landed version of each player line."""
    return _merged_by_month(spark, Feeds(spark, root).player_game_logs, game_logs.PLAYER_LOG_UPSERT_COLUMNS, "PLAYER_ID")


def player_segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Pre-break season totals per player, named for the last team played for."""
    return materialize(_plan(spark, root).player_totals, "player-totals")


def team_segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Pre-break season totals per team over its played games."""
    return materialize(_plan(spark, root).team_totals, "team-totals")


# Box scores ------------------------------------------------------------------
def player_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Typed player rows of each game's first usable box-score response."""
    return _plan(spark, root).player_box


def team_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Typed team rows of each game's first usable box-score response."""
    return _plan(spark, root).team_box


def box_score_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Box-score responses that cannot be loaded, with the first reason."""
    return box_scores.box_score_rejects(Feeds(spark, root).box_score_responses)


def box_scores_with_season(spark: SparkSession, root: str) -> DataFrame:
    """Player box rows of the team each cleaned game kept, with the season."""
    return _plan(spark, root).box_with_season


def games_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned games still without a usable box score: the next loader run's work list."""
    p = _plan(spark, root)
    return box_scores.games_to_fetch(p.clean_logs, p.feeds.box_score_responses)


def response_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per requested game: fetches, usable and rejected responses, first load time."""
    return box_scores.response_fetch_audit(Feeds(spark, root).box_score_responses)


def box_score_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season: the share of cleaned games that have a usable box score."""
    p = _plan(spark, root)
    return box_scores.box_score_coverage(p.clean_logs, p.feeds.box_score_responses)


# Ratings -----------------------------------------------------------------------
def team_context(spark: SparkSession, root: str) -> DataFrame:
    """Team season totals with mean pace and offensive-rebound share."""
    return _plan(spark, root).team_context


def league_constants(spark: SparkSession, root: str) -> DataFrame:
    """Per season: league totals and the constants both ratings use."""
    return _plan(spark, root).league


def player_possessions(spark: SparkSession, root: str) -> DataFrame:
    """Possessions and pace summed per player season over cleaned box scores."""
    return _plan(spark, root).possessions


def player_context(spark: SparkSession, root: str) -> DataFrame:
    """Player, team and league season totals side by side: the ratings' input."""
    return _plan(spark, root).player_context


def per(spark: SparkSession, root: str) -> DataFrame:
    """Pace-adjusted per-minute efficiency, rescaled to a season mean of 15."""
    return ratings.per(_plan(spark, root).player_context)


def team_scoring_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per team season: scoring possessions, play success rate, rebound weight."""
    return ratings.team_scoring_terms(_plan(spark, root).team_context)


def scoring_parts(spark: SparkSession, root: str) -> DataFrame:
    """Field-goal, assist, free-throw and rebound parts of scoring possessions."""
    return ratings.scoring_parts(_plan(spark, root).player_context)


def points_produced(spark: SparkSession, root: str) -> DataFrame:
    """Points produced per player season, by source."""
    return ratings.points_produced(_plan(spark, root).player_context)


def total_possessions(spark: SparkSession, root: str) -> DataFrame:
    """Possessions used per player season."""
    return ratings.total_possessions(_plan(spark, root).player_context)


def win_shares(spark: SparkSession, root: str) -> DataFrame:
    """Offensive win shares: points produced above a league-average use of possessions."""
    return ratings.win_shares(_plan(spark, root).player_context)


def advanced_stats(spark: SparkSession, root: str) -> DataFrame:
    """The ratings table (PER and offensive win shares), stored best win shares first."""
    rated = ratings.advanced_stats(_plan(spark, root).player_context)
    return ratings.best_first(materialize(rated, "advanced-stats"))


def ws_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every rated player season ranked by win shares, nulls last."""
    return ratings.ws_leaderboard(_plan(spark, root).ratings)


def total_win_shares(spark: SparkSession, root: str) -> DataFrame:
    """Offensive and defensive win shares per player season."""
    return _plan(spark, root).total_win_shares


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per season: team seasons, rated players, missing ratings, mean PER, WS range."""
    p = _plan(spark, root)
    return ratings.rating_summary(p.team_context, p.ratings)


def player_season_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-game means of shooting efficiency, usage and impact per player season."""
    return _plan(spark, root).rates


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 19-column player season table of totals, mean rates and ratings."""
    order = ["SEASON", "PLAYER_ID"]
    return materialize(_plan(spark, root).features.orderBy(*order), "feature-table").orderBy(*order)


# Labels ------------------------------------------------------------------------
def roster_extract(spark: SparkSession, root: str) -> DataFrame:
    """Player names in the two roster tables of every good award page."""
    return _plan(spark, root).roster_names


def note_link_extract(spark: SparkSession, root: str) -> DataFrame:
    """Injured picks and replacements linked from each page's first 'Did not play' note."""
    return _plan(spark, root).note_names


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct trimmed player name with its repaired (alias, ASCII) form."""
    f = Feeds(spark, root)
    return labels.normalize_names(f.player_game_logs, f.name_aliases)


def selection_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (Player, Years) selection labels from the award pages."""
    return materialize(_plan(spark, root).selection_labels, "selection-labels")


def appearance_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Players by number of selections, with their sorted years."""
    return labels.appearance_leaderboard(_plan(spark, root).selection_labels)


def unmatched_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels that match no player season, with the reason."""
    p = _plan(spark, root)
    return labels.unmatched_labels(p.selection_labels, p.features)


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per event year: labels, matched labels and the matched share."""
    p = _plan(spark, root)
    return labels.label_coverage(p.selection_labels, p.features)


def label_player_links(spark: SparkSession, root: str) -> DataFrame:
    """Every selection label with the player it names, or its candidates."""
    p = _plan(spark, root)
    return labels.label_player_links(p.selection_labels, p.feeds.player_game_logs, p.feeds.name_aliases)


def namesake_report(spark: SparkSession, root: str) -> DataFrame:
    """Names held by more than one player id in a season."""
    return labels.namesake_report(Feeds(spark, root).player_game_logs)


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows labelled by exact name and event year, one row per name and year."""
    return _plan(spark, root).training


def page_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per award page: fetches, failures, differing repeats, last good fetch."""
    return labels.page_fetch_audit(Feeds(spark, root).selection_pages)


def award_page_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every award page that should exist, with its fetches and whether it landed."""
    f = Feeds(spark, root)
    return calendar.award_page_calendar(f.selection_pages, f.season_segments)


# Quality ---------------------------------------------------------------------------
def game_log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per season: repeated rows, missing or bad dates, short ids, unplayed games."""
    return quality.game_log_quality_report(Feeds(spark, root).game_logs)


def player_log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per season: repeated and corrected lines, missing values, untrimmed names."""
    return quality.player_log_quality_report(Feeds(spark, root).player_game_logs)


def stat_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Player lines whose statistics changed between pulls, with the columns changed."""
    return quality.stat_corrections(Feeds(spark, root).player_game_logs)


def team_player_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each played team game against the sum of its current player lines."""
    f = Feeds(spark, root)
    return quality.team_player_reconciliation(f.game_logs, f.player_game_logs)


def player_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Player game-log rows that fail validation, with the first rule broken."""
    f = Feeds(spark, root)
    return quality.player_log_rejects(f.player_game_logs, f.season_segments)


# Model -------------------------------------------------------------------------------
def season_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled row marked 'train' or 'score' (held-out event year)."""
    return model.season_holdout(_plan(spark, root).training)


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """The twelve model features per labelled row, missing values as 0."""
    return model.model_features(_plan(spark, root).training)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows split about 80/20 by a seeded hash of their key."""
    return _plan(spark, root).split_rows.select("PLAYER_NAME", "SEASON_YEAR", "AS", "split")


def forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest accuracy on the train and test splits."""
    p = _plan(spark, root)
    return model.forest_scores(p.forest, p.split_rows)


def season_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Forest predictions for the held-out season's players."""
    return _plan(spark, root).predictions


def selection_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Right and wrong predictions of each event year by a model of all other years."""
    return model.selection_backtest(model.model_features(_plan(spark, root).training))


def comparable_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar earlier player seasons of each held-out player."""
    rows = model.model_features(_plan(spark, root).training)
    return comparables.comparable_seasons(rows, max(model.HELD_OUT_YEARS))


def defense_model_trial(spark: SparkSession, root: str) -> DataFrame:
    """The held-out season's predictions with and without defensive features."""
    p = _plan(spark, root)
    return model.defense_model_trial(p.split_rows, p.score_rows, p.defense_features)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of the predictions."""
    return model.classification_metrics(_plan(spark, root).predictions)


def prediction_report(spark: SparkSession, root: str) -> DataFrame:
    """The held-out season's report, written as a headed CSV file and read back."""
    path = f"{new_workspace(spark, 'prediction-report')}/prediction_report"
    csv.write_csv(model.prediction_report(_plan(spark, root).predictions), path, single_file=True)
    return csv.read_csv(spark, path, forecast.REPORT_SCHEMA)


# Principal components ------------------------------------------------------------------
def standardize(spark: SparkSession, root: str) -> DataFrame:
    """The held-out season's features as z-scores."""
    return _held_out_plan(spark, root).z_rows


def pca_scores(spark: SparkSession, root: str) -> DataFrame:
    """The held-out season's players on the two leading principal components."""
    return _held_out_plan(spark, root).pc_scores


def pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Loadings of the two leading components, ranked, with variance shares."""
    return pca.pca_loadings(spark, _held_out_plan(spark, root).components)


def pca_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Players in component space with true and predicted selection and cohort."""
    return pca.pca_cohorts(_held_out_plan(spark, root).pc_scores, _plan(spark, root).predictions)


# Files, ingest and the end-to-end forecast ---------------------------------------------
def game_log_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned game log written as a headed CSV folder and read back."""
    path = new_workspace(spark, "clean-game-logs-csv")
    return csv.csv_round_trip(spark, _plan(spark, root).clean_logs, f"{path}/cleaned_game_logs",
                              csv.CLEAN_GAME_LOGS_SCHEMA)


def game_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid team game-log rows stored by season; invalid rows quarantined."""
    f = Feeds(spark, root)
    return ingest.ingest_game_logs(spark, f.game_logs, f.season_segments,
                                   new_workspace(spark, "game-log-ingest"))


def season_ingest_read(spark: SparkSession, root: str, first_year: int = 1996,
                       last_year: int = 2022) -> DataFrame:
    """Stored team game-log rows of a range of seasons, read from their folders only."""
    f, out = Feeds(spark, root), new_workspace(spark, "season-ingest")
    stored = ingest.ingest_game_logs(spark, f.game_logs, f.season_segments, out)
    return ingest.read_seasons(spark, f"{out}/game_logs", stored.schema, first_year, last_year)


def player_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid player stat lines stored by season; invalid rows quarantined."""
    f = Feeds(spark, root)
    return ingest.ingest_player_logs(spark, f.player_game_logs, f.season_segments,
                                     new_workspace(spark, "player-log-ingest"))


def selection_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every step from the raw feeds to the held-out season's report, tables written."""
    return forecast.run_selection_forecast(spark, root, new_workspace(spark, "selection-forecast"))


def early_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the held-out season as of the break, and four and eight weeks before it."""
    return forecast.early_forecast(_plan(spark, root))


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Season labels and event years checked against the calendar, with landed rows."""
    f = Feeds(spark, root)
    return calendar.season_calendar(f.season_segments, f.game_logs, f.player_game_logs)
