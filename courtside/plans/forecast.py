"""End-to-end selection forecast: raw feeds, responses and pages to the report.

Each stage's result is written as a table under ``out_root`` and read back
before the next stage uses it. Stored tables cut the lineage, so a lost
executor recomputes from files instead of from the raw feeds, and every
intermediate table stays available for inspection. Rerunning on unchanged
input rewrites identical tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators import features, game_logs, labels, model, ratings
from courtside.operators.box_scores import box_scores_with_season
from courtside.plans.season import SeasonPlan
from courtside.sources.csv import read_csv, write_csv
from courtside.sources.tables import Feeds
from courtside.streaming.box_scores import BoxScoreStore

REPORT_SCHEMA = T.StructType([
    T.StructField("PLAYER_NAME", T.StringType()), T.StructField("TEAM_ABBREVIATION", T.StringType()),
    T.StructField("AS", T.DoubleType()), T.StructField("PRED_AS", T.DoubleType()),
    T.StructField("CORRECT_PRED", T.StringType())])

EARLY_FORECAST_SCHEMA = ("weeks_before int, PLAYER_NAME string, PLAYER_ID long, TEAM_ABBREVIATION string, GP long, PTS long, "
                         "PER double, WS double, AS double, PRED_AS double")

SIDE_BY_SIDE = 3  # forecasts, or tables of one forecast, made at a time


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _side_by_side(spark: SparkSession, *steps: Callable[[], DataFrame | None]) -> list[DataFrame | None]:
    """The results of steps that don't need each other; one's tasks fill the cores that
    another leaves free."""
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in started]


def run_selection_forecast(spark: SparkSession, root: str, out_root: str,
                           held_out=model.HELD_OUT_YEARS) -> DataFrame:
    """Run every step and return the held-out season's report (also written as
    a headed CSV file under ``out_root``/prediction_report)."""
    out = out_root.rstrip("/")
    feeds = Feeds(spark, root)
    feeds.check_all()

    store = BoxScoreStore(spark, f"{out}/box_scores")

    def labelled() -> DataFrame:
        pages = feeds.selection_pages
        found = _stored(spark, labels.selection_labels(
            labels.roster_extract(pages), labels.note_link_extract(pages), feeds.name_aliases),
            f"{out}/selection_labels")
        write_csv(found.orderBy("Years", "Player"), f"{out}/selection_labels_csv")
        return found

    # These need only the feeds. Parsing the responses takes longest, so it starts first.
    _, player_totals, clean, team_totals, selection = _side_by_side(
        spark,
        lambda: store.load(feeds.box_score_responses, batch_id=1),
        lambda: _stored(spark, game_logs.player_segment_totals(
            feeds.player_game_logs, feeds.season_segments), f"{out}/player_segment_totals"),
        lambda: _stored(spark, game_logs.clean_game_logs(feeds.game_logs), f"{out}/cleaned_game_logs"),
        lambda: _stored(spark, game_logs.team_segment_totals(
            feeds.game_logs, feeds.season_segments), f"{out}/team_segment_totals"),
        labelled)
    player_box, team_box = store.player_rows(), store.team_rows()

    with_season = box_scores_with_season(player_box, clean)
    team_ctx = ratings.team_context(team_box, clean, team_totals)
    context = ratings.player_context(player_totals, ratings.player_possessions(with_season),
                                     team_ctx, ratings.league_constants(team_ctx))
    rated = _stored(spark, ratings.advanced_stats(context), f"{out}/advanced_player_stats")
    feats = _stored(spark, features.feature_table(
        player_totals, features.player_season_rates(with_season), rated),
        f"{out}/final_player_stats")

    training = _stored(spark, labels.training_table(feats, selection), f"{out}/training_data")

    rows = model.with_part(model.model_features(training), held_out)
    split = model.train_test_split(rows.where("part = 'train'"))
    forest = model.fit_forest(split.where("split = 'train'"))
    report = model.prediction_report(
        model.season_predictions(forest, rows.where("part = 'score'")))
    write_csv(report, f"{out}/prediction_report", single_file=True)
    return read_csv(spark, f"{out}/prediction_report", REPORT_SCHEMA)


def early_forecast(plan: SeasonPlan, weeks_before: tuple[int, ...] = (0, 4, 8)) -> DataFrame:
    """The held-out season's forecast from the games up to the break and up to some weeks
    before it, one row per number of weeks and player.

    Every forecast has its own totals, ratings and forest, all as of the same week of
    each season, so the model learns from seasons as short as the one it scores. The
    forecasts don't depend on each other and are made side by side, so that one's tasks
    fill the cores that another leaves free.
    """
    def forecast(weeks: int, early: SeasonPlan) -> DataFrame | None:
        known = early.training.select(*model.KEY, "PLAYER_ID", "GP", "PTS", "PER", "WS")
        if early.score_rows.isEmpty() or early.split_rows.where("split = 'train'").isEmpty():
            return None  # too early in the season for any player to be rated
        return early.predictions.join(known, model.KEY).select(
            F.lit(weeks).alias("weeks_before"), "PLAYER_NAME", "PLAYER_ID", "TEAM_ABBREVIATION", "GP", "PTS", "PER", "WS", "AS", "PRED_AS")

    # What the forecasts share is stored here, before they start.
    plans = [plan.before_break(weeks) for weeks in weeks_before]
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        found = pool.map(inheritable_thread_target(plan.feeds.spark)(forecast), weeks_before, plans)
        parts = [part for part in found if part is not None]
    if not parts:
        return plan.feeds.spark.createDataFrame([], EARLY_FORECAST_SCHEMA)
    return reduce(DataFrame.unionAll, parts)
