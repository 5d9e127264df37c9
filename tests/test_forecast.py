"""The end-to-end forecast: reruns rewrite identical tables; a missing input
column fails the job before anything is written."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from courtside.operators import game_logs, model
from courtside.plans.forecast import early_forecast, run_selection_forecast
from courtside.plans.season import SeasonPlan
from courtside.sources.tables import SchemaMismatch
from courtside.streaming.box_scores import BoxScoreStore

TABLES = ["cleaned_game_logs", "player_segment_totals", "team_segment_totals",
          "advanced_player_stats", "final_player_stats", "selection_labels", "training_data"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_rewrites_identical_tables(spark, small, tmp_path):
    out = str(tmp_path / "out")
    first = _rows(run_selection_forecast(spark, small, out))
    stored = {t: _rows(spark.read.parquet(f"{out}/{t}")) for t in TABLES}
    again = _rows(run_selection_forecast(spark, small, out))
    assert again == first
    for t in TABLES:
        assert _rows(spark.read.parquet(f"{out}/{t}")) == stored[t], t
    report = spark.read.option("header", "true").csv(f"{out}/prediction_report")
    assert report.columns == ["PLAYER_NAME", "TEAM_ABBREVIATION", "AS", "PRED_AS", "CORRECT_PRED"]


def test_missing_column_fails_before_writing(spark, small, tmp_path):
    broken = tmp_path / "broken"
    broken.mkdir()
    for name in ["game_logs", "box_score_responses", "selection_pages", "season_segments",
                 "name_aliases"]:
        os.symlink(os.path.join(small, f"{name}.parquet"), broken / f"{name}.parquet")
    (spark.read.parquet(os.path.join(small, "player_game_logs.parquet")).drop("PTS")
     .write.parquet(str(broken / "player_game_logs.parquet")))
    out = tmp_path / "out"
    with pytest.raises(SchemaMismatch, match="PTS"):
        run_selection_forecast(spark, str(broken), str(out))
    assert not out.exists()


def test_earlier_forecasts_know_fewer_games(spark, small):
    plan = SeasonPlan.from_path(spark, small)
    games = lambda weeks: plan.before_break(weeks).player_totals.agg(F.sum("GP")).first()[0]
    assert games(0) == plan.player_totals.agg(F.sum("GP")).first()[0] > games(8) > 0
    late = plan.before_break(0).clean_logs.join(plan.feeds.season_segments.withColumnRenamed("season", "SEASON"), "SEASON")
    assert late.where("GAME_DATE > last_pre_break_date").isEmpty()
    found = early_forecast(plan, (0, 8)).collect()
    assert {r.weeks_before for r in found} == {0, 8} and {r.PRED_AS for r in found} <= {0.0, 1.0}
    assert len({(r.weeks_before, r.PLAYER_NAME) for r in found}) == len(found)
    assert early_forecast(plan, (40,)).isEmpty()


def test_forecasts_are_made_side_by_side(spark, small, monkeypatch):
    together = threading.Barrier(2, timeout=240)  # passed only when two forests are due at once
    fit = model.fit_forest

    def fit_together(rows, *args, **settings):
        together.wait()
        return fit(rows, *args, numTrees=2, **settings)

    monkeypatch.setattr(model, "fit_forest", fit_together)
    found = early_forecast(SeasonPlan.from_path(spark, small), (0, 4))
    assert {r.weeks_before for r in found.select("weeks_before").distinct().collect()} == {0, 4}


def test_responses_load_beside_the_season_totals(spark, small, tmp_path, monkeypatch):
    together = threading.Barrier(2, timeout=60)  # passed only when both steps are due at once

    class Met(Exception):
        pass

    def meet(*args, **settings):
        together.wait()
        raise Met

    monkeypatch.setattr(BoxScoreStore, "load", meet)
    monkeypatch.setattr(game_logs, "player_segment_totals", meet)
    with pytest.raises(Met):
        run_selection_forecast(spark, small, str(tmp_path / "out"))
