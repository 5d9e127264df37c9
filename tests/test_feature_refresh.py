"""A feature table that is refreshed run by run equals one computed from all rows."""

import os

import pytest
from pyspark.sql import functions as F

from courtside.plans.season import SeasonPlan
from courtside.sources.tables import Feeds
from courtside.streaming.feature_table import FeatureTable


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _files(root) -> dict:
    return {path: os.stat(path).st_mtime_ns for folder, _, names in os.walk(root) for path in (os.path.join(folder, n) for n in names if n.startswith("part-"))}


def _whole(feeds, *landed):
    """The features of given rows, computed at once."""
    every = Feeds(feeds.spark, feeds.root)
    every.game_logs, every.player_game_logs, every.box_score_responses = landed
    return SeasonPlan(every).features


def test_runs_in_turn_equal_one_pass(spark, data_dir, tmp_path, monkeypatch):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    logs, lines, responses = feeds.game_logs, feeds.player_game_logs, feeds.box_score_responses
    table = lambda: FeatureTable(spark, str(tmp_path), feeds.season_segments)
    late = F.col("ingested_at") >= "2022-08-01"  # the season that is being played
    late_games = logs.where(late).select(F.col("GAME_ID"))
    none = (logs.limit(0), lines.limit(0), responses.limit(0))

    # All responses arrive with the first run, those of later games before their log rows.
    past = table().refresh(logs.where(~late), lines.where(~late), responses)
    before, first = _files(tmp_path / "seasons"), _rows(table().rows())
    assert late_games.count() > 0 and first == _rows(_whole(feeds, logs.where(~late), lines.where(~late), responses))

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(FeatureTable, "_computed", stop)
        table().refresh(logs.where(late), lines.where(late), none[2])
    assert _rows(table().rows()) == first  # readers see nothing of a run that stopped

    changed = table().refresh(*none)  # the next run completes it
    assert 0 < len(changed) < len(past)
    assert _rows(table().rows()) == _rows(_whole(feeds, logs, lines, responses))
    after = _files(tmp_path / "seasons")
    assert all(after[path] == written for path, written in before.items())
    assert {path.split("SEASON=")[1][:7] for path in after.keys() - before.keys()} == set(changed)

    every = _files(tmp_path)
    assert table().refresh(logs, lines, responses) == [] and _files(tmp_path) == every  # nothing new, nothing written


def test_rows_filed_under_another_season(spark, data_dir, tmp_path):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    old, new = "2020-21", "2021-22"
    logs, lines = (df.where(F.col("SEASON").isin(old, new)) for df in (feeds.game_logs, feeds.player_game_logs))
    responses = feeds.box_score_responses.join(logs.select(F.lpad("GAME_ID", 10, "0").alias("game_id")), "game_id", "left_semi").select(*feeds.box_score_responses.columns)
    table = FeatureTable(spark, str(tmp_path), feeds.season_segments)
    assert table.refresh(logs, lines, responses) == [old, new]

    # Made up for the test: newer versions file every row of the earlier season under the later one.
    def refiled(df):
        return df.where(F.col("SEASON") == old).withColumns({
            "SEASON": F.lit(new), "log_seq": F.col("log_seq") + 10**12, "ingested_at": F.col("ingested_at") + F.expr("interval 9 years")}).select(*df.columns)

    moved_logs, moved = refiled(logs), refiled(lines)
    assert table.refresh(moved_logs, moved, responses.limit(0)) == [old, new]
    rows = table.rows()
    assert {r[0] for r in rows.select("SEASON").distinct().collect()} == {new}  # the earlier season has no rows left
    assert _rows(rows) == _rows(_whole(feeds, logs.unionAll(moved_logs), lines.unionAll(moved), responses))
