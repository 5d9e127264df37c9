"""Incremental and streaming loads end with the same sinks as one batch pass,
whatever the run sizes, reruns or interruptions."""

import glob
import os
import shutil
import tempfile

import pytest

from courtside.operators import box_scores
from courtside.operators.game_logs import player_log_upsert
from courtside.sources.tables import read_table
from courtside.streaming.box_scores import BoxScoreStore, load_in_runs, run_box_score_stream
from courtside.streaming.live_logs import LiveLogTable, run_live_log_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _runs(df, ts, n):
    order = df.orderBy(ts, df.columns[0]).collect()
    size = (len(order) + n - 1) // n
    chunks = [order[i:i + size] for i in range(0, len(order), size)]
    return [df.sparkSession.createDataFrame(c, df.schema) for c in chunks]


@pytest.fixture(scope="module")
def responses(spark, small):
    return read_table(spark, small, "box_score_responses")


def test_runs_reruns_and_interruptions(spark, responses, tmp_path):
    r1, r2, r3 = _runs(responses, "requested_at", 3)
    store = BoxScoreStore(spark, str(tmp_path / "store"))
    store.load(r1, 1)
    store.load(r2, 2, sinks=("player",))  # stops before the team sink
    store.load(r2.unionByName(r3), 3)  # the next run completes it
    before = _rows(store.player_rows())
    store.load(r1, 4)  # a rerun adds nothing
    assert _rows(store.player_rows()) == before
    assert before == _rows(box_scores.player_box_scores(responses))
    assert _rows(store.team_rows()) == _rows(box_scores.team_box_scores(responses))
    assert _rows(store.rejects()) == _rows(box_scores.box_score_rejects(responses))
    store.load(r2, 2)  # a replayed batch rewrites only its own partition
    assert _rows(store.player_rows()) == before


def test_reload_all(spark, responses, tmp_path):
    store = BoxScoreStore(spark, str(tmp_path / "store"))
    store.load(responses.limit(20), 1)
    store.reload_all(responses)
    assert _rows(store.player_rows()) == _rows(box_scores.player_box_scores(responses))


def _land(df, landing, index):
    tmp = tempfile.mkdtemp(prefix="land-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/x")
    part = sorted(glob.glob(f"{tmp}/x/part-*.parquet"))[0]
    target = os.path.join(landing, f"arrival-{index:03d}.parquet")
    shutil.copyfile(part, target)
    os.utime(target, (1_700_000_000 + 10 * index, 1_700_000_000 + 10 * index))


def test_box_score_stream_resumes(spark, responses, tmp_path):
    runs = _runs(responses, "requested_at", 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    store = BoxScoreStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    for i in (0, 1):
        _land(runs[i], str(landing), i)
    run_box_score_stream(spark, str(landing), store, ckpt)
    for i in (2, 3):
        _land(runs[i], str(landing), i)
    run_box_score_stream(spark, str(landing), store, ckpt)
    run_box_score_stream(spark, str(landing), store, ckpt)  # nothing new
    assert _rows(store.team_rows()) == _rows(box_scores.team_box_scores(responses))
    assert _rows(store.player_rows()) == _rows(box_scores.player_box_scores(responses))


def test_live_log_stream_matches_upsert(spark, small, tmp_path):
    logs = read_table(spark, small, "player_game_logs")
    runs = _runs(logs, "ingested_at", 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    table = LiveLogTable(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    _land(runs[0], str(landing), 0)
    run_live_log_stream(spark, str(landing), table, ckpt)
    first = _rows(table.current())
    assert table.compact() is not None
    assert _rows(table.current()) == first  # a snapshot changes nothing
    _land(runs[2], str(landing), 1)  # a later pull lands before an earlier one
    _land(runs[1], str(landing), 2)
    run_live_log_stream(spark, str(landing), table, ckpt)
    want = _rows(player_log_upsert(logs).select(*table.current().columns))
    assert _rows(table.current()) == want
    table.compact()
    assert _rows(table.current()) == want


def test_live_log_keeps_rows_of_streams_with_new_checkpoints(spark, small, tmp_path):
    logs = read_table(spark, small, "player_game_logs")
    table = LiveLogTable(spark, str(tmp_path / "store"))
    for i, run in enumerate(_runs(logs, "ingested_at", 3)):
        landing = tmp_path / f"landing-{i}"
        landing.mkdir()
        _land(run, str(landing), 0)
        run_live_log_stream(spark, str(landing), table, str(tmp_path / f"ckpt-{i}"))
        if i < 2:
            table.compact()
    assert _rows(table.current()) == _rows(player_log_upsert(logs).select(*table.current().columns))


def test_batch_without_usable_responses(spark, responses, tmp_path):
    store = BoxScoreStore(spark, str(tmp_path / "store"))
    store.load(responses, 1)
    before = _rows(store.player_rows())
    bad = responses.where("body IS NULL")  # only rejects, no game to load
    store.load(bad, 2)
    store.load(responses.where("false"), 3)  # an empty run
    assert _rows(store.player_rows()) == before
    assert _rows(store.rejects()) == _rows(box_scores.box_score_rejects(responses))


def test_separate_loads_keep_each_other_s_rows(spark, responses, tmp_path):
    whole, parts = BoxScoreStore(spark, f"{tmp_path}/whole"), BoxScoreStore(spark, f"{tmp_path}/parts")
    load_in_runs(whole, [responses])
    load_in_runs(parts, [responses.where("response_id % 2 = 0")])
    load_in_runs(parts, [responses.where("response_id % 2 = 1")])
    games = lambda store: {r[0] for r in store.player_rows().select("GAME_ID").distinct().collect()}
    assert games(parts) == games(whole)
