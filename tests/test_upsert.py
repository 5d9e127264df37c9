"""The current-version merge does not depend on how pulls are batched."""

import os
import random

from pyspark.sql import functions as F

from courtside.operators.dedupe import merge_pull
from courtside.operators.game_logs import PLAYER_LOG_UPSERT_COLUMNS, player_log_upsert
from courtside.sources.current import CurrentLog
from courtside.sources.tables import PLAYER_GAME_LOGS, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_batched_merges_equal_one_merge(spark, data_dir):
    logs = read_table(spark, f"{data_dir}/odd", "player_game_logs").select(*PLAYER_LOG_UPSERT_COLUMNS)
    want = _rows(player_log_upsert(logs))
    pulls = sorted(r[0] for r in logs.select("ingested_at").distinct().collect())
    rng = random.Random(11)
    cuts = sorted(rng.sample(range(1, len(pulls)), k=min(3, len(pulls) - 1)))
    bounds = [pulls[0]] + [pulls[c] for c in cuts] + [None]
    current = None
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.col("ingested_at") >= lo
        if hi is not None:
            cond = cond & (F.col("ingested_at") < hi)
        batch = logs.where(cond)
        current = player_log_upsert(batch) if current is None else merge_pull(current, batch, "PLAYER_ID")
    assert _rows(current) == want
    again = merge_pull(current, logs.where(F.col("ingested_at") == pulls[-1]), "PLAYER_ID")
    assert _rows(again) == want  # merging a pull a second time changes nothing


def _files(root) -> dict:
    return {path: os.stat(path).st_mtime_ns for folder, _, names in os.walk(root) for path in (os.path.join(folder, n) for n in names if n.startswith("part-"))}


def test_stored_merges_rewrite_only_what_a_pull_changes(spark, data_dir, tmp_path):
    logs = read_table(spark, f"{data_dir}/odd", "player_game_logs")
    stored = lambda: CurrentLog(spark, str(tmp_path), PLAYER_GAME_LOGS, PLAYER_LOG_UPSERT_COLUMNS, "PLAYER_ID")
    late = F.col("ingested_at") >= "2022-08-01"
    past = stored().merge(logs.where(~late))
    before = _files(tmp_path)
    assert stored().merge(logs.where(~late)) == [] and _files(tmp_path) == before  # nothing new, nothing written

    changed = stored().merge(logs.where(late))
    assert 0 < len(changed) < len(past)  # the season that is being played
    after = _files(tmp_path)
    assert all(after[path] == written for path, written in before.items())
    assert {path.split("game_code=")[1][:5] for path in after.keys() - before.keys() if "game_code=" in path} == set(changed)
    assert _rows(stored().rows()) == _rows(player_log_upsert(logs))


def test_late_arrivals_lose_to_newer_versions(spark, data_dir, tmp_path):
    logs = read_table(spark, f"{data_dir}/odd", "player_game_logs")
    newest = logs.agg(F.max("ingested_at")).first()[0]
    stored = CurrentLog(spark, str(tmp_path), PLAYER_GAME_LOGS, PLAYER_LOG_UPSERT_COLUMNS, "PLAYER_ID")
    stored.merge(logs.where(F.col("ingested_at") == newest))
    stored.merge(logs)
    assert _rows(stored.rows()) == _rows(player_log_upsert(logs))
