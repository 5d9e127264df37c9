import random

from pyspark.sql import functions as F

from courtside.operators.ranking import global_rank


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = []
    for pid in range(600):
        roll = rng.random()
        ws = None if roll < 0.15 else (0.0 if roll < 0.45 else round(rng.uniform(-2, 3), 3))
        rows.append((pid, f"{1996 + rng.randrange(5)}-xx", ws))
    df = spark.createDataFrame(rows, "PLAYER_ID long, SEASON string, WS double").repartition(5)
    ranked = global_rank(df, "r", F.col("WS"), descending=True, tie_breakers=["SEASON", "PLAYER_ID"],
                         buckets=8)
    got = [(r.r, r.PLAYER_ID) for r in ranked.collect()]
    want = sorted(rows, key=lambda t: (t[2] is None, -(t[2] or 0.0), t[1], t[0]))
    assert sorted(got) == [(i + 1, t[0]) for i, t in enumerate(want)]


def test_global_rank_empty_and_all_null(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None)], "PLAYER_ID long, SEASON string, WS double")
    ranked = global_rank(df, "r", F.col("WS"), True, ["SEASON", "PLAYER_ID"])
    assert sorted((r.r, r.PLAYER_ID) for r in ranked.collect()) == [(1, 1), (2, 2)]
    empty = df.where("false")
    assert global_rank(empty, "r", F.col("WS"), True, ["SEASON", "PLAYER_ID"]).count() == 0
