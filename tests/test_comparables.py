import math
import random
import statistics

from courtside.operators import comparables
from courtside.operators.model import FEATURES

SCHEMA = "PLAYER_NAME string, SEASON_YEAR int, TEAM_ABBREVIATION string, AS double, " + ", ".join(f"{f} double" for f in FEATURES)


def made_up_rows(n: int, seed: int = 5) -> list[tuple]:
    """Player seasons with few distinct values, so that distances tie, and one feature
    that never varies."""
    rng = random.Random(seed)
    return [(f"P{i // 4:03d} É" if i % 7 else f"p{i}", 2000 + i % 4, "T", float(i % 5 == 0),
             *[float(rng.randrange(3)) for _ in FEATURES[:-1]], 1.0) for i in range(n)]


def brute_force(rows: list[tuple], year: int, k: int) -> set[tuple]:
    z = {}
    for season in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == season]
        columns = [[r[4 + j] for r in own] for j in range(len(FEATURES))]
        mean, dev = [statistics.fmean(c) for c in columns], [statistics.pstdev(c) for c in columns]
        for r in own:
            z[r[0], season] = [(v - m) / d if d else 0.0 for v, m, d in zip(r[4:], mean, dev)]
    out = set()
    for r in (r for r in rows if r[1] == year):
        near = sorted((round(math.dist(z[r[0], year], z[s[0], s[1]]), 6), -s[1], s[0], s[3]) for s in rows if s[1] < year)
        out |= {(r[0], i + 1, r[3], name, -later, selected, distance) for i, (distance, later, name, selected) in enumerate(near[:k])}
    return out


def test_equals_brute_force_in_any_pieces(spark, monkeypatch):
    rows = made_up_rows(240)
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_force(rows, 2003, 5)
    assert len(want) == 60 * 5
    assert {tuple(r) for r in comparables.comparable_seasons(df, 2003).collect()} == want
    monkeypatch.setattr(comparables, "SEASON_PIECE", 25)
    monkeypatch.setattr(comparables, "HISTORY_PIECE", 40)
    assert {tuple(r) for r in comparables.comparable_seasons(df, 2003).collect()} == want


def test_short_and_missing_history(spark):
    rows = made_up_rows(12)
    df = spark.createDataFrame(rows, SCHEMA)
    found = comparables.comparable_seasons(df, 2001)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 2001, 5) and found.count() == 9  # three earlier rows
    assert comparables.comparable_seasons(df, 2000).count() == 0  # no earlier year
    assert comparables.comparable_seasons(df, 1990).count() == 0  # no such season
