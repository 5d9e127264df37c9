"""A one-season worked example of the rating formulas, with values computed by
hand from the formulas (invented teams and players)."""

import pytest

from courtside.operators import ratings

TEAM_COLS = ["TEAM_ID", "GP", "MIN", "PTS", "FGM", "FGA", "FG3M", "FTM", "FTA", "OREB", "REB", "AST",
             "STL", "BLK", "TOV", "PF", "PACE", "OREB_PCT"]
TEAMS = [(1, 10, 2400, 1080, 400, 860, 100, 180, 230, 110, 440, 240, 75, 50, 140, 200, 98, 0.26),
         (2, 10, 2400, 1000, 380, 880, 80, 160, 220, 120, 430, 210, 70, 45, 150, 210, 94, 0.28)]
PLAYER_COLS = ["PLAYER_ID", "TEAM_ID", "MIN", "PTS", "FGM", "FGA", "FG3M", "FTM", "FTA", "OREB",
               "REB", "AST", "STL", "BLK", "TOV", "PF"]
PLAYERS = [(1, 1, 360, 275, 95, 190, 25, 60, 70, 10, 70, 65, 15, 6, 32, 22),
           (2, 1, 280, 130, 52, 100, 2, 24, 40, 35, 110, 15, 7, 20, 16, 34),
           (3, 1, 40, 10, 4, 12, 2, 0, 0, 1, 6, 3, 1, 0, 3, 5),
           (4, 2, 340, 210, 75, 170, 20, 40, 50, 8, 45, 70, 14, 3, 30, 25),
           (5, 2, 150, 40, 15, 52, 4, 6, 10, 6, 22, 9, 4, 2, 14, 18),
           (6, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)]
EXPECTED = {  # uPER, aPER, PER, qAST, PProd, TotPoss, WS
    1: (0.569851, 0.558221, 27.736104, 0.514306, 268.199989, 220.686407, 2.315208),
    2: (0.421602, 0.412998, 20.520460, 0.661287, 136.031651, 120.112505, 0.967482),
    3: (0.071288, 0.069833, 3.469773, 0.587538, 10.494046, None, None),
    4: (0.426731, 0.435810, 21.653908, 0.415794, 217.415467, 195.270018, 1.525182),
    5: (0.031920, 0.032599, 1.619754, 0.563663, 42.277087, 59.992767, -0.283856),
}


@pytest.fixture(scope="module")
def context(spark):
    season = "2000-01"
    team_rows = [(t[0], season, t[1], float(t[2]), *t[3:16], float(t[16]), t[17]) for t in TEAMS]
    team_ctx = spark.createDataFrame(
        team_rows, ["TEAM_ID", "SEASON", "GP_TM", "MIN_TM"]
        + [f"{c}_TM" for c in ["PTS", "FGM", "FGA", "FG3M", "FTM", "FTA", "OREB", "REB", "AST",
                               "STL", "BLK", "TOV", "PF"]] + ["PACE_TM", "OREB_PCT_TM"])
    players = spark.createDataFrame(
        [(season, p[0], f"Player {p[0]}", p[1], "T", 10, float(p[2]), *p[3:]) for p in PLAYERS],
        ["SEASON", "PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "TEAM_ABBREVIATION", "GP", "MIN", "PTS",
         "FGM", "FGA", "FG3M", "FTM", "FTA", "OREB", "REB", "AST", "STL", "BLK", "TOV", "PF"])
    possessions = players.selectExpr("PLAYER_ID", "SEASON", "0L AS POSS_SUM", "0.0 AS PACE_SUM")
    league = ratings.league_constants(team_ctx)
    return league, ratings.player_context(players, possessions, team_ctx, league)


def test_league_constants(context):
    league, _ = context
    row = league.first()
    for name, want in [("factor", 0.603797), ("VOP", 1.041041), ("DRB", 0.735632),
                       ("PPP_LG", 0.933573), ("PPG_LG", 104.0), ("PACE_LG", 96.0)]:
        assert row[name] == pytest.approx(want, abs=1e-6), name


def test_player_ratings(context):
    _, ctx = context
    per = {r.PLAYER_ID: r for r in ratings.per(ctx).collect()}
    terms = {r.PLAYER_ID: r for r in ratings.rating_terms(ctx).collect()}
    assert set(per) == {1, 2, 3, 4, 5}  # no minutes, no rating
    assert 6 in terms  # the win-share rows keep every player
    for pid, (uper, aper, per_v, qast, pprod, totposs, ws) in EXPECTED.items():
        assert per[pid].uPER == pytest.approx(uper, abs=1e-6)
        assert per[pid].aPER == pytest.approx(aper, abs=1e-6)
        assert per[pid].PER == pytest.approx(per_v, abs=1e-6)
        t = terms[pid]
        assert t.qAST == pytest.approx(qast, abs=1e-6)
        assert t.PProd == pytest.approx(pprod, abs=1e-6)
        if totposs is None:
            assert t.TotPoss is None and t.WS is None and t.FT_Part is None
        else:
            assert t.TotPoss == pytest.approx(totposs, abs=1e-6)
            assert t.WS == pytest.approx(ws, abs=1e-6)
    mean = sum(r.PER for r in per.values()) / len(per)
    assert mean == pytest.approx(15.0, abs=1e-9)
