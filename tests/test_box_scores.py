"""Box-score responses, including broken ones. All bodies are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from courtside.operators import box_scores as b

P_HEAD = ["GAME_ID", "TEAM_ID", "TEAM_ABBREVIATION", "PLAYER_ID", "PLAYER_NAME", "COMMENT", "MIN",
          "POSS", "PACE", "OREB_PCT", "TS_PCT", "USG_PCT", "PIE"]
T_HEAD = ["GAME_ID", "TEAM_ID", "TEAM_NAME", "TEAM_ABBREVIATION", "MIN", "OREB_PCT", "PACE", "POSS", "PIE"]


def body(game, players=None, teams=None, p_head=P_HEAD, t_head=T_HEAD):
    if players is None:
        players = [[game, 7, "AAA", 11, "Ann Lee", "", "14:57", 27, 91.3, 0.09, 0.5, 0.2, 0.1],
                   [game, 7, "AAA", 12, "Bo Kim", "DNP - Rest", None, None, None, None, None, None, None]]
    if teams is None:
        teams = [[game, 7, "Alpha", "AAA", "240:00", 0.25, 92.0, 96, 0.5]]
    return json.dumps({"resource": "x", "parameters": {"GameID": game},
                       "resultSets": [{"name": "PlayerStats", "headers": p_head, "rowSet": players},
                                      {"name": "TeamStats", "headers": t_head, "rowSet": teams}]})


def reordered(game):
    head = list(reversed(P_HEAD))
    rows = [list(reversed([game, 7, "AAA", 13, "Cy Dunn", "", "1:30", 3, 90.0, 0.0, 0.4, 0.1, 0.0]))]
    return body(game, players=rows, p_head=head)


ROWS = [  # response_id, game_id, requested_at, status, body
    (1, "0020000001", "2023-01-01 00:00:01", 200, body("0020000001")[:80]),  # cut off
    (2, "0020000001", "2023-01-01 00:00:05", 200, body("0020000001")),
    (3, "0020000001", "2023-01-01 00:00:09", 200, body("0020000001")),  # later copy, not chosen
    (4, "0020000002", "2023-01-01 00:00:02", 200, "<html><body>Service unavailable</body></html>"),
    (5, "0020000002", "2023-01-01 00:00:03", 504, None),
    (6, "0020000003", "2023-01-01 00:00:04", 429, "   "),
    (7, "0020000004", "2023-01-01 00:00:04", 200, body("0020000004", players=[])),
    (8, "0020000005", "2023-01-01 00:00:06", 200, reordered("0020000005")),
    (9, "0020000006", "2023-01-01 00:00:06", 500, body("0020000006")),  # status alone decides nothing
    (10, "0020000007", "2023-01-01 00:00:07", 200, json.dumps({"resultSets": []})),
    (11, "0020000005", "2023-01-01 00:00:06", 200, reordered("0020000005")),  # same time, larger id
]


@pytest.fixture(scope="module")
def responses(spark):
    return spark.createDataFrame(ROWS, "response_id long, game_id string, requested_at string, "
                                 "status_code int, body string") \
        .selectExpr("response_id", "game_id", "CAST(requested_at AS TIMESTAMP_NTZ) AS requested_at",
                    "status_code", "body")


def test_reasons(responses):
    got = {r.response_id: r.reason for r in b.classify_responses(responses).collect()}
    assert got == {1: "not_json", 2: None, 3: None, 4: "not_json", 5: "no_body", 6: "no_body",
                   7: "no_rows", 8: None, 9: None, 10: "no_rows", 11: None}
    rejects = {r.response_id: r.reason for r in b.box_score_rejects(responses).collect()}
    assert rejects == {k: v for k, v in got.items() if v is not None}


@pytest.mark.parametrize("text, reason", [  # made-up bodies at the edge of valid JSON
    (body("1"), None), (f" \n{body('1')}\t", None),
    (body("1") + body("1"), "not_json"), (f"{body('1')},{body('1')}", "not_json"), (body("1") + " junk }", "not_json"),
    (body("1") + "] }", "not_json"), (body("1") + ",0]", "not_json"), (body("1") + ',{"digest":"0"}]', "not_json"), (body("1").replace('"', "'"), "not_json"), (f"[{body('1')}]", "not_json"),
    ('"{}"', "not_json"), ("{}", "no_rows"), ('{"resultSets": "x"}', "no_rows"), ('{"resultSets": {"a": 1}}', "no_rows"),
    ('{"resultSets": [1, 2]}', "no_rows"), ("\f", "no_body"), ("\u00a0", "no_body"), ("", "no_body")])
def test_reason_of_odd_bodies(responses, text, reason):
    one = responses.limit(1).withColumn("body", F.lit(text))
    assert [r.reason for r in b.classify_responses(one).collect()] == [reason]


def test_split_by_header_name_from_first_usable_response(responses):
    players = {(r.GAME_ID, r.PLAYER_ID): r for r in b.player_box_scores(responses).collect()}
    assert set(players) == {("0020000001", 11), ("0020000001", 12), ("0020000005", 13),
                            ("0020000006", 11), ("0020000006", 12)}
    ann = players[("0020000001", 11)]
    assert ann.response_id == 2 and ann.MIN == pytest.approx(14.95) and ann.POSS == 27
    assert ann.TEAM_ID == 7 and ann.PACE == pytest.approx(91.3) and ann.COMMENT == ""
    bo = players[("0020000001", 12)]
    assert bo.COMMENT == "DNP - Rest" and bo.MIN is None and bo.POSS is None and bo.PIE is None
    cy = players[("0020000005", 13)]
    assert cy.response_id == 8 and cy.MIN == pytest.approx(1.5) and cy.PLAYER_NAME == "Cy Dunn"
    teams = {(r.GAME_ID, r.TEAM_ID): r for r in b.team_box_scores(responses).collect()}
    assert teams[("0020000001", 7)].MIN == pytest.approx(240.0)
    assert {g for g, _ in teams} == {g for g, _ in players}


def test_identical_entries_once(spark):
    dup = body("0020000009", players=[["0020000009", 7, "AAA", 11, "Ann Lee", "", "2:00", 4, 90.0,
                                       0.0, 0.5, 0.1, 0.0]] * 3)
    df = spark.createDataFrame([(1, "0020000009", None, 200, dup)],
                               "response_id long, game_id string, requested_at timestamp_ntz, "
                               "status_code int, body string")
    assert b.player_box_scores(df).count() == 1
