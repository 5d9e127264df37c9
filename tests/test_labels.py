"""Laws that tie the label jobs together on the landed tables."""


import pytest
from pyspark.sql import functions as F

from courtside.operators import calendar, labels
from courtside.plans.season import SeasonPlan


@pytest.fixture(scope="module")
def plan(spark, small):
    return SeasonPlan.from_path(spark, small)


def test_label_laws(plan):
    lab = plan.selection_labels
    n_labels = lab.count()
    board = labels.appearance_leaderboard(lab)
    assert board.agg(F.sum("n_selections")).first()[0] == n_labels
    cov = {r.Years: r for r in labels.label_coverage(lab, plan.features).collect()}
    lost = labels.unmatched_labels(lab, plan.features)
    lost_by_year = {r.Years: r["count"] for r in lost.groupBy("Years").count().collect()}
    for year, row in cov.items():
        assert row.unmatched == lost_by_year.get(year, 0)
        assert row.labels == row.matched + row.unmatched
    assert sum(r.matched for r in cov.values()) == plan.training.where("AS = 1.0").count()
    assert {r.reason for r in lost.collect()} <= {"no_season", "no_player"}


def test_repeated_and_failed_fetches_add_nothing(spark, plan):
    pages = plan.feeds.selection_pages
    once = pages.where("status_code = 200 AND html IS NOT NULL").dropDuplicates(["url"])
    a = labels.selection_labels(labels.roster_extract(once), labels.note_link_extract(once),
                                plan.feeds.name_aliases)
    assert sorted(a.collect()) == sorted(plan.selection_labels.collect())


def test_held_out_plan_equals_full_plan(spark, small):
    from courtside.operators.model import HELD_OUT_YEARS
    full = SeasonPlan.from_path(spark, small)
    held = SeasonPlan.from_path(spark, small, HELD_OUT_YEARS)
    assert sorted(held.score_rows.collect()) == sorted(full.score_rows.collect())
    assert held.training.where("SEASON_YEAR NOT IN (2023)").count() == 0


def test_labels_link_to_players_by_either_spelling(spark, plan):
    logs = spark.createDataFrame(  # made-up players; two share a name in one season
        [(1, "2000-01", " Dario Kovačić "), (2, "2000-01", "Al Bo"), (3, "2000-01", "Al Bo"), (2, "2001-02", "Al Bo")],
        "PLAYER_ID long, SEASON string, PLAYER_NAME string")
    wanted = spark.createDataFrame([("Dario Kovacic", 2001), ("Dario Kovačić", 2001), ("Al Bo", 2001), ("Al Bo", 2002), ("al bo", 2002)],
                                   "Player string, Years int")
    links = labels.label_player_links(wanted, logs, plan.feeds.name_aliases)
    assert {tuple(r[:4]) + (tuple(r.candidate_ids),) for r in links.collect()} == {
        ("Dario Kovacic", 2001, "linked", 1, (1,)), ("Dario Kovačić", 2001, "linked", 1, (1,)),
        ("Al Bo", 2001, "ambiguous", None, (2, 3)), ("Al Bo", 2002, "linked", 2, (2,)), ("al bo", 2002, "none", None, ())}


def test_missing_pages_show_in_the_calendar(spark, plan):
    pages = spark.createDataFrame(  # made-up fetches: the second one failed
        [(2000, "x/2000/all_2000.html", "2001-01-01", 200, "a"), (2001, "x/2000/all_2001.html", "2001-02-01", 503, None),
         (1999, "x/2000/all_1999.html", "2001-01-01", 200, "a"), (2002, "x/other.html", "2001-01-01", 200, "a")],
        "event_year int, url string, fetched_at string, status_code int, html string").withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))
    found = {(r.series, r.event_year): r for r in calendar.award_page_calendar(pages, plan.feeds.season_segments).collect()}
    assert {year for _, year in found} == set(range(1996, 2024)) - {1999}
    one = lambda series, year: (found[series, year].url, found[series, year].fetches, found[series, year].landed)
    assert one("x/2000/all_{}.html", 2000) == ("x/2000/all_2000.html", 1, True)
    assert one("x/2000/all_{}.html", 2001) == ("x/2000/all_2001.html", 1, False)
    assert one("x/2000/all_{}.html", 1996) == ("x/2000/all_1996.html", 0, False)
