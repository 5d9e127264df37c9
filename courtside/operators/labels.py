"""Selection labels from stored award pages, and their match to player seasons.

A page lists the selected players in its 2nd and 3rd tables (the two rosters)
and, in the first notes item containing 'Did not play', links to injured picks
and their replacements. Names are repaired (nickname aliases, accents folded)
and become distinct (Player, Years) labels. Labels match player seasons by
exact name and event year; what does not match is reported, never dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import markup
from courtside.functions.markup import EDGE_SPACE
from courtside.functions.names import repair_names
from courtside.functions.seasons import event_year
from courtside.operators.dedupe import latest_per_key
from courtside.operators.features import FEATURE_TABLE_COLUMNS

ROSTER_TABLES = (2, 3)
ROSTER_STOP_TEXTS = ("Reserves", "Team Totals")
NOTE_MARKER = "Did not play"


def good_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches: status 200 with a stored page."""
    return pages.where((F.col("status_code") == 200) & F.col("html").isNotNull())


def roster_extract(pages: DataFrame, tables: tuple[int, int] = ROSTER_TABLES) -> DataFrame:
    """Names in the first cell of every body row of the roster tables of each
    successfully fetched page; one row per (page_id, table_no, name)."""
    first, last = tables
    visible = good_pages(pages).select("page_id", "event_year",
                                       markup.visible_markup("html").alias("_html"))
    tabs = visible.select(
        "page_id", "event_year",
        F.posexplode(F.slice(markup.tables(F.col("_html")), first, last - first + 1))
        .alias("_pos", "_table"))
    rows = tabs.select("page_id", "event_year", (F.col("_pos") + first).cast("int").alias("table_no"),
                       F.explode(markup.body_rows(F.col("_table"))).alias("_row"))
    names = rows.select("page_id", "event_year", "table_no",
                        markup.clean_text(markup.first_cell(F.col("_row"))).alias("name"))
    return (names.where((F.col("name") != "") & ~F.col("name").isin(*ROSTER_STOP_TEXTS))
            .distinct().select("page_id", "event_year", "table_no", "name"))


def note_link_extract(pages: DataFrame, marker: str = NOTE_MARKER) -> DataFrame:
    """Link texts of the first list item containing ``marker`` on each page:
    the injured picks and their replacements."""
    visible = good_pages(pages).select("page_id", "event_year",
                                       markup.visible_markup("html").alias("_html"))
    item = F.try_element_at(
        F.filter(markup.list_items(F.col("_html")), lambda li: li.contains(marker)), F.lit(1))
    links = visible.select("page_id", "event_year",
                           F.explode(markup.link_texts(item)).alias("_link"))
    return (links.select("page_id", "event_year", markup.clean_text(F.col("_link")).alias("name"))
            .where(F.col("name") != "").distinct())


def normalize_names(player_game_logs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct trimmed player name with its repaired form."""
    names = (player_game_logs
             .select(F.regexp_replace("PLAYER_NAME", EDGE_SPACE, "").alias("raw_name"))
             .distinct())
    return repair_names(names, "raw_name", aliases).select("raw_name", "repaired_name")


def selection_labels(roster_names: DataFrame, note_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (Player, Years) labels from both rosters and the notes, after name
    repair; repeated fetches, both rosters and notes count once."""
    names = (roster_names.select("name", "event_year")
             .unionByName(note_names.select("name", "event_year")).distinct())
    repaired = repair_names(names, "name", aliases, "Player")
    return repaired.select("Player", F.col("event_year").cast("int").alias("Years")).distinct()


def appearance_leaderboard(labels: DataFrame) -> DataFrame:
    """Players by number of selections, most first, with their sorted years.
    A player's years are bounded by the number of events, so the set per
    player is small."""
    return (labels.groupBy("Player").agg(
        F.count_distinct("Years").alias("n_selections"),
        F.array_sort(F.collect_set("Years")).alias("years"))
        .orderBy(F.desc("n_selections"), F.asc("Player")))


def _matched_keys(features: DataFrame) -> DataFrame:
    return (features.select(F.col("PLAYER_NAME").alias("Player"),
                            event_year("SEASON").alias("Years"))
            .distinct().withColumn("_matched", F.lit(True)))


def _label_status(labels: DataFrame, features: DataFrame) -> DataFrame:
    return labels.join(_matched_keys(features), ["Player", "Years"], "left") \
        .withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))


def unmatched_labels(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Labels that match no player season; reason 'no_season' when no player
    season has that event year at all, else 'no_player'."""
    years = (features.select(event_year("SEASON").alias("Years")).distinct()
             .withColumn("_has_season", F.lit(True)))
    lost = _label_status(labels, features).where(~F.col("_matched"))
    # One row per event year of the feature table: bounded by the season calendar.
    return (lost.join(F.broadcast(years), "Years", "left")
            .select("Player", "Years",
                    F.when(F.col("_has_season").isNull(), F.lit("no_season"))
                    .otherwise(F.lit("no_player")).alias("reason")))


def label_coverage(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Per event year: labels, how many match a player season, and the share."""
    status = _label_status(labels, features)
    return (status.groupBy("Years").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(F.col("_matched")).alias("matched"))
        .select("Years", "labels", "matched",
                (F.col("labels") - F.col("matched")).alias("unmatched"),
                (F.col("matched") / F.col("labels")).cast("double").alias("matched_share")))


def namesake_report(player_game_logs: DataFrame) -> DataFrame:
    """Trimmed names held by more than one player id in a season."""
    ids = (player_game_logs.select(F.regexp_replace("PLAYER_NAME", EDGE_SPACE, "").alias("PLAYER_NAME"),
                                   "SEASON", "PLAYER_ID").distinct())
    return (ids.groupBy("PLAYER_NAME", "SEASON").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.array_sort(F.collect_list("PLAYER_ID")).alias("player_ids"))
        .where(F.col("n_players") > 1))


def label_player_links(labels: DataFrame, player_game_logs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every label with the players it can mean: those who had that name, as it
    stands or repaired like the labels, in a game-log row of the label's season.

    ``status`` is 'linked' for one candidate, whose id is PLAYER_ID, 'ambiguous' for
    namesakes and 'none' without a candidate. The names are reduced to one row per
    player, season and spelling before anything is joined.
    """
    named = (player_game_logs.select("PLAYER_ID", event_year("SEASON").alias("Years"),
                                     F.regexp_replace("PLAYER_NAME", EDGE_SPACE, "").alias("name")).distinct())
    spellings = (repair_names(named, "name", aliases, "repaired")
                 .select("PLAYER_ID", "Years", F.explode(F.array("name", "repaired")).alias("Player")).distinct())
    found = labels.join(spellings, ["Player", "Years"], "left").groupBy("Player", "Years").agg(
        F.array_sort(F.collect_set("PLAYER_ID")).alias("candidate_ids"))
    n = F.size("candidate_ids")
    return found.select(
        "Player", "Years", F.when(n == 0, "none").when(n == 1, "linked").otherwise("ambiguous").alias("status"),
        F.when(n == 1, F.get("candidate_ids", 0)).alias("PLAYER_ID"), "candidate_ids")


TRAINING_COLUMNS = (FEATURE_TABLE_COLUMNS[:1] + ["SEASON_YEAR"] + FEATURE_TABLE_COLUMNS[1:] + ["AS"])


def training_table(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows labelled AS = 1.0 when a label has the exact name and event
    year, else 0.0; one row per (PLAYER_NAME, SEASON_YEAR), the namesake with
    the highest PLAYER_ID kept."""
    f = features.withColumn("SEASON_YEAR", event_year("SEASON"))
    one = latest_per_key(f, ["PLAYER_NAME", "SEASON_YEAR"], ["PLAYER_ID"])
    flags = labels.select(F.col("Player").alias("PLAYER_NAME"),
                          F.col("Years").alias("SEASON_YEAR")).distinct() \
        .withColumn("_label", F.lit(1.0))
    return (one.join(flags, ["PLAYER_NAME", "SEASON_YEAR"], "left")
            .withColumn("AS", F.coalesce(F.col("_label"), F.lit(0.0)))
            .select(*TRAINING_COLUMNS))


def page_fetch_audit(pages: DataFrame) -> DataFrame:
    """Per page url: fetches made, failed, whether good repeats differed, and the
    last good fetch."""
    good = (F.col("status_code") == 200) & F.col("html").isNotNull()
    return (pages.groupBy("url").agg(
        F.min("event_year").alias("event_year"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(good).alias("good"),
        F.count_distinct(F.when(good, F.sha2("html", 256))).alias("distinct_html"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max(F.when(good, F.col("fetched_at"))).alias("last_good_at"))
        .select("url", "event_year", "fetches", "good",
                (F.col("fetches") - F.col("good")).alias("failed"),
                "distinct_html", "first_fetched_at", "last_good_at"))
