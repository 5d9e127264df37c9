"""The season calendar checked against the landed feeds, and the award pages that it calls for.

Seasons are labelled from their start year ('1999-00') and matched to the event
year of their mid-season event (2000). This job rebuilds both from the
reference calendar's start years, flags any disagreement, and counts per
season the landed team and player rows and the team rows dated outside the
season, so drift between the feeds and the calendar is visible before any
rating is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.dates import iso_date
from courtside.functions.seasons import event_year, season_label


def season_calendar(season_segments: DataFrame, game_logs: DataFrame,
                    player_game_logs: DataFrame) -> DataFrame:
    segs = season_segments.select(
        F.col("season").alias("SEASON"), "start_year", "opening_date", "last_pre_break_date",
        "last_game_date", "event_year", "event_held")
    team = (game_logs.select("SEASON", iso_date("GAME_DATE").alias("_d"))
            .groupBy("SEASON").agg(F.count(F.lit(1)).alias("team_rows"),
                                   F.min("_d").alias("first_landed_date"),
                                   F.max("_d").alias("last_landed_date")))
    players = player_game_logs.groupBy("SEASON").agg(F.count(F.lit(1)).alias("player_rows"))
    # Rows dated outside their season need the calendar; it has one row per
    # season and does not grow, so it is broadcast.
    outside = (game_logs.select("SEASON", iso_date("GAME_DATE").alias("_d"))
               .join(F.broadcast(segs.select("SEASON", "opening_date", "last_game_date")), "SEASON")
               .where((F.col("_d") < F.col("opening_date")) | (F.col("_d") > F.col("last_game_date")))
               .groupBy("SEASON").agg(F.count(F.lit(1)).alias("team_rows_outside")))
    out = (segs.join(team, "SEASON", "left").join(players, "SEASON", "left")
           .join(outside, "SEASON", "left"))
    label = season_label("start_year")
    return out.select(
        "SEASON", "start_year", label.alias("label_from_start_year"),
        (F.col("SEASON") == label).alias("label_ok"),
        "event_year", (event_year("SEASON") == F.col("event_year")).alias("event_year_ok"),
        "opening_date", "last_pre_break_date", "last_game_date", "event_held",
        F.coalesce("team_rows", F.lit(0)).cast("long").alias("team_rows"),
        F.coalesce("player_rows", F.lit(0)).cast("long").alias("player_rows"),
        "first_landed_date", "last_landed_date",
        F.coalesce("team_rows_outside", F.lit(0)).cast("long").alias("team_rows_outside"))


EVENT_YEARS = (1996, 2023)


def event_years(season_segments: DataFrame, first: int = EVENT_YEARS[0], last: int = EVENT_YEARS[1]) -> DataFrame:
    """The years that held a mid-season event (``event_year``): all from ``first`` to
    ``last`` but those that the calendar marks as without one. A year that the
    calendar does not know yet, or no longer, counts."""
    years = season_segments.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("event_year"))
    return years.join(season_segments.where(~F.col("event_held")).select("event_year"), "event_year", "left_anti")


def award_page_calendar(pages: DataFrame, season_segments: DataFrame) -> DataFrame:
    """One row per page series and event year, with the fetches made so far.

    A series is a url with ``{}`` in place of its event year. Pages that were never
    fetched show 0 fetches; ``landed`` means that a fetch brought the page.
    """
    year = F.col("event_year").cast("string")
    series = F.regexp_replace("url", F.concat(F.lit("(?s)^(.*)"), year), F.lit("$1{}"))
    good = (F.col("status_code") == 200) & F.col("html").isNotNull()
    fetched = (pages.where(F.contains("url", year))
               .groupBy(series.alias("series"), "event_year").agg(
                   F.count("*").alias("fetches"), F.max(good).alias("landed"), F.max("fetched_at").alias("last_fetched_at")))
    # Every series is laid out over all years and then keeps those of the calendar,
    # which has one row per year.
    grid = (fetched.select("series").distinct()
            .select("series", F.explode(F.sequence(F.lit(EVENT_YEARS[0]), F.lit(EVENT_YEARS[1]))).alias("event_year"))
            .join(F.broadcast(event_years(season_segments)), "event_year", "left_semi"))
    return grid.join(fetched, ["series", "event_year"], "left").select(
        "series", "event_year", F.replace("series", F.lit("{}"), F.col("event_year").cast("string")).alias("url"),
        F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"), F.coalesce("landed", F.lit(False)).alias("landed"), "last_fetched_at")
