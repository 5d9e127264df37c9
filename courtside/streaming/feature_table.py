"""A stored feature table that is kept current run by run.

Each run brings newly landed log rows and box-score responses. What has not arrived before
is kept, by game code (league, game type and season, the first characters of a game id),
responses as typed rows, so that no body is parsed twice. The games it belongs to tell which
seasons it can affect: all those under which any version of their rows is filed. Only these
are computed anew, from the game codes filed under them, and only those whose rows differ
are written, whole, as every rating depends on its league.

A run writes its seasons under its number and then records that number. Readers take each
season's last recorded version, so a run that stops midway changes nothing for them. What it
had kept by then still counts as new for the next run, which completes it. One run at a
time may refresh a table. Files of earlier versions may be deleted once no reader uses them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.ids import pad_game_id
from courtside.functions.seasons import event_year
from courtside.operators.box_scores import RESPONSE_COLUMNS, parsed_responses
from courtside.operators.features import FEATURE_TABLE_COLUMNS
from courtside.plans.season import SeasonPlan
from courtside.session import materialize
from courtside.sources.current import CODE_WIDTH
from courtside.sources.files import read_parquet_or_empty
from courtside.sources.tables import BOX_SCORE_RESPONSES, GAME_LOGS, PLAYER_GAME_LOGS, Feeds

LOGS = ("game_logs", "player_game_logs")
VERSIONS = T.StructType([T.StructField("SEASON", T.StringType()), T.StructField("run", T.LongType())])
SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in zip(FEATURE_TABLE_COLUMNS, (
    T.StringType(), T.LongType(), T.StringType(), T.LongType(), T.StringType(), T.LongType(), T.DoubleType(),
    *[T.LongType()] * 7, *[T.DoubleType()] * 5))])
OWN = ["game_code", "row_hash"]  # added to every kept row


class FeatureTable:
    """The table under ``root``; ``season_segments`` is the calendar of all seasons."""

    def __init__(self, spark: SparkSession, root: str, season_segments: DataFrame):
        self.spark, self.root, self.season_segments = spark, root.rstrip("/"), season_segments
        responses = parsed_responses(spark.createDataFrame([], BOX_SCORE_RESPONSES)).schema
        self.kept = {"game_logs": GAME_LOGS, "player_game_logs": PLAYER_GAME_LOGS, "box_score_responses": responses}

    def _landed(self, feed: str) -> DataFrame:
        """All kept rows of a feed, with the ``run`` that brought them."""
        added = [T.StructField("row_hash", T.LongType()), T.StructField("run", T.LongType()), T.StructField("game_code", T.StringType())]
        return read_parquet_or_empty(self.spark, f"{self.root}/landed/{feed}", T.StructType([*self.kept[feed].fields, *added]))

    def _versions(self) -> dict[str | None, int]:
        """The last recorded run of each season, and of all under None."""
        recorded = read_parquet_or_empty(self.spark, f"{self.root}/versions", VERSIONS)
        return {r.SEASON: r.run for r in recorded.groupBy("SEASON").agg(F.max("run").alias("run")).collect()}

    def _read(self, versions: dict[str | None, int]) -> DataFrame:
        current = [(F.col("SEASON") == season) & (F.col("run") == run) for season, run in versions.items() if season is not None]
        fields = [*SCHEMA.fields, T.StructField("run", T.LongType())]
        return (read_parquet_or_empty(self.spark, f"{self.root}/seasons", T.StructType(fields))
                .where(reduce(Column.__or__, current, F.lit(False))).select(*FEATURE_TABLE_COLUMNS))

    def rows(self) -> DataFrame:
        """The current table."""
        return self._read(self._versions())

    def _keep(self, feed: str, rows: DataFrame, run: int) -> None:
        """Store what ``rows`` brings for the first time."""
        identity, game = ("response_id", "game_id") if feed == "box_score_responses" else ("log_seq", "GAME_ID")
        hashed = RESPONSE_COLUMNS if feed == "box_score_responses" else self.kept[feed].names
        added = {"game_code": F.substring(pad_game_id(game), 1, CODE_WIDTH), "row_hash": F.xxhash64(*hashed)}
        codes = [r[0] for r in rows.select(added["game_code"]).distinct().collect()]
        held = self._landed(feed).where(F.col("game_code").isin(codes)).select(identity, *OWN)
        new = rows.withColumns(added).join(held, [identity, *OWN], "left_anti").select(*rows.columns)
        if feed == "box_score_responses":
            new = parsed_responses(new)
        (new.withColumns(added).write.mode("append").partitionBy("game_code")
         .parquet(f"{self.root}/landed/{feed}/run={run}"))

    def _affected(self, since: int) -> list[str]:
        """Seasons under which any row of a game is filed that rows kept after run ``since`` belong to."""
        games = [self._landed(feed).where(F.col("run") > since).select("game_code", pad_game_id(game).alias("game"))
                 for feed, game in (*((log, "GAME_ID") for log in LOGS), ("box_score_responses", "game_id"))]
        touched = materialize(reduce(DataFrame.unionAll, games).distinct(), "touched-games")
        codes = [r[0] for r in touched.select("game_code").distinct().collect()]
        filed = [self._landed(log).where(F.col("game_code").isin(codes)).select("SEASON", "game_code", pad_game_id("GAME_ID").alias("game"))
                 for log in LOGS]
        # Only seasons of the calendar have features, so the list is as short as that.
        calendar = self.season_segments.select(F.col("season").alias("SEASON"))
        seasons = (reduce(DataFrame.unionAll, filed).join(touched, ["game_code", "game"], "left_semi")
                   .select("SEASON").distinct().join(calendar, "SEASON", "left_semi"))
        return sorted(r[0] for r in seasons.collect())

    def _computed(self, seasons: list[str]) -> DataFrame:
        """The features of some seasons, from the game codes filed under them."""
        filed = reduce(DataFrame.unionAll, [self._landed(log).where(F.col("SEASON").isin(seasons)).select("game_code") for log in LOGS])
        codes = [r[0] for r in filed.distinct().collect()]
        feeds = Feeds(self.spark, self.root)
        feeds.season_segments = self.season_segments
        feeds.game_logs, feeds.player_game_logs, responses = (
            self._landed(feed).where(F.col("game_code").isin(codes)).select(*self.kept[feed].names) for feed in self.kept)
        years = self.season_segments.where(F.col("season").isin(seasons)).select(event_year("season")).distinct().collect()
        plan = SeasonPlan(feeds, tuple(r[0] for r in years))
        plan.parsed_responses = responses
        return materialize(plan.features.where(F.col("SEASON").isin(seasons)), "refreshed-seasons")

    def refresh(self, game_logs: DataFrame, player_game_logs: DataFrame, box_score_responses: DataFrame) -> list[str]:
        """Take in a run's rows, in any order and number, and return the seasons that were
        rewritten. Rows that arrived before change nothing, on disk either."""
        versions = self._versions()
        last = versions.get(None, 0)
        for feed, rows in zip(self.kept, (game_logs, player_game_logs, box_score_responses)):
            self._keep(feed, rows, last + 1)
        if all(self._landed(feed).where(F.col("run") > last).isEmpty() for feed in self.kept):
            return []
        seasons, changed = self._affected(last), []
        if seasons:
            def digests(rows: DataFrame) -> dict[str, tuple]:
                row = F.xxhash64(*FEATURE_TABLE_COLUMNS).cast("decimal(38,0)")
                return {r[0]: r[1:] for r in rows.groupBy("SEASON").agg(F.count("*"), F.sum(row)).collect()}

            computed = self._computed(seasons)
            before, after = digests(self._read({s: versions[s] for s in seasons if s in versions})), digests(computed)
            changed = [s for s in seasons if before.get(s) != after.get(s)]
            (computed.where(F.col("SEASON").isin(changed)).repartition("SEASON").sortWithinPartitions("SEASON", "PLAYER_ID")
             .write.mode("overwrite").partitionBy("SEASON").parquet(f"{self.root}/seasons/run={last + 1}"))
        record = [(season, last + 1) for season in [*changed, None]]
        self.spark.createDataFrame(record, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return changed
