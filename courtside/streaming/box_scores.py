"""Incremental and streaming loads of box-score responses into two sinks.

A :class:`BoxScoreStore` holds parsed responses, a player sink, a team sink and a rejects table
under one shared folder. Each load (a run of responses, or one micro-batch of a
stream) writes its own ``batch=<id>`` partition of each table:

* parsed responses: every response's reason or typed rows, so that no body is parsed twice;
* rejects: responses that cannot be loaded, with the reason;
* each sink: the rows of games whose first usable response is in the batch and
  that the sink does not hold yet. Each sink is checked on its own, so a load
  interrupted after one sink was written is completed by the next load without
  duplicates.

A load with the same id replaces only its own partition and ignores it when
checking what the sinks hold, so replaying a batch after a failure (as
Structured Streaming does from its checkpoint) writes the same rows again
instead of skipping or doubling them.

Inside a batch the sinks are partitioned again by ``game_code``, the first five
characters of the ten-character game id (league, game type and season). The
"already held?" check reads only the partitions of the codes present in the
batch, so a batch of current-season games does not scan past seasons.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.box_scores import (PLAYER_BOX_COLUMNS, REJECT_COLUMNS, TEAM_BOX_COLUMNS, first_loadable,
                                            parsed_responses, player_rows, rejected, team_rows)
from courtside.sources.files import read_parquet_or_empty
from courtside.sources.tables import BOX_SCORE_RESPONSES
from courtside.streaming.identity import stream_number

PLAYER_SINK_SCHEMA = T.StructType([
    T.StructField("GAME_ID", T.StringType()), T.StructField("TEAM_ID", T.LongType()),
    T.StructField("TEAM_ABBREVIATION", T.StringType()), T.StructField("PLAYER_ID", T.LongType()),
    T.StructField("PLAYER_NAME", T.StringType()), T.StructField("COMMENT", T.StringType()),
    T.StructField("MIN", T.DoubleType()), T.StructField("POSS", T.LongType()),
    T.StructField("PACE", T.DoubleType()), T.StructField("OREB_PCT", T.DoubleType()),
    T.StructField("TS_PCT", T.DoubleType()), T.StructField("USG_PCT", T.DoubleType()),
    T.StructField("PIE", T.DoubleType()), T.StructField("response_id", T.LongType())])
TEAM_SINK_SCHEMA = T.StructType([
    T.StructField("GAME_ID", T.StringType()), T.StructField("TEAM_ID", T.LongType()),
    T.StructField("TEAM_ABBREVIATION", T.StringType()), T.StructField("MIN", T.DoubleType()),
    T.StructField("POSS", T.LongType()), T.StructField("PACE", T.DoubleType()),
    T.StructField("OREB_PCT", T.DoubleType()), T.StructField("PIE", T.DoubleType()),
    T.StructField("response_id", T.LongType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("game_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("reason", T.StringType())])

_BATCH = T.StructField("batch", T.LongType())
_CODE = T.StructField("game_code", T.StringType())
CODE_WIDTH = 5


def _with_batch(schema: T.StructType, coded: bool = True) -> T.StructType:
    extra = [_BATCH, _CODE] if coded else [_BATCH]
    return T.StructType(list(schema.fields) + extra)


def game_code(game_id: str = "GAME_ID"):
    return F.substring(F.col(game_id), 1, CODE_WIDTH)


class BoxScoreStore:
    """Player sink, team sink and rejects table under ``root``."""

    RELOAD_BATCH = 0

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.player_path = f"{self.root}/player_box_scores"
        self.team_path = f"{self.root}/team_box_scores"
        self.rejects_path = f"{self.root}/box_score_rejects"

    # Reading ----------------------------------------------------------------------
    def _read(self, path: str, schema: T.StructType, exclude_batch: int | None = None,
              coded: bool = True) -> DataFrame:
        df = read_parquet_or_empty(self.spark, path, _with_batch(schema, coded))
        if exclude_batch is not None:
            df = df.where(F.col("batch") != F.lit(exclude_batch))
        return df

    def player_rows(self) -> DataFrame:
        return self._read(self.player_path, PLAYER_SINK_SCHEMA).select(*PLAYER_BOX_COLUMNS)

    def team_rows(self) -> DataFrame:
        return self._read(self.team_path, TEAM_SINK_SCHEMA).select(*TEAM_BOX_COLUMNS)

    def rejects(self) -> DataFrame:
        return self._read(self.rejects_path, REJECT_SCHEMA, coded=False).select(*REJECT_COLUMNS)

    # Loading ----------------------------------------------------------------------
    def load(self, responses: DataFrame, batch_id: int, sinks: tuple[str, ...] = ("player", "team")) -> None:
        """Load one run or micro-batch of responses as partition ``batch_id``.

        ``sinks`` names the sinks to write; leaving one out simulates (or
        resumes after) a run that stopped between the two sink writes.
        """
        batch = int(batch_id)
        parsed = self._parsed(responses, batch)
        self._append_rejects(rejected(parsed), batch)
        chosen = first_loadable(parsed)
        if "player" in sinks:
            self._append_new(player_rows(chosen), self.player_path, PLAYER_SINK_SCHEMA, "GAME_ID", batch)
        if "team" in sinks:
            self._append_new(team_rows(chosen), self.team_path, TEAM_SINK_SCHEMA, "GAME_ID", batch)

    def reload_all(self, responses: DataFrame) -> None:
        """Replace both sinks and the rejects table with a load of ``responses``."""
        parsed = self._parsed(responses, self.RELOAD_BATCH)
        chosen = first_loadable(parsed)
        for rows, path in ((player_rows(chosen), self.player_path), (team_rows(chosen), self.team_path)):
            (rows.withColumn("batch", F.lit(self.RELOAD_BATCH).cast("long"))
             .withColumn("game_code", game_code())
             .write.mode("overwrite").partitionBy("batch", "game_code").parquet(path))
        (rejected(parsed).withColumn("batch", F.lit(self.RELOAD_BATCH).cast("long"))
         .write.mode("overwrite").partitionBy("batch").parquet(self.rejects_path))

    def _parsed(self, responses: DataFrame, batch: int) -> DataFrame:
        path = f"{self.root}/parsed_responses/batch={batch}"
        parsed_responses(responses).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _append_rejects(self, rows: DataFrame, batch: int) -> None:
        held = self._read(self.rejects_path, REJECT_SCHEMA, exclude_batch=batch,
                          coded=False).select("response_id").distinct()
        new = rows.join(held, "response_id", "left_anti").select(*REJECT_SCHEMA.fieldNames())
        new.write.mode("overwrite").parquet(f"{self.rejects_path}/batch={batch}")

    def _append_new(self, rows: DataFrame, path: str, schema: T.StructType, key: str,
                    batch: int) -> None:
        rows = rows.withColumn("game_code", game_code(key))
        # The game codes of one batch are few (a code is a league, game type and
        # season), so they are gathered to prune the sink read to their folders.
        codes = [r[0] for r in rows.select("game_code").distinct().collect()]
        held = (self._read(path, schema, exclude_batch=batch)
                .where(F.col("game_code").isin(*codes)).select(key).distinct())
        new = rows.join(held, key, "left_anti").select(*schema.fieldNames(), "game_code")
        new.write.mode("overwrite").partitionBy("game_code").parquet(f"{path}/batch={batch}")


def load_in_runs(store: BoxScoreStore, runs: list[DataFrame], first_batch: int | None = None) -> None:
    """Load a sequence of response runs, one partition per run.

    Batch ids count up from ``first_batch``; by default from the present time in
    microseconds, so that no earlier load's partition is replaced."""
    if first_batch is None:
        first_batch = time.time_ns() // 1000
    for i, run in enumerate(runs):
        store.load(run, first_batch + i)


def run_box_score_stream(spark: SparkSession, landing_path: str, store: BoxScoreStore,
                         checkpoint_path: str, max_files_per_trigger: int = 1) -> None:
    """Load every response file that has landed under ``landing_path``.

    Files are read as a stream in landing order, at most
    ``max_files_per_trigger`` per micro-batch; each micro-batch is loaded into
    the store under its batch id, counted from a number of its checkpoint's own,
    so another stream or load of the same store replaces none of its partitions.
    Progress is committed to ``checkpoint_path``
    after each batch, so a stopped job resumes where it left off; a batch that
    was running when the job stopped is replayed idempotently.
    """
    first = stream_number(spark, checkpoint_path) << 24
    stream = (spark.readStream.schema(BOX_SCORE_RESPONSES)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_path))
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: store.load(df, first + batch_id))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
