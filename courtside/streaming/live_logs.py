"""Live season player log: landed rows as a stream, current line per player and game.

Each micro-batch is first reduced to its latest row per (PLAYER_ID, padded
GAME_ID) and written as its own ``stream=<number>/batch=<id>`` partition of a
change table. A replayed batch overwrites its own partition, and a stream with
another checkpoint has another number, so no restart loses or doubles rows. The
current table is the latest row per key over the stored batches; because
"latest" is a max over (ingested_at, log_seq), the result does not depend on how
rows were batched or in which order batches arrived.

:meth:`LiveLogTable.compact` stores the current table as a snapshot and then
records, in a small marker table, up to which batch of each stream it reaches.
Readers take the newest recorded snapshot plus only the later batches (a
partition filter), so reads stop growing with the number of batches. A
compaction that stops before its markers are written is simply not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.dedupe import current_lines
from courtside.sources.files import read_parquet_or_empty
from courtside.sources.tables import PLAYER_GAME_LOGS
from courtside.streaming.identity import stream_number

LIVE_LOG_COLUMNS = ["PLAYER_ID", "GAME_ID", "log_seq", "SEASON", "PLAYER_NAME", "TEAM_ID",
                    "GAME_DATE", "MIN", "FGM", "FGA", "FG3M", "FTM", "FTA", "OREB", "REB", "AST",
                    "STL", "BLK", "TOV", "PF", "PTS", "ingested_at"]

_TYPES = {f.name: f.dataType for f in PLAYER_GAME_LOGS.fields}
LIVE_LOG_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in LIVE_LOG_COLUMNS]
                               + [T.StructField("stream", T.LongType()), T.StructField("batch", T.LongType())])
SNAPSHOT_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in LIVE_LOG_COLUMNS]
                               + [T.StructField("snapshot", T.LongType())])
MARKER_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("snapshot", "stream", "upto")])


def reached(upto: dict[int, int]) -> Column:
    """Whether a change row lies in a stream's batches up to the given one."""
    found = F.lit(False)
    for stream, batch in upto.items():
        found = found | ((F.col("stream") == stream) & (F.col("batch") <= batch))
    return found


class LiveLogTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        base = root.rstrip("/")
        self.path = f"{base}/player_log_changes"
        self.snapshots = f"{base}/player_log_snapshots"
        self.markers = f"{base}/player_log_snapshot_markers"

    def upsert_batch(self, rows: DataFrame, batch_id: int, stream: int = 0) -> None:
        """Store one batch. A batch with the same id and stream is replaced."""
        reduced = current_lines(rows.select(*LIVE_LOG_COLUMNS), "PLAYER_ID")
        reduced.write.mode("overwrite").parquet(f"{self.path}/stream={int(stream)}/batch={int(batch_id)}")

    def _changes(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path, LIVE_LOG_SCHEMA)

    def _last_snapshot(self) -> tuple[int, dict[int, int]]:
        """The newest snapshot's number (0 without any) and its last batch of each stream."""
        markers = read_parquet_or_empty(self.spark, self.markers, MARKER_SCHEMA)
        number = markers.agg(F.max("snapshot")).first()[0] or 0
        return number, {r["stream"]: r["upto"] for r in markers.where(F.col("snapshot") == number).collect()}

    def _state(self, changes: DataFrame) -> DataFrame:
        """Latest row per key over the newest snapshot and those of ``changes`` after it."""
        number, upto = self._last_snapshot()
        rows = changes.where(~reached(upto)).select(*LIVE_LOG_COLUMNS)
        if number:
            snapshots = read_parquet_or_empty(self.spark, self.snapshots, SNAPSHOT_SCHEMA)
            rows = rows.unionByName(snapshots.where(F.col("snapshot") == number).select(*LIVE_LOG_COLUMNS))
        return current_lines(rows, "PLAYER_ID")

    def current(self) -> DataFrame:
        return self._state(self._changes())

    def compact(self) -> int | None:
        """Store the current table as a snapshot of every batch stored so far and
        record it; returns the snapshot's number (None when nothing is stored).
        Run it between stream runs, not while a batch is being written."""
        changes = self._changes()
        upto = {r["stream"]: r["upto"] for r in changes.groupBy("stream").agg(F.max("batch").alias("upto")).collect()}
        if not upto:
            return None
        number = self._last_snapshot()[0] + 1
        self._state(changes.where(reached(upto))).write.mode("overwrite").parquet(f"{self.snapshots}/snapshot={number}")
        marks = [(number, stream, batch) for stream, batch in upto.items()]
        self.spark.createDataFrame(marks, MARKER_SCHEMA).write.mode("append").parquet(self.markers)
        return number


def run_live_log_stream(spark: SparkSession, landing_path: str, table: LiveLogTable,
                        checkpoint_path: str, max_files_per_trigger: int = 1) -> None:
    """Upsert every landed player-log file into ``table``, resuming from the
    checkpoint after a stop."""
    number = stream_number(spark, checkpoint_path)
    stream = (spark.readStream.schema(PLAYER_GAME_LOGS)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_path))
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: table.upsert_batch(df, batch_id, number))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
