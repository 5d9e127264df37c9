"""A stored game log that is kept current pull by pull.

The table holds one row per team or player and game: the latest landed version. A
pull is merged by that key and rewrites only what it changes. Rows lie in partitions
by game code (league, game type and season, the first characters of a game id, so a
key never moves), and a merge reads only the codes of its pull. Those in which a row is
new or newer are written whole under the merge's version number; then the version is
recorded. Readers take each code's last recorded version, so a merge that stops midway
changes nothing and the next one completes it, and a pull that brings nothing new
writes nothing. Folders of earlier versions may be deleted by whoever schedules the
merges, once no reader uses them.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.ids import pad_game_id
from courtside.operators.dedupe import current_lines, merge_pull
from courtside.sources.files import read_parquet_or_empty

CODE_WIDTH = 5
VERSIONS = T.StructType([T.StructField("game_code", T.StringType()), T.StructField("version", T.LongType())])


class CurrentLog:
    """Current rows under ``root``. ``feed`` is the landed feed's schema, ``columns``
    what the table keeps of it, ``entity`` the id that makes the key with GAME_ID."""

    def __init__(self, spark: SparkSession, root: str, feed: T.StructType, columns: list[str], entity: str):
        self.spark, self.columns, self.entity = spark, columns, entity
        self.path, self.versions_path = f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/versions"
        self.schema = T.StructType([feed[c] for c in columns] + [T.StructField("version", T.LongType()), T.StructField("game_code", T.StringType())])

    @cached_property
    def _versions(self) -> dict[str, int]:
        """The last version of each game code; codes are few, whatever the number of
        games. Only one table at a time merges, so it knows its own versions."""
        recorded = read_parquet_or_empty(self.spark, self.versions_path, VERSIONS)
        return {r.game_code: r.version for r in recorded.groupBy("game_code").agg(F.max("version").alias("version")).collect()}

    def _read(self, versions: dict[str, int]) -> DataFrame:
        by_version: dict[int, list[str]] = {}
        for code, version in versions.items():
            by_version.setdefault(version, []).append(code)
        wanted = [(F.col("version") == version) & F.col("game_code").isin(codes) for version, codes in by_version.items()]
        return (read_parquet_or_empty(self.spark, self.path, self.schema)
                .where(reduce(or_, wanted, F.lit(False))).select(*self.columns))

    def rows(self) -> DataFrame:
        return self._read(self._versions)

    def merge(self, pull: DataFrame) -> list[str]:
        """Merge landed rows; returns the game codes that were rewritten."""
        code = F.coalesce(F.substring(pad_game_id("GAME_ID"), 1, CODE_WIDTH), F.lit("none"))
        versions = self._versions
        brought = current_lines(pull.select(*self.columns), self.entity)
        codes = [r[0] for r in brought.select(code).distinct().collect()]
        held = self._read({c: v for c, v in versions.items() if c in codes})

        key = [self.entity, "GAME_ID"]
        order = F.struct("ingested_at", "log_seq")
        before = held.select(*key, order.alias("held"))
        newer = brought.join(before, key, "left").where(F.col("held").isNull() | (order > F.col("held")))
        changed = sorted(r[0] for r in newer.select(code).distinct().collect())
        if changed:
            version = max(versions.values(), default=0) + 1
            merged = merge_pull(held.where(code.isin(changed)), brought.where(code.isin(changed)), self.entity)
            (merged.withColumn("game_code", code).write.mode("overwrite").partitionBy("game_code")
             .parquet(f"{self.path}/version={version}"))
            self.spark.createDataFrame([(c, version) for c in changed], VERSIONS).coalesce(1).write.mode("append").parquet(self.versions_path)
            versions.update(dict.fromkeys(changed, version))
        return changed
