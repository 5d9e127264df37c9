"""Declared schemas of the landed feeds and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, which fails before any
work starts when a declared column is missing or has another type. Reading a
declared subset of columns keeps the Parquet scan pruned to what a job uses.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUNT_COLUMNS = ["FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB",
                 "AST", "STL", "BLK", "TOV", "PF", "PTS", "PLUS_MINUS"]

# The statistics a season total sums, in the order the totals tables list them.
TOTAL_COLUMNS = ["PTS", "FGM", "FGA", "FG3M", "FTM", "FTA", "OREB", "REB", "AST",
                 "STL", "BLK", "TOV", "PF"]


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


GAME_LOGS = _fields(
    [("log_seq", T.LongType()), ("SEASON_ID", T.StringType()), ("TEAM_ID", T.LongType()),
     ("TEAM_ABBREVIATION", T.StringType()), ("TEAM_NAME", T.StringType()),
     ("GAME_ID", T.StringType()), ("GAME_DATE", T.StringType()), ("MATCHUP", T.StringType()),
     ("WL", T.StringType()), ("MIN", T.LongType())]
    + [(c, T.LongType()) for c in COUNT_COLUMNS]
    + [("SEASON", T.StringType()), ("ingested_at", T.TimestampNTZType())])

PLAYER_GAME_LOGS = _fields(
    [("log_seq", T.LongType()), ("SEASON_ID", T.StringType()), ("PLAYER_ID", T.LongType()),
     ("PLAYER_NAME", T.StringType()), ("TEAM_ID", T.LongType()),
     ("TEAM_ABBREVIATION", T.StringType()), ("GAME_ID", T.StringType()),
     ("GAME_DATE", T.StringType()), ("MATCHUP", T.StringType()), ("WL", T.StringType()),
     ("MIN", T.LongType())]
    + [(c, T.LongType()) for c in COUNT_COLUMNS]
    + [("FANTASY_PTS", T.DoubleType()), ("SEASON", T.StringType()),
       ("ingested_at", T.TimestampNTZType())])

BOX_SCORE_RESPONSES = _fields(
    [("response_id", T.LongType()), ("game_id", T.StringType()),
     ("requested_at", T.TimestampNTZType()), ("status_code", T.IntegerType()),
     ("body", T.StringType())])

SELECTION_PAGES = _fields(
    [("page_id", T.LongType()), ("event_year", T.IntegerType()), ("url", T.StringType()),
     ("fetched_at", T.TimestampNTZType()), ("status_code", T.IntegerType()),
     ("html", T.StringType())])

SEASON_SEGMENTS = _fields(
    [("season", T.StringType()), ("start_year", T.IntegerType()),
     ("opening_date", T.DateType()), ("last_pre_break_date", T.DateType()),
     ("last_game_date", T.DateType()), ("event_year", T.IntegerType()),
     ("event_held", T.BooleanType())])

NAME_ALIASES = _fields(
    [("alias_token", T.StringType()), ("canonical_name", T.StringType()),
     ("note", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "game_logs": GAME_LOGS,
    "player_game_logs": PLAYER_GAME_LOGS,
    "box_score_responses": BOX_SCORE_RESPONSES,
    "selection_pages": SELECTION_PAGES,
    "season_segments": SEASON_SEGMENTS,
    "name_aliases": NAME_ALIASES,
}


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table",
            columns: list[str] | None = None) -> DataFrame:
    """Check ``df`` against ``schema`` and project the declared columns.

    Raises :class:`SchemaMismatch` listing every missing or mistyped column.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = [f for f in schema.fields if columns is None or f.name in columns]
    problems = []
    for field in wanted:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[f.name for f in wanted])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one landed table from ``root`` and enforce its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), SCHEMAS[name], name, columns)


@dataclass
class Feeds:
    """The landed tables under one folder, read lazily and schema-checked."""

    spark: SparkSession
    root: str

    @cached_property
    def game_logs(self) -> DataFrame:
        return read_table(self.spark, self.root, "game_logs")

    @cached_property
    def player_game_logs(self) -> DataFrame:
        return read_table(self.spark, self.root, "player_game_logs")

    @cached_property
    def box_score_responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "box_score_responses")

    @cached_property
    def selection_pages(self) -> DataFrame:
        return read_table(self.spark, self.root, "selection_pages")

    @cached_property
    def season_segments(self) -> DataFrame:
        return read_table(self.spark, self.root, "season_segments")

    @cached_property
    def name_aliases(self) -> DataFrame:
        return read_table(self.spark, self.root, "name_aliases")

    def check_all(self) -> None:
        """Fail early when any input table lacks a declared column."""
        for name in SCHEMAS:
            getattr(self, name)
