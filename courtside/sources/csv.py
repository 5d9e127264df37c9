"""Headed CSV folders with declared schemas.

Fields holding the delimiter, quotes or line breaks are quoted, quotes are
doubled, and files are read back with the declared schema (no inference), so
text keys such as ten-character game ids keep their leading zeros. Nulls are
written as the marker ``\\N``, empty text as ``""``, and a text that begins with a
backslash gets another one in front, so all come back as they went in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLEAN_GAME_LOGS_SCHEMA = T.StructType([
    T.StructField("GAME_ID", T.StringType()), T.StructField("TEAM_ID", T.LongType()),
    T.StructField("TEAM_ABBREVIATION", T.StringType()), T.StructField("GAME_DATE", T.DateType()),
    T.StructField("SEASON", T.StringType()), T.StructField("log_seq", T.LongType())])

NULL_MARKER = "\\N"

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
            "nullValue": NULL_MARKER,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _map_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType == T.StringType() else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def _escaped(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: Column) -> Column:
    return F.when(text.startswith("\\\\"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a headed CSV folder, replacing earlier output at ``path``.

    ``single_file`` writes one part file; use it only for small reports.
    """
    out = _map_texts(df.coalesce(1) if single_file else df, _escaped)
    out.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; the header must name the
    declared columns, and a malformed record fails the read."""
    rows = (spark.read.schema(schema).options(**_OPTIONS)
            .option("multiLine", "true").option("enforceSchema", "false")
            .option("mode", "FAILFAST").csv(path))
    return _map_texts(rows, _unescaped)


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    write_csv(df, path)
    return read_csv(spark, path, schema)
