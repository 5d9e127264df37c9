"""Numbers that tell streams apart which feed the same stored table."""

from __future__ import annotations

import secrets

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from courtside.sources.files import read_parquet_or_empty

IDENTITY_SCHEMA = T.StructType([T.StructField("stream", T.LongType())])


def stream_number(spark: SparkSession, checkpoint_path: str) -> int:
    """A random number of 38 bits, stored in the stream's checkpoint folder.

    Batch ids restart with a new checkpoint, and so does this number, even if the
    new checkpoint lies where an earlier one was.
    """
    path = f"{checkpoint_path.rstrip('/')}/identity"
    stored = read_parquet_or_empty(spark, path, IDENTITY_SCHEMA).first()
    if stored is not None:
        return stored["stream"]
    number = 1 + secrets.randbelow(1 << 38)
    spark.createDataFrame([(number,)], IDENTITY_SCHEMA).write.mode("overwrite").parquet(path)
    return number
