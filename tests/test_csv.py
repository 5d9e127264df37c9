import datetime

from pyspark.sql import types as T

from courtside.sources.csv import CLEAN_GAME_LOGS_SCHEMA, csv_round_trip


def test_round_trip_keeps_zeros_nulls_and_odd_text(spark, tmp_path):
    # Made-up rows with text that needs quoting.
    rows = [("0029600001", 1, "A,B", datetime.date(1996, 11, 2), "1996-97", 10),
            ("0029600002", None, 'say "hi"', None, "1996-97", 11),
            ("0029600003", 3, "two\nlines", datetime.date(1997, 1, 5), None, 12),
            ("0029600004", 4, "", datetime.date(1997, 2, 1), "1996-97", None)]
    df = spark.createDataFrame(rows, CLEAN_GAME_LOGS_SCHEMA)
    back = csv_round_trip(spark, df, str(tmp_path / "csv"), CLEAN_GAME_LOGS_SCHEMA)
    assert back.schema == CLEAN_GAME_LOGS_SCHEMA
    assert sorted(back.collect()) == sorted(df.collect())
    again = csv_round_trip(spark, back, str(tmp_path / "csv2"), CLEAN_GAME_LOGS_SCHEMA)
    assert sorted(again.collect()) == sorted(df.collect())


def test_csv_keeps_white_space_at_the_edges(spark, tmp_path):
    schema = T.StructType([T.StructField("name", T.StringType())])
    df = spark.createDataFrame([(" AB ",), ("",), (None,)], schema)
    assert {r[0] for r in csv_round_trip(spark, df, f"{tmp_path}/t", schema).collect()} == {" AB ", "", None}


def test_csv_tells_the_null_marker_from_its_text(spark, tmp_path):
    schema = T.StructType([T.StructField("name", T.StringType())])
    texts = {None, "\\N", "\\\\N", "\\", "\\x", "a\\N"}
    df = spark.createDataFrame([(t,) for t in texts], schema)
    assert {r[0] for r in csv_round_trip(spark, df, f"{tmp_path}/t", schema).collect()} == texts
