"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

LANDED = ["game_logs", "player_game_logs", "box_score_responses", "selection_pages",
          "season_segments", "name_aliases"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame, float_cols: list[str], date_cols: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if c in date_cols:
            out[c] = s.map(lambda v: "<null>" if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v))
                           else str(pd.Timestamp(v).date()))
            continue
        if c in float_cols:
            out[c] = pd.to_numeric(s, errors="coerce").astype(float)
        else:
            def text(v):
                if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
                    return "<null>"
                if isinstance(v, (list, tuple, np.ndarray)):
                    return "[" + ",".join(str(x) for x in v) + "]"
                if isinstance(v, pd.Timestamp):
                    return v.isoformat(sep=" ")
                if hasattr(v, "isoformat"):
                    return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
                if isinstance(v, (bool, np.bool_)):
                    return str(bool(v))
                if isinstance(v, (float, np.floating)) and float(v).is_integer():
                    return str(int(v))
                return str(v)
            out[c] = s.map(text)
    return out


def assert_same_rows(spark_df, sql: str, root: str, rtol: float = 1e-7, atol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = duck(root).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    floats = [f.name for f in spark_df.schema.fields if f.dataType.typeName() in ("double", "float")]
    dates = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    a, b = _norm(got, floats, dates), _norm(want, floats, dates)
    keys = [c for c in a.columns if c not in floats]
    a = a.sort_values(keys + floats, na_position="last").reset_index(drop=True)
    b = b.sort_values(keys + floats, na_position="last").reset_index(drop=True)
    pd.testing.assert_frame_equal(a[keys], b[keys], check_dtype=False)
    for c in floats:
        np.testing.assert_allclose(a[c].to_numpy(), b[c].to_numpy(), rtol=rtol, atol=atol,
                                   equal_nan=True, err_msg=c)
