"""Helpers that compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ("tms_readings", "station_messages", "traffic_polls", "station_catalog", "snapshot_requests",
          "station_sensors", "station_segments")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "NaN")
        return (2, round(v, 9))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (3, v.isoformat())
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return (3, ts.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (4, bytes(v).decode("utf-8", "replace"))
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, int):
        return (2, round(float(v), 9))
    return (6, str(v))


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        norm = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif isinstance(v, float) and pd.isna(v) and not math.isnan(v):
                v = None
            norm.append(_norm(v))
        out.append(tuple(norm))
    return sorted(out)


def spark_rows(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    rel = con.execute(sql)
    return sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark={a}\n duckdb={b}"
