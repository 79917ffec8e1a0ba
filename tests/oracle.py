"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "stop_updates", "vehicle_reports", "feed_snapshots", "bus_routes", "bus_agencies",
    "bus_stops", "trip_stop_counts", "timetable_stops", "kpi_reports", "observation_state",
    "flagged_ghosts", "stored_positions", "poll_headers", "trip_notices", "vehicle_tracks",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_datetime64()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_datetime64() if hasattr(v, "hour") else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return _rows([tuple(r[c] for c in columns) for r in df.select(*columns).collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return _rows([tuple(r[i] for i in idx) for r in rel.fetchall()])


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> int:
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    if got != want:
        gs, ws = set(got), set(want)
        only_spark = sorted(gs - ws, key=str)[:5]
        only_duck = sorted(ws - gs, key=str)[:5]
        raise AssertionError(
            f"{len(got)} Spark rows vs {len(want)} DuckDB rows; "
            f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
    return len(got)
