"""Helpers shared by the tests: reference SQL in DuckDB and bag comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ["traffic_counts", "weather_log", "regions", "authorities"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR holds sf0.001 etc.)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, raw_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, str)) and type(v).__name__ == "Decimal":
        return float(round(v, 6))
    return v


def normalize(rows, cols=None) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, sql: str, raw_dir: str, columns: list[str] | None = None) -> int:
    """The Spark result equals the DuckDB result as a bag (doubles to 6 places)."""
    cols, ref = duckdb_rows(sql, raw_dir)
    columns = columns or spark_df.columns
    idx = [cols.index(c) for c in columns]
    ref = [tuple(r[i] for i in idx) for r in ref]
    got = [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]
    a, b = normalize(got), normalize(ref)
    if a != b:
        only_got = list((a - b).items())[:5]
        only_ref = list((b - a).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(ref)} reference rows; only in result: {only_got}; only in reference: {only_ref}"
        )
    return len(got)
