"""Helpers that compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every parquet table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value, json_text: bool = False):
    if json_text and isinstance(value, str):
        return canonical(json.loads(value))
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return {k: canonical(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, dict):
        return {k: canonical(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [canonical(v) for v in value]
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return value
    return value


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def sort_key(row: dict, keys: list[str]):
    return tuple((row[k] is None, str(row[k])) for k in keys)


def assert_same(spark_df, con, sql: str, keys: list[str], json_cols=()):
    got_cols = spark_df.columns
    spark_rows = [{c: canonical(r[c], c in json_cols) for c in got_cols} for r in spark_df.collect()]
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    duck_rows = [{c: canonical(v, c in json_cols) for c, v in zip(want_cols, r)} for r in cur.fetchall()]
    assert len(spark_rows) == len(duck_rows), f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    spark_rows.sort(key=lambda r: sort_key(r, keys))
    duck_rows.sort(key=lambda r: sort_key(r, keys))
    for a, b in zip(spark_rows, duck_rows):
        assert close(a, b), f"rows differ:\n spark {a}\n duck  {b}"
