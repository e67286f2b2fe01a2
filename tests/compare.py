"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import numbers
from pathlib import Path

import duckdb

TABLES = ("book_orders", "order_lines", "seed_lines", "region_catalogue", "system_catalogue",
          "type_catalogue", "lineitem", "supplier", "nation", "region", "part")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal,)):
        return float(v)
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, numbers.Number):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def _key(row):
    return tuple((0, "") if x is None else (1, x) if isinstance(x, str) else (2, x) if isinstance(x, float)
                 else (3, str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()]


def assert_same(spark_rows, duck_rows, rel=1e-9):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"rows differ:\n spark {x}\n sql   {y}"


def check_against_sql(df, tables_dir: str, sql: str, rel=1e-9):
    columns = df.columns
    assert_same(rows_of_spark(df, columns), rows_of_duck(duck(tables_dir), sql, columns), rel)
