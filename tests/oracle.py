"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, places: int = 6):
    """A hashable, comparable form of a result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True), places)
    return value


def spark_rows(df, columns: list[str], places: int = 6) -> Counter:
    return Counter(tuple(norm(r[c], places) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns: list[str], places: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i], places) for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql: str, places: int = 6, columns: list[str] | None = None) -> None:
    columns = columns or df.columns
    got = spark_rows(df, columns, places)
    want = duck_rows(con, sql, columns, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}")
