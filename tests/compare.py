"""Comparing a Spark job's result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("raw_trips", "legacy_trips", "api_pages", "ingest_state", "loaded_trips")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 4)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}")
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n   sql {y}")
            if len(problems) >= limit:
                break
    return problems
