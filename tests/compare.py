"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import datetime as dt

import duckdb

TABLES = ("injury_records", "csv_drops", "players", "clubs", "injury_types", "appearances",
          "score_requests", "record_updates", "fixtures", "club_memberships", "request_outcomes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, columns: list[str]):
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rel), key=_key)


def close(a, b, rel=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same(spark_rows, sql_rows):
    assert len(spark_rows) == len(sql_rows), f"{len(spark_rows)} rows from Spark, {len(sql_rows)} expected"
    for i, (a, b) in enumerate(zip(spark_rows, sql_rows)):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert close(x, y), f"row {i}: {a} != {b}"
