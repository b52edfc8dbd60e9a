"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(value):
    if isinstance(value, Decimal):
        return ("dec", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        return ("dec", Decimal(repr(value)).normalize())
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("dec", Decimal(value).normalize() if value != 0 else Decimal(0))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    return (type(value).__name__, value)


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, base_dir: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(got, want, label: str = "") -> None:
    g, w = normalized(got), normalized(want)
    if g != w:
        only_got = list((g - w).elements())[:3]
        only_want = list((w - g).elements())[:3]
        raise AssertionError(
            f"{label}: {sum(g.values())} rows vs {sum(w.values())} expected; "
            f"only in result {only_got}; only expected {only_want}"
        )
