"""Scans of a source past a saved cursor.

Cursor predicates are plain column comparisons, so they reach the Parquet reader as
pushed filters.  Page limits become a ``TakeOrderedAndProject`` (a per-partition
top-k followed by a small merge) instead of a global sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snapshot_scan(df: DataFrame, columns: list[str], id_col: str = "id", seq_col: str = "seq") -> DataFrame:
    """Named columns of a whole table, the source id kept as the arrival-order column."""
    return df.select(F.col(id_col).alias(seq_col), *[F.col(c) for c in columns])


def id_cursor_page(df: DataFrame, cursor: int, limit: int | None, id_col: str = "id") -> DataFrame:
    """Keyset page: rows with ``id > cursor``, the ``limit`` smallest ids (all if None)."""
    page = df.where(F.col(id_col) > F.lit(cursor))
    if limit is not None:
        page = page.orderBy(F.col(id_col)).limit(limit)
    return page


def distinct_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id of a log delivered at least once (rows sharing an id are copies)."""
    return df.dropDuplicates([id_col])


def outbox_tail(outbox: DataFrame, cursor: int) -> DataFrame:
    """Every distinct event after the id cursor, of any type, with no page limit."""
    return distinct_ids(id_cursor_page(outbox, cursor, None))


def typed_event_page(outbox: DataFrame, cursor: int, event_type: str, limit: int | None) -> DataFrame:
    """A keyset page of one event type; the type filter runs before the limit."""
    typed = outbox.where((F.col("id") > F.lit(cursor)) & (F.col("event_type") == F.lit(event_type)))
    return id_cursor_page(distinct_ids(typed), cursor, limit)


def after_composite_cursor(
    cursor_ts: _dt.datetime, cursor_key: str, ts_col: str = "update_ts", key_col: str = "object_id"
) -> Column:
    """``(ts, key) > (cursor_ts, cursor_key)`` compared as a pair.

    Written as ``ts >= c AND (ts > c OR key > k)`` so that the first conjunct alone
    can prune Parquet row groups.
    """
    ts, key = F.col(ts_col), F.col(key_col)
    c_ts, c_key = F.lit(cursor_ts).cast("timestamp_ntz"), F.lit(cursor_key)
    return (ts >= c_ts) & ((ts > c_ts) | (key > c_key))


def not_after_composite_cursor(
    cursor_ts: _dt.datetime, cursor_key: str, ts_col: str = "update_ts", key_col: str = "object_id"
) -> Column:
    """``(ts, key) <= (cursor_ts, cursor_key)``."""
    ts, key = F.col(ts_col), F.col(key_col)
    c_ts, c_key = F.lit(cursor_ts).cast("timestamp_ntz"), F.lit(cursor_key)
    return (ts <= c_ts) & ((ts < c_ts) | (key <= c_key))


def timestamp_cursor_page(
    df: DataFrame,
    cursor_ts: _dt.datetime,
    cursor_key: str,
    limit: int | None,
    ts_col: str = "update_ts",
    key_col: str = "object_id",
    seq_col: str = "seq",
) -> tuple[DataFrame, tuple[_dt.datetime, str] | None]:
    """The next page of changed documents after a composite cursor, oldest first.

    Returns the page and the next cursor (the pair of its last row; None when empty).
    Rows sharing the last row's pair (a repeated export) stay on the same page, so
    no row is lost at a page boundary.  Only the next cursor reaches the driver.
    """
    past = df.where(after_composite_cursor(cursor_ts, cursor_key, ts_col, key_col))
    if limit is None:
        bound = past.agg(F.max(F.struct(F.col(ts_col).alias("ts"), F.col(key_col).alias("key"))).alias("m"))
    else:
        top = past.orderBy(ts_col, key_col, seq_col).limit(limit)
        bound = top.agg(F.max(F.struct(F.col(ts_col).alias("ts"), F.col(key_col).alias("key"))).alias("m"))
    last = bound.first()["m"]
    if last is None:
        return past.limit(0), None
    page = past.where(not_after_composite_cursor(last["ts"], last["key"], ts_col, key_col))
    return page, (last["ts"], last["key"])
