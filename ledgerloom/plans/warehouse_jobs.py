"""Whole-warehouse jobs over a folder of raw exports: ``(spark, base_dir) -> DataFrame``.

State is written to a fresh folder inside the session's checkpoint directory, and
the returned frames read the written tables, so they stay valid after the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.keys import assign_surrogate_keys
from ledgerloom.plans.warehouse import CURSOR_WORKFLOWS, DOCUMENT_LOADS, LOAD_ORDER, UPSTREAM, RunReport, Warehouse
from ledgerloom.schemas import (
    DOCUMENT_SOURCES,
    INITIAL_ID_CURSOR,
    INITIAL_KEY_CURSOR,
    INITIAL_TS_CURSOR,
    SOURCE_SCHEMAS,
)
from ledgerloom.session import new_state_dir
from ledgerloom.sources.scans import after_composite_cursor
from ledgerloom.sources.tables import read_source

# Tables reported by a full refresh, in load order.
REPORTED_TABLES = [
    "stg_ranks", "stg_bonus_users", "stg_outbox_events", "stg_users", "stg_restaurants", "stg_orders",
    "dm_users", "dm_restaurants", "dm_timestamps", "dm_products", "dm_orders", "fct_product_sales",
    "settlement_report",
]


class LoadFailed(RuntimeError):
    pass


def all_sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, base_dir, name) for name in SOURCE_SCHEMAS}


def _check(report: RunReport) -> RunReport:
    if report.failed:
        raise LoadFailed(f"loads failed: {report.errors}")
    return report


def full_refresh(spark: SparkSession, base_dir: str) -> Warehouse:
    """Run every load once from an empty state and return the warehouse."""
    warehouse = Warehouse(spark, new_state_dir(spark, "full-refresh"))
    _check(warehouse.run(all_sources(spark, base_dir)))
    return warehouse


def run_load(spark: SparkSession, base_dir: str, workflow: str, *others: str) -> Warehouse:
    """Run one load, or several, from an empty state, after every load that they read.

    The returned warehouse holds the written tables, rejects and cursors.
    """
    needed = {workflow, *others}
    for later in reversed(LOAD_ORDER):
        if later in needed:
            needed.update(UPSTREAM.get(later, []))
    warehouse = Warehouse(spark, new_state_dir(spark, workflow.replace("_", "-")))
    _check(warehouse.run(all_sources(spark, base_dir), workflows=sorted(needed)))
    return warehouse


def table_sizes(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """Row count of each named table, as one small frame (one Spark job)."""
    frames = []
    for name in names:
        df = warehouse.table(name)
        if df is None:
            frames.append(warehouse.spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows")))
        else:
            frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def warehouse_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every load once in dependency order and report each written table's size."""
    return table_sizes(full_refresh(spark, base_dir), REPORTED_TABLES)


def cursor_table(warehouse: Warehouse) -> DataFrame:
    """The saved cursor of every workflow that keeps one (initial values if none).

    Id and model workflows show ``last_id``; document workflows ``last_ts`` and
    ``last_key``.
    """
    rows = []
    for workflow in CURSOR_WORKFLOWS:
        cur = warehouse.cursor(workflow)
        if workflow in DOCUMENT_LOADS:
            rows.append((workflow, None, cur.last_ts or INITIAL_TS_CURSOR,
                         cur.last_key if cur.commit else INITIAL_KEY_CURSOR))
        else:
            rows.append((workflow, cur.last_id if cur.commit else INITIAL_ID_CURSOR, None, None))
    return warehouse.spark.createDataFrame(
        rows, "workflow_key string, last_id bigint, last_ts timestamp_ntz, last_key string"
    )


def cursor_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved cursor of every workflow after one full run from empty state."""
    return cursor_table(full_refresh(spark, base_dir))


def split_into_runs(df: DataFrame, order_cols: list[str], runs: int) -> DataFrame:
    """Add ``_run`` (1..runs): consecutive slices by ``order_cols``, equal in row count
    as far as possible.  Row ranks come from the bucketed numbering, not a global sort."""
    n = df.count()
    ranked = assign_surrogate_keys(df, order_cols, id_col="_rank")
    run = (F.floor((F.col("_rank") - 1) * F.lit(runs) / F.lit(max(n, 1))) + 1).cast("int")
    return ranked.withColumn("_run", run).drop("_rank")


def run_in_slices(spark: SparkSession, base_dir: str, runs: int, job: str) -> Warehouse:
    """Replay the exports as ``runs`` consecutive incremental runs of the whole warehouse.

    Run k sees each feed as it stood after its k-th slice (by ``seq``, ``id`` for the
    outbox); ranks and bonus users are read whole every run.
    """
    sources = all_sources(spark, base_dir)
    sliced = {name: split_into_runs(sources[name], ["seq"], runs) for name in DOCUMENT_SOURCES}
    sliced["outbox"] = split_into_runs(sources["outbox"], ["id", "event_ts", "event_type", "event_value"], runs)
    sliced = {name: df.checkpoint(eager=True) for name, df in sliced.items()}
    warehouse = Warehouse(spark, new_state_dir(spark, job))
    for k in range(1, runs + 1):
        feed = dict(sources)
        for name, df in sliced.items():
            feed[name] = df.where(F.col("_run") <= k).drop("_run")
        _check(warehouse.run(feed))
    return warehouse


def warehouse_incremental_runs(spark: SparkSession, base_dir: str, runs: int = 6) -> DataFrame:
    """The settlement mart after the warehouse ran as ``runs`` consecutive incremental runs."""
    return run_in_slices(spark, base_dir, runs, "incremental").table("settlement_report")


def restart_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart after every load was stopped once between its data and cursor writes.

    Each pass stops every load that is able to run after writing its data; loads
    downstream of a stopped one are skipped.  Passes repeat until a pass stops
    nothing, then one clean pass runs.  The result equals an uninterrupted run.
    """
    sources = all_sources(spark, base_dir)
    warehouse = Warehouse(spark, new_state_dir(spark, "restart"))
    pending = set(LOAD_ORDER)
    while pending:
        warehouse.stop_after_data = set(pending)
        report = _check(warehouse.run(sources))
        stopped = {w for w, s in report.status.items() if s == "stopped"}
        if not stopped:
            break
        pending -= stopped
    warehouse.stop_after_data = set()
    _check(warehouse.run(sources))
    return warehouse.table("settlement_report")


def incremental_load(spark: SparkSession, base_dir: str, split: _dt.datetime = _dt.datetime(2025, 4, 1)) -> DataFrame:
    """Order documents landed in two cursor-driven runs (before ``split``, then the rest)."""
    orders = read_source(spark, base_dir, "order_docs")
    warehouse = Warehouse(spark, new_state_dir(spark, "incremental-load"))
    warehouse.run_load("stg_orders", {"order_docs": orders.where(F.col("update_ts") < F.lit(split).cast("timestamp_ntz"))})
    warehouse.run_load("stg_orders", {"order_docs": orders})
    warehouse.run_load("stg_orders", {"order_docs": orders})
    return warehouse.table("stg_orders").select("object_id", "object_value", "update_ts")


def stg_ranks_incremental(spark: SparkSession, base_dir: str, page_size: int = 1) -> DataFrame:
    """Loyalty ranks loaded a page of ids per run until a run finds nothing new."""
    ranks = read_source(spark, base_dir, "bonus_ranks")
    warehouse = Warehouse(spark, new_state_dir(spark, "ranks"), ranks_page_size=page_size)
    while warehouse.run_load("stg_ranks", {"bonus_ranks": ranks}) == "loaded":
        pass
    table = warehouse.table("stg_ranks")
    if table is None:
        return ranks.limit(0)
    return table.select("id", "name", "bonus_percent", "min_payment_threshold")


def batch_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next cursor and row count of each source feed for a batch reading the whole feed."""
    frames = []
    for name in DOCUMENT_SOURCES:
        df = read_source(spark, base_dir, name)
        frames.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(F.struct("update_ts", "object_id")).alias("m"),
        ).select(
            F.lit(name).alias("source"), "rows", F.col("m.update_ts").alias("cursor_ts"),
            F.col("m.object_id").alias("cursor_key"), F.lit(None).cast("bigint").alias("cursor_id"),
        ))
    for name in ("outbox", "bonus_users"):
        df = read_source(spark, base_dir, name)
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("cursor_id")).select(
            F.lit(name).alias("source"), "rows", F.lit(None).cast("timestamp_ntz").alias("cursor_ts"),
            F.lit(None).cast("string").alias("cursor_key"), "cursor_id",
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def advance_cursor_row(
    cursors: DataFrame, workflow: str, batch: DataFrame, ts_col: str = "update_ts", key_col: str = "object_id"
) -> DataFrame:
    """Cursor table after a batch: the workflow's row moves to the batch's greatest
    ``(ts, key)`` with the batch's row count; an empty batch keeps the saved cursor
    and counts 0.  Other workflows' rows are untouched.  Stays lazy (no collect)."""
    stats = batch.agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct(F.col(ts_col).alias("ts"), F.col(key_col).alias("key"))).alias("_m")
    ).withColumn("workflow_key", F.lit(workflow))
    joined = cursors.join(stats, "workflow_key", "left")
    moved = F.col("_n") > 0
    return joined.select(
        "workflow_key",
        F.when(moved, F.col("_m.ts")).otherwise(F.col("last_ts")).alias("last_ts"),
        F.when(moved, F.col("_m.key")).otherwise(F.col("last_key")).alias("last_key"),
        F.when(F.col("workflow_key") == workflow, F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.col("rows")).alias("rows"),
    )


def advance_cursors(
    spark: SparkSession, base_dir: str, saved: tuple[_dt.datetime, str] = (_dt.datetime(2025, 5, 31, 23, 59, 59), "")
) -> DataFrame:
    """The order-landing cursor after one batch read past a saved cursor."""
    orders = read_source(spark, base_dir, "order_docs")
    cursors = spark.createDataFrame(
        [("stg_orders", saved[0], saved[1], 0)] + [(w, INITIAL_TS_CURSOR, INITIAL_KEY_CURSOR, 0) for w in ("stg_users", "stg_restaurants")],
        "workflow_key string, last_ts timestamp_ntz, last_key string, rows bigint",
    )
    batch = orders.where(after_composite_cursor(saved[0], saved[1]))
    return advance_cursor_row(cursors, "stg_orders", batch).where(F.col("workflow_key") == "stg_orders")


def load_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate row of every load after a full refresh, counted by outcome."""
    from ledgerloom.plans.accounting import account

    return account(full_refresh(spark, base_dir), all_sources(spark, base_dir))


