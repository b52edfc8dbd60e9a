"""Persisted runs: incremental slices, stops between data and cursor, replays, streams."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import model_jobs, staging_jobs, warehouse_jobs
from ledgerloom.plans.mart import MART_COLUMNS
from ledgerloom.plans.warehouse import LOAD_ORDER, Warehouse
from ledgerloom.session import new_state_dir
from ledgerloom.streaming import stream_jobs
from ledgerloom.streaming.ingest import source_stream, stage_stream


def mart_set(df):
    return {tuple(r) for r in df.collect()}


def fixed_columns(rows):
    return {r[:1] + r[2:] for r in rows}


@pytest.fixture(scope="module")
def full_mart(spark, small_dir):
    return mart_set(model_jobs.settlement_report(spark, small_dir))


def test_full_refresh_reports_sizes_and_is_idempotent(spark, small_dir, full_mart):
    warehouse = warehouse_jobs.full_refresh(spark, small_dir)
    sizes = {r.table_name: r.rows for r in warehouse_jobs.table_sizes(warehouse, warehouse_jobs.REPORTED_TABLES).collect()}
    assert sizes["settlement_report"] == len(full_mart)
    assert sizes["dm_orders"] == model_jobs.dm_orders(spark, small_dir).count()
    assert mart_set(warehouse.table("settlement_report")) == full_mart
    cursors = {r.workflow_key: r.last_id for r in warehouse_jobs.cursor_table(warehouse).collect()}
    report = warehouse.run(warehouse_jobs.all_sources(spark, small_dir))
    assert not report.failed
    again = {r.table_name: r.rows for r in warehouse_jobs.table_sizes(warehouse, warehouse_jobs.REPORTED_TABLES).collect()}
    assert again == sizes
    assert {r.workflow_key: r.last_id for r in warehouse_jobs.cursor_table(warehouse).collect()} == cursors


@pytest.mark.parametrize("runs", [2, 3])
def test_incremental_runs_end_with_the_full_mart(spark, small_dir, full_mart, runs):
    warehouse = warehouse_jobs.run_in_slices(spark, small_dir, runs, f"slices-{runs}")
    assert fixed_columns(mart_set(warehouse.table("settlement_report"))) == fixed_columns(full_mart)


def test_stop_between_data_and_cursor_then_rerun(spark, small_dir, full_mart):
    assert mart_set(warehouse_jobs.restart_after_stop(spark, small_dir)) == full_mart


def test_empty_batch_changes_nothing(spark, small_dir, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    sources = warehouse_jobs.all_sources(spark, small_dir)
    warehouse.run(sources)
    before = {w: warehouse.cursor(w).commit for w in ("stg_orders", "dm_users", "dm_restaurants", "settlement_report")}
    assert warehouse.run_load("stg_orders", sources) == "empty"
    assert warehouse.run_load("dm_users", sources) == "empty"
    assert {w: warehouse.cursor(w).commit for w in before} == before


def test_streamed_outbox_in_several_files_with_restart(spark, small_dir, scratch_dir):
    table = pq.read_table(f"{small_dir}/outbox.parquet")
    folder = f"{scratch_dir}/outbox_feed"
    os.makedirs(folder)
    step = max(1, table.num_rows // 3)
    for i, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), f"{folder}/part-{i:03d}.parquet")
    pq.write_table(table.slice(0, 5), f"{folder}/part-999-redelivery.parquet")
    warehouse = Warehouse(spark, f"{scratch_dir}/state", stream_mode=True)
    checkpoint = f"{scratch_dir}/state/_streams/outbox"
    stage_stream(warehouse, source_stream(spark, folder, "outbox", max_files_per_trigger=2), "outbox", checkpoint)
    first = warehouse.table("stg_outbox_events").count()
    stage_stream(warehouse, source_stream(spark, folder, "outbox", max_files_per_trigger=2), "outbox", checkpoint)
    staged = warehouse.table("stg_outbox_events")
    assert staged.count() == first
    assert mart_set(staged) == mart_set(staging_jobs.stg_outbox_events(spark, small_dir))


def test_streamed_mart_equals_batch_mart(spark, small_dir, full_mart):
    assert fixed_columns(mart_set(stream_jobs.settlement_report_streaming(spark, small_dir))) == fixed_columns(full_mart)


def test_landing_in_runs_and_streams_equals_one_batch_upsert(spark, small_dir):
    batch = {tuple(r) for r in staging_jobs.stg_orders(spark, small_dir).collect()}
    two_runs = {tuple(r) for r in warehouse_jobs.incremental_load(spark, small_dir).collect()}
    assert two_runs == {r[1:] for r in batch}
    streamed = {tuple(r) for r in stream_jobs.document_stream_landing(spark, small_dir).collect()}
    assert streamed == batch


def test_every_candidate_row_is_accounted_for(spark, small_dir):
    counts = {}
    for r in warehouse_jobs.load_accounting(spark, small_dir).collect():
        counts.setdefault(r.load, {})[r.outcome] = r.rows
    assert {"dm_restaurants", "dm_products", "stg_bonus_users"} < set(counts)
    for load, outcomes in counts.items():
        assert sum(v for k, v in outcomes.items() if k != "candidates") == outcomes["candidates"], (load, outcomes)


def test_a_load_job_writes_its_table_rejects_and_cursor(spark, small_dir):
    warehouse = warehouse_jobs.run_load(spark, small_dir, "dm_orders")
    reopened = Warehouse(spark, warehouse.store.root)
    assert reopened.cursor("dm_orders").commit == 1
    assert reopened.cursor("dm_orders").last_id > 0
    assert reopened.table("dm_orders").count() == model_jobs.dm_orders(spark, small_dir).count()
    assert reopened.table("dm_orders_rejects").count() == model_jobs.order_rejects(spark, small_dir).count()
    assert reopened.table("fct_product_sales") is None


def test_a_load_over_empty_sources_writes_empty_tables(spark, small_dir):
    warehouse = Warehouse(spark, new_state_dir(spark, "nothing"))
    report = warehouse.run({name: df.limit(0) for name, df in warehouse_jobs.all_sources(spark, small_dir).items()})
    assert set(report.status.values()) == {"loaded"}, report.errors
    assert warehouse.table("fct_product_sales").count() == 0
    assert warehouse.table("fct_product_sales_rejects").count() == 0
    assert warehouse.table("settlement_report").count() == 0
    assert warehouse.table("settlement_report").columns == MART_COLUMNS


def test_rejects_of_two_runs_equal_those_of_one_and_idle_runs_commit_nothing(spark, small_dir, scratch_dir):
    sources = warehouse_jobs.all_sources(spark, small_dir)
    warehouse = Warehouse(spark, scratch_dir)
    middle = sources["outbox"].approxQuantile("id", [0.5], 0.0)[0]
    first = {**sources, "outbox": sources["outbox"].where(F.col("id") <= middle), "order_docs": sources["order_docs"].where("seq % 2 = 0")}
    assert not warehouse.run(first).failed
    assert not warehouse.run(sources).failed
    rejects = [tuple(r) for r in warehouse.table("fct_product_sales_rejects").collect()]
    want = [tuple(r) for r in model_jobs.sales_rejects(spark, small_dir).collect()]
    assert sorted(map(repr, rejects)) == sorted(map(repr, want))
    before = {w: warehouse.cursor(w) for w in LOAD_ORDER}
    warehouse.run(sources)
    moved = {w for w in LOAD_ORDER if warehouse.cursor(w).commit != before[w].commit}
    assert moved == {"stg_ranks", "stg_bonus_users"}


def test_a_micro_batch_delivered_again_is_staged_once(spark, small_dir, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir, stream_mode=True)
    batch = {"user_docs": warehouse_jobs.all_sources(spark, small_dir)["user_docs"]}
    assert warehouse.run_load("stg_users", batch, stream_batch="users#0") == "loaded"
    again = Warehouse(spark, scratch_dir, stream_mode=True)
    assert again.run_load("stg_users", batch, stream_batch="users#0") == "empty"
    assert again.run_load("stg_users", batch, stream_batch="users#1") == "loaded"
