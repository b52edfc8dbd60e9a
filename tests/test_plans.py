"""Physical plans: pushed cursor filters, pruned columns, no row-at-a-time Python,
no cartesian products."""

from __future__ import annotations

import re

from ledgerloom.plans import feed_reports, mart, staging_jobs, warehouse_jobs
from ledgerloom.plans.build import WarehouseBuild
from ledgerloom.sources.tables import read_source

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_settlement_report_plan_is_jvm_only_and_has_no_cross_joins(spark, small_dir):
    plan = plan_text(WarehouseBuild(spark, small_dir, materialize=False).settlement_report())
    for node in FORBIDDEN:
        assert node not in plan


def test_a_mart_update_leaves_out_other_days_before_it_joins_facts(spark, small_dir):
    build = WarehouseBuild(spark, small_dir, materialize=False)
    days = spark.range(3).selectExpr("date_add(date'2025-03-01', cast(id AS int)) AS settlement_date")
    report = mart.settlement_report(build.fct_product_sales, build.dm_orders, build.dm_restaurants, build.dm_timestamps, dates=days)
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = {
        "days": min(line.index("Join LeftSemi") for line in plan if "Join LeftSemi" in line and "settlement_date" in line),
        "facts": min(line.index("Join Inner") for line in plan if "Join Inner" in line and "(order_id" in line),
    }
    assert depth["days"] > depth["facts"]


def test_cursor_predicates_reach_the_parquet_scan(spark, small_dir):
    plan = plan_text(staging_jobs.timestamp_cursor_page(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("GreaterThanOrEqual(update_ts" in line for line in scans)
    plan = plan_text(staging_jobs.id_cursor_page(spark, small_dir))
    assert "GreaterThan(id,1000)" in plan
    assert "TakeOrderedAndProject" in plan


def test_status_entries_are_read_from_a_document_parsed_once(spark, small_dir):
    stays = feed_reports.status_stays(read_source(spark, small_dir, "order_docs"))
    plan = stays._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("~end~\"]") == 1 and plan.count("[\"$date\"]") == 1


def test_load_outcomes_are_counted_without_parsing_sources_again(spark, small_dir):
    plan = warehouse_jobs.load_accounting(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "~end~" not in plan


def _scan_columns(df) -> list[str]:
    scan = next(line for line in plan_text(df).splitlines() if "FileScan parquet" in line)
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    return sorted(c.split("#")[0] for c in columns.split(","))


def test_first_row_per_key_is_an_aggregate_not_a_window(spark, small_dir):
    plan = plan_text(staging_jobs.insert_if_absent_job(spark, small_dir))
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan


def test_small_batches_probe_the_target_without_shuffling_it(spark):
    from ledgerloom.operators.merge import insert_if_absent

    target = spark.range(0, 100000).selectExpr("id AS k", "id AS seq")
    batch = spark.createDataFrame([(5, 1), (100001, 2)], "k long, seq long")
    added = insert_if_absent(target, batch, ["k"], ["seq"])
    assert [r.k for r in added.collect()] == [100001]
    plan = plan_text(added)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
