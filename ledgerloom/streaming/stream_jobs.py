"""Streaming jobs over a folder of raw exports: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.session import new_state_dir
from ledgerloom.sources.tables import table_path
from ledgerloom.streaming.ingest import source_stream, stage_stream


def stream_path(base_dir: str, name: str) -> str:
    """Glob matching a source's Parquet data, whether a single file or a folder."""
    return table_path(base_dir, name) + "*"


def outbox_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging events after ingesting the outbox as a stream (upsert on id per micro-batch)."""
    root = new_state_dir(spark, "outbox-stream")
    warehouse = Warehouse(spark, root, stream_mode=True)
    stage_stream(warehouse, source_stream(spark, stream_path(base_dir, "outbox"), "outbox"), "outbox", f"{root}/_streams/outbox")
    return warehouse.table("stg_outbox_events")


def document_stream_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order documents landed from a stream; only a newer (update_ts, seq) replaces a row."""
    root = new_state_dir(spark, "order-stream")
    warehouse = Warehouse(spark, root, stream_mode=True)
    stream = source_stream(spark, stream_path(base_dir, "order_docs"), "order_docs")
    stage_stream(warehouse, stream, "order_docs", f"{root}/_streams/order_docs")
    return warehouse.table("stg_orders").select("id", "object_id", "object_value", "update_ts")


def settlement_report_streaming(spark: SparkSession, base_dir: str) -> DataFrame:
    """The settlement mart kept current from streams of documents and events."""
    root = new_state_dir(spark, "mart-stream")
    warehouse = Warehouse(spark, root, stream_mode=True)
    for name in ("user_docs", "restaurant_docs", "order_docs", "outbox"):
        stream = source_stream(spark, stream_path(base_dir, name), name)
        stage_stream(warehouse, stream, name, f"{root}/_streams/{name}", with_model=True)
    return warehouse.table("settlement_report")
