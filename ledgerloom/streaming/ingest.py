"""Feeding warehouse loads from file streams.

Each source is read with ``readStream`` and its declared schema; every micro-batch
is handed to the same load functions the batch runner uses.  Progress lives in one
checkpoint folder per stream, so a stopped query resumes after the last completed
micro-batch.  The staging cursor names the micro-batch it stands for, so one that is
delivered again after a failure is not staged twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schemas import SOURCE_SCHEMAS

MODEL_LOADS = [
    "dm_users", "dm_restaurants", "dm_timestamps", "dm_products", "dm_orders", "fct_product_sales",
    "settlement_report",
]
STAGING_LOAD_OF = {
    "user_docs": "stg_users",
    "restaurant_docs": "stg_restaurants",
    "order_docs": "stg_orders",
    "outbox": "stg_outbox_events",
}


def source_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one raw source: a folder of Parquet files, or a path glob."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def drain(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stage_stream(
    warehouse: Warehouse, stream: DataFrame, name: str, checkpoint: str, with_model: bool = False
) -> None:
    """Land a source stream into staging; optionally run the model and mart loads
    (retrying earlier rejects) after every micro-batch."""
    staging_load = STAGING_LOAD_OF[name]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.run_load(staging_load, {name: batch}, stream_batch=f"{checkpoint}#{batch_id}")
        if with_model:
            report = warehouse.run({}, workflows=MODEL_LOADS)
            if report.failed:
                raise RuntimeError(f"model loads failed in micro-batch {batch_id}: {report.errors}")

    drain(stream, each_batch, checkpoint)
