"""Running totals over a whole table without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import materialize


def with_running_total(df: DataFrame, order_by: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come earlier in ``order_by``.

    Rows are range-partitioned in that order and written once, so that partition numbers
    are fixed; then one small table of partition sums gives each partition its offset.
    The totals do not depend on where the ranges were cut.
    """
    ranged = materialize(
        df.withColumn("_value", value.cast("long"))
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.sum("_value").alias("_sum"))
        .select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so the offsets always fit a broadcast.
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_range", "_value", "_offset")
    )
