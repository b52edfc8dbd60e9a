"""Running values over ordered rows, however many rows one key has.

A plain window puts all rows of a key into one task.  Here the rows are cut into ranges of
their order instead, each range is scanned on its own, and one small row per range carries
what its first key already had.  A key with a third of all rows is simply spread over a
third of the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import write_once


def _key(keys: list[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)


def in_ranges(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Write ``df`` once, cut into ranges of ``order_by`` of about equal size.

    ``_range`` numbers them in order.  The table is written because range borders come from
    a sample: computed again, a row could fall into another range.
    """
    ranged = df.repartitionByRange(*[F.col(c) for c in order_by]).withColumn("_range", F.spark_partition_id())
    return write_once(ranged, "ranges")


def with_earlier_max(df: DataFrame, keys: list[str], order_by: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the same key earlier in ``order_by``.

    Null where there is no earlier row or all their values are null.  Null keys form one key;
    without ``keys`` all rows are one.  Rows that tie in ``order_by`` must carry no value
    or be told apart by it.  A struct that begins with the order columns gives the row before
    instead of a maximum.
    """
    ranged = in_ranges(df.withColumn("_value", value), [*keys, *order_by])
    key = _key(keys)
    # The greatest (key, value) of a range is the maximum of its last key, the only one that
    # can go on in the next range.
    edges = ranged.groupBy("_range").agg(
        F.min(key).alias("_first"), F.max(F.struct(key.alias("key"), F.col("_value").alias("value"))).alias("_last")
    )
    so_far = Window.partitionBy("_last.key").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    previous = Window.orderBy("_range")
    carried = edges.withColumn("_so_far", F.max("_last.value").over(so_far)).select(
        F.col("_range").alias("_r"),
        "_first",
        F.when(F.lag("_last.key").over(previous).eqNullSafe(F.col("_first")), F.lag("_so_far").over(previous)).alias("_carried"),
    )
    earlier = Window.partitionBy("_range", *keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so the broadcast is bounded by the number of partitions.
    return (
        ranged.join(F.broadcast(carried), F.col("_range") == F.col("_r"))
        .withColumn(name, F.greatest(F.max("_value").over(earlier), F.when(key.eqNullSafe(F.col("_first")), F.col("_carried"))))
        .drop("_range", "_value", "_r", "_first", "_carried")
    )


def numbered(df: DataFrame, order_by: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's place, from 1, in ``order_by``, which must tell all rows apart."""
    ranged = in_ranges(df, order_by)
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(F.col("_range").alias("_r")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_r", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return (
        ranged.join(F.broadcast(offsets), F.col("_range") == F.col("_r"))
        .withColumn(name, F.col("_offset") + place)
        .drop("_range", "_r", "_offset")
    )
