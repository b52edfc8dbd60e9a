"""First/last row per key and surrogate key assignment."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket aimed at when numbering rows.
ROWS_PER_ID_BUCKET = 1_000_000
# Rows with whole payloads that one task groups: about 12 MB of order documents.
PAYLOADS_PER_TASK = 25_000


def _order_struct(order_cols: list[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def deal_payloads(df: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Put rows of equal keys together, in as many tasks as ``rows`` (counted if None) need.

    A grouping that carries whole payloads uses the session's number of shuffle partitions, so
    its tasks would grow with the table.  Tables that fit those partitions are left alone.
    For keys with few rows each, such as the versions of a document.
    """
    tasks = math.ceil((df.count() if rows is None else rows) / PAYLOADS_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)


def first_per_key(df: DataFrame, keys: list[str], order_cols: list[str | Column], last: bool = False) -> DataFrame:
    """The first (or last) row of each key in the given order.

    Uses ``min_by``/``max_by`` aggregation rather than a ranking window, so Spark
    combines partial results before the shuffle and a hot key never lands whole in
    one task.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    payload = F.struct(*[F.col(c) for c in others])
    pick = F.max_by if last else F.min_by
    picked = df.groupBy(*keys).agg(pick(payload, _order_struct(order_cols)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def assign_surrogate_keys(
    df: DataFrame,
    order_cols: list[str],
    start: int = 0,
    id_col: str = "id",
    bucket_col: str | None = None,
    bounds: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_cols`` order.

    Equal to a global ``row_number()`` but without a single-partition window: rows are
    cut into equal-width ranges of ``bucket_col`` (numeric, unique per row; the first
    order column by default), each range is numbered in parallel, and a small table of
    range sizes gives every range its offset.  Ids depend only on the data, never on
    partitioning.  ``bounds`` (lowest and highest ``bucket_col`` value and an upper
    bound on the row count), when the caller already knows them, saves one pass.
    """
    bucket_col = bucket_col or order_cols[0]
    if bounds is None:
        stats = df.agg(F.min(bucket_col).alias("lo"), F.max(bucket_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
        if not stats["n"]:
            return df.withColumn(id_col, F.lit(None).cast("bigint")).limit(0)
        lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    else:
        lo, hi, n = (int(b) for b in bounds)
    buckets = max(1, math.ceil(n / ROWS_PER_ID_BUCKET))
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    bucketed = df.withColumn("_id_bucket", F.floor((F.col(bucket_col) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    sizes = bucketed.groupBy("_id_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_id_bucket",
        (F.sum("_size").over(Window.orderBy("_id_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = Window.partitionBy("_id_bucket").orderBy(*order_cols)
    numbered = bucketed.join(offsets, "_id_bucket").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.drop("_id_bucket", "_offset")


def max_id(df: DataFrame | None, id_col: str = "id") -> int:
    """Largest id already given (0 for an empty or missing table)."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
