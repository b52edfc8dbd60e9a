"""Joining neighbouring versions of a history that agree in some value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.running import with_earlier_max


def value_intervals(
    versions: DataFrame, key: str, value: str, carried: list[str], valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """The intervals in which ``key`` held one ``value`` (nulls compare equal).

    Versions that follow each other with the same value become one interval; a value that comes
    back later opens a new one.  Empty versions never held and are left out first.  ``carried``
    columns come from an interval's first version, ``previous`` is the value before it (null in
    the first).  ``valid_to`` is excluded.
    """
    held = versions.where(F.col(valid_from) < F.col(valid_to)).select(key, value, *carried, valid_from, valid_to)
    before = with_earlier_max(held, [key], [valid_from], F.struct(valid_from, value), "_before")
    changed = F.col("_before").isNull() | ~F.col(value).eqNullSafe(F.col("_before")[value])
    opening = F.when(changed, F.struct(F.col(valid_from), F.col("_before")[value].alias("previous"), *carried))
    marked = with_earlier_max(before.withColumn("_opening", opening), [key], [valid_from], F.col("_opening"), "_opened")
    return marked.withColumn("_opened", F.coalesce("_opening", "_opened")).groupBy(key, "_opened", value).agg(
        F.max(valid_to).alias(valid_to)
    ).select(key, f"_opened.{valid_from}", valid_to, value, "_opened.previous", *[f"_opened.{c}" for c in carried])
