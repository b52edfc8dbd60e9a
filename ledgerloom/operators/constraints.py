"""Staging constraints checked on DataFrames (Parquet enforces none of them)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_constraints(
    df: DataFrame, key: list[str], not_null: list[str], non_negative: list[str]
) -> DataFrame:
    """One row per input row and broken rule, with a ``rule`` column.

    Rules: ``null_value`` (a required column is null), ``negative`` (an amount below
    zero, compared exactly) and ``duplicate_key`` (the key occurs on several rows).
    The key count is a grouped count joined back, so a hot key is pre-aggregated.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    flagged = df.join(counts, key, "left")
    rules = F.array(
        F.when(F.greatest(*[F.col(c).isNull() for c in not_null]), F.lit("null_value")),
        F.when(F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in non_negative]), F.lit("negative")),
        F.when(F.col("_n") > 1, F.lit("duplicate_key")),
    )
    return (
        flagged.withColumn("rule", F.explode(F.filter(rules, lambda r: r.isNotNull())))
        .drop("_n")
    )


def passing_rows(df: DataFrame, key: list[str], not_null: list[str], non_negative: list[str]) -> DataFrame:
    """Rows that break none of the rules of :func:`check_constraints`."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    ok = F.col("_n") == 1
    for c in not_null:
        ok = ok & F.col(c).isNotNull()
    for c in non_negative:
        ok = ok & F.coalesce(F.col(c) >= 0, F.lit(True))
    return df.join(counts, key, "left").where(ok).drop("_n")

