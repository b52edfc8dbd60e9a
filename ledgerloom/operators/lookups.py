"""Resolving natural keys to dimension rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keys import first_per_key
from ledgerloom.operators.running import with_earlier_max


def lookup_surrogate(
    df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, columns: dict[str, str]
) -> DataFrame:
    """Left equi join from a natural key to dimension columns (``{dim_col: out_name}``).

    Misses keep their row with NULL columns, so they stay visible.  The join strategy
    is left to adaptive execution: the dimension is broadcast only when its measured
    size is under the broadcast threshold, otherwise both sides are shuffled on the key.
    """
    right = dim.select(F.col(dim_key).alias("_lk"), *[F.col(c).alias(o) for c, o in columns.items()])
    return df.join(right, F.col(left_key) == F.col("_lk"), "left").drop("_lk")


def latest_versions(versions: DataFrame, key: str, valid_from: str, valid_to: str) -> DataFrame:
    """Per key, the version with the greatest start; among equal starts the greater end."""
    return first_per_key(versions, [key], [valid_from, valid_to], last=True)


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    left_key: str,
    ts_col: str,
    version_key: str,
    valid_from: str,
    valid_to: str,
    columns: dict[str, str],
) -> DataFrame:
    """Point-in-time join: the version with ``valid_from <= ts < valid_to``.

    An equi join on the key with the interval as an extra condition (no cross join);
    intervals of one key never overlap, so at most one version matches, and empty
    intervals never match.
    """
    right = versions.select(
        F.col(version_key).alias("_vk"),
        F.col(valid_from).alias("_vf"),
        F.col(valid_to).alias("_vt"),
        *[F.col(c).alias(o) for c, o in columns.items()],
    )
    cond = (F.col(left_key) == F.col("_vk")) & (F.col("_vf") <= F.col(ts_col)) & (F.col(ts_col) < F.col("_vt"))
    return df.join(right, cond, "left").drop("_vk", "_vf", "_vt")


def lookup_in_force(
    df: DataFrame, events: DataFrame, keys: list[str], at: str, since: str, tie: str, columns: dict[str, str]
) -> DataFrame:
    """Add to each row the event in force at its ``at``: the greatest ``since`` not above it.

    ``events`` hold the same ``keys`` (none to compare with all events), ``since``, ``tie`` (the
    greatest wins among equal ``since``) and ``columns`` (``{event_col: out_name}``).  Rows
    without such an event get nulls.  ``at`` and ``since`` may be times or amounts.

    Events need no ready-made intervals: both sides are put in one order, and every row takes
    the greatest event before it.  No pairs are formed, and a key with very many events or rows
    is spread over several tasks.
    """
    in_force = F.struct(F.col(since).alias("since"), F.col(tie).alias("tie"), *[F.col(c).alias(o) for c, o in columns.items()])
    known = events.where(F.col(since).isNotNull()).select(
        *keys, F.col(since).alias("_at"), F.lit(0).alias("_side"), in_force.alias("_event")
    )
    asked = df.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(*df.columns).alias("_row"))
    both = asked.unionByName(known, allowMissingColumns=True)
    matched = with_earlier_max(both, keys, ["_at", "_side"], F.col("_event"), "_found").where(F.col("_side") == 1)
    return matched.select("_row.*", *[F.col("_found")[o].alias(o) for o in columns.values()])


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    return F.coalesce(*[F.when(failed, F.lit(reason)) for reason, failed in checks])
