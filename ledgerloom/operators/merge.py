"""Idempotent table maintenance as DataFrame transforms.

Each function returns the *next state* of a table (or the rows to append); the
caller writes it.  Plain Parquet has no MERGE, so upserts are an anti join plus a
union, and every choice of "which row wins" is made by an explicit order column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keys import first_per_key


def new_keys(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key no target row carries (a left anti join)."""
    return batch.join(target.select(*keys), keys, "left_anti")


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str], order_cols: list[str | Column]) -> DataFrame:
    """Insert new keys or overwrite the other columns; the last batch row per key wins.

    Target rows whose key is not in the batch stay unchanged; nothing is deleted.
    """
    latest = first_per_key(batch, keys, order_cols, last=True)
    if target is None:
        return latest
    kept = target.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest.select(*target.columns))


def existing_keys(target: DataFrame, batch_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Target keys that occur in a batch.

    Spark broadcasts the batch's keys when their measured size allows; the target is then
    scanned for them without a shuffle.
    """
    return target.select(*keys).join(batch_keys.select(*keys).distinct(), keys, "left_semi")


def insert_if_absent(
    target: DataFrame | None,
    batch: DataFrame,
    keys: list[str],
    order_cols: list[str | Column],
) -> DataFrame:
    """Rows to append: the first batch row of every key not yet in the target.

    The first row in arrival order wins, within the batch and against the target.
    """
    first = first_per_key(batch, keys, order_cols)
    if target is None:
        return first
    return new_keys(first, existing_keys(target, first, keys), keys)


def latest_documents(
    changes: DataFrame, only_newer: bool = True, key: str = "object_id", value: str = "object_value"
) -> DataFrame:
    """Per document, its winning change and the id of its first landing.

    The winner has the greatest ``(update_ts, seq)`` (or ``seq``); the id is the
    smallest ``seq``.  Over an append-only log of landed changes this equals applying
    :func:`land_documents` batch by batch in arrival order, so landing can simply
    append and the envelope is merged when read (one partially aggregated group-by).
    """
    order = [F.col("update_ts"), F.col("seq")] if only_newer else [F.col("seq")]
    picked = changes.groupBy(key).agg(
        F.max_by(F.struct(value, "update_ts", "seq"), F.struct(*order)).alias("_row"),
        F.min("seq").alias("id"),
    )
    return picked.select("id", key, f"_row.{value}", "_row.update_ts", "_row.seq")


def replace_snapshot(source: DataFrame, columns: list[str]) -> DataFrame:
    """The next state of a table that is emptied and reloaded from its source."""
    return source.select(*columns)


def land_documents(
    target: DataFrame | None,
    batch: DataFrame,
    only_newer: bool,
    key: str = "object_id",
) -> DataFrame:
    """Upsert a batch of documents into the landing envelope on ``object_id``.

    ``batch`` holds ``seq, object_id, update_ts, object_value`` of valid documents.
    Without ``only_newer`` the row with the greatest ``seq`` wins even if it is older
    (plain arrival order).  With it, a row replaces the landed one only when its
    ``(update_ts, seq)`` is greater, so late versions never overwrite newer ones.
    The landed ``id`` is given on first insert (the smallest ``seq`` of the document
    in that batch: unique and stable) and kept on every overwrite.

    Returns ``id, object_id, object_value, update_ts, seq``.
    """
    winner = latest_documents(batch, only_newer, key).withColumnRenamed("id", "_first_seq")
    if target is None:
        return winner.select(F.col("_first_seq").alias("id"), key, "object_value", "update_ts", "seq")
    t = target.select(
        F.col("id").alias("t_id"),
        F.col(key),
        F.col("object_value").alias("t_value"),
        F.col("update_ts").alias("t_ts"),
        F.col("seq").alias("t_seq"),
    )
    merged = t.join(winner, key, "full_outer")
    if only_newer:
        batch_wins = F.col("seq").isNotNull() & (
            F.col("t_id").isNull() | (F.struct("update_ts", "seq") > F.struct(F.col("t_ts"), F.col("t_seq")))
        )
    else:
        batch_wins = F.col("seq").isNotNull()
    merged = merged.select(
        "t_id",
        "_first_seq",
        key,
        F.when(batch_wins, F.col("object_value")).otherwise(F.col("t_value")).alias("object_value"),
        F.when(batch_wins, F.col("update_ts")).otherwise(F.col("t_ts")).alias("update_ts"),
        F.when(batch_wins, F.col("seq")).otherwise(F.col("t_seq")).alias("seq"),
    )
    return merged.select(F.coalesce(F.col("t_id"), F.col("_first_seq")).alias("id"), key, "object_value", "update_ts", "seq")
