"""Type-2 slowly changing dimensions over an ordered change feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keys import assign_surrogate_keys, max_id
from ledgerloom.operators.running import with_earlier_max
from ledgerloom.schemas import OPEN_END


@dataclass
class Scd2Result:
    versions: DataFrame
    """Every version: closed history plus the updated open versions and new ones."""
    late: DataFrame
    """Change rows rejected because an applied change of their key is newer."""


def open_end() -> F.Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def current_versions(versions: DataFrame, valid_to: str = "valid_to") -> DataFrame:
    """The open version of every key."""
    return versions.where(F.col(valid_to) == open_end())


def scd2_merge(
    current: DataFrame | None,
    changes: DataFrame,
    key: list[str],
    tracked: list[str],
    ts_col: str,
    order_cols: list[str],
    carried: tuple[str, ...] | list[str] = (),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    id_col: str | None = None,
    id_from_order=None,
    id_start: int | None = None,
    id_bounds: tuple[int, int, int] | None = None,
    cache: list | None = None,
) -> Scd2Result:
    """Apply ordered changes to type-2 history.

    Changes are applied in ``order_cols`` order per key.  A change older (``ts_col``)
    than the newest change already applied to its key is rejected as late.  A change
    opens a version when its key has no open version or when its ``tracked`` values
    differ from the previous applied change (nulls compare equal); the open version is
    then closed at the change time.  Equal times leave an empty interval.  ``carried``
    columns are taken from the change that opens a version and never compared.

    Open versions remember the order and time of the last change applied to them
    (``_last_ord``, ``_last_ts``), so replayed changes are skipped and a later batch
    continues exactly where this one stopped.  New versions get ids after the
    largest existing one when ``id_col`` is given, or ``id_from_order(order)`` of the
    change that opened them (a function of the order struct) when that is unique.

    Only the versions of keys in ``changes`` are read with them.  What a change needs from
    the ones before it is a running maximum (see :func:`with_earlier_max`), so a key with a
    large share of all changes is spread over many tasks.  When ``cache`` is a list, the
    frame both outputs derive from is persisted and appended to it, for the caller to
    release after writing.
    """
    carried = list(carried)
    attrs = tracked + carried
    ord_struct = F.struct(*[F.col(c).alias(c) for c in order_cols])
    batch = changes.select(
        *key,
        *attrs,
        F.col(ts_col).alias("_ts"),
        ord_struct.alias("_ord"),
        F.lit(None).cast("timestamp_ntz").alias("_from"),
        F.lit(None).cast("bigint").alias("_id"),
        F.lit(False).alias("_is_state"),
        F.struct(*[F.col(c) for c in changes.columns]).alias("_row"),
    )
    if current is not None:
        open_rows = current_versions(current, valid_to)
        touched = open_rows.join(changes.select(*key).distinct(), key, "left_semi")
        state = touched.select(
            *key,
            *attrs,
            F.col("_last_ts").alias("_ts"),
            F.col("_last_ord").alias("_ord"),
            F.col(valid_from).alias("_from"),
            (F.col(id_col) if id_col else F.lit(None)).cast("bigint").alias("_id"),
            F.lit(True).alias("_is_state"),
            F.lit(None).cast(batch.schema["_row"].dataType).alias("_row"),
        )
        closed = current.where(F.col(valid_to) != open_end())
        untouched = closed.unionByName(open_rows.join(touched.select(*key), key, "left_anti"))
        applied_to = touched.select(*key, F.col("_last_ord").alias("_state_ord"))
        unseen = batch.join(applied_to, key, "left").where(
            F.col("_state_ord").isNull() | (F.col("_ord") > F.col("_state_ord"))
        ).drop("_state_ord")
        combined = state.unionByName(unseen)
    else:
        untouched = None
        combined = batch

    # Applied changes never go back in time, so the last one applied before a change is the
    # greatest by (time, order) of all before it, late ones included.
    values = F.struct(*[F.col(c) for c in tracked])
    staged = with_earlier_max(combined, key, ["_ord"], F.struct("_ts", "_ord", values.alias("values")), "_prev")
    staged = staged.withColumn("_late", F.coalesce(~F.col("_is_state") & (F.col("_ts") < F.col("_prev._ts")), F.lit(False)))
    if cache is not None:
        staged = staged.persist()
        cache.append(staged)
    late = staged.where("_late").select("_row.*")
    opens = F.col("_prev").isNull() | ~values.eqNullSafe(F.col("_prev.values"))
    opened = staged.where(~F.col("_late") & opens).select(
        *key, *attrs, "_ord", "_id", F.coalesce("_from", "_ts").alias("_from")
    )
    opened = with_earlier_max(opened, key, ["_ord"], F.col("_ord"), "_closes")
    ends = opened.where(F.col("_closes").isNotNull()).select(*key, F.col("_closes").alias("_ord"), F.col("_from").alias("_to"))
    newest = staged.groupBy(*key).agg(F.max(F.struct("_ts", "_ord")).alias("_newest"))
    opened = opened.join(ends, [*key, "_ord"], "left").join(newest, key)

    is_open = F.col("_to").isNull()
    fresh_versions = opened.select(
        *key,
        *attrs,
        F.col("_from").alias(valid_from),
        F.coalesce(F.col("_to"), open_end()).alias(valid_to),
        F.col("_id"),
        F.when(is_open, F.col("_newest._ts")).alias("_last_ts"),
        F.when(is_open, F.col("_newest._ord")).alias("_last_ord"),
        F.col("_ord").getField(order_cols[0]).alias("_bucket"),
        F.col("_ord").alias("_open_ord"),
    )
    if id_col and id_from_order is not None:
        fresh_versions = fresh_versions.withColumn(
            id_col, F.coalesce(F.col("_id"), id_from_order(F.col("_open_ord")).cast("bigint"))
        ).drop("_id")
    elif id_col:
        known = fresh_versions.where(F.col("_id").isNotNull()).withColumnRenamed("_id", id_col)
        unnumbered = fresh_versions.where(F.col("_id").isNull()).drop("_id")
        numbered = assign_surrogate_keys(
            unnumbered, ["_bucket", "_open_ord"],
            start=id_start if id_start is not None else (max_id(current, id_col) if current is not None else 0),
            id_col=id_col, bucket_col="_bucket", bounds=id_bounds,
        )
        fresh_versions = known.unionByName(numbered.select(*known.columns))
    else:
        fresh_versions = fresh_versions.drop("_id")
    fresh_versions = fresh_versions.drop("_bucket", "_open_ord")
    if untouched is not None:
        fresh_versions = untouched.select(*fresh_versions.columns).unionByName(fresh_versions)
    return Scd2Result(versions=fresh_versions, late=late)
