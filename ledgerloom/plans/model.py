"""Model (dimension and fact) loads.

Surrogate ids are the load position (``seq``) of the change that created the row:
unique, never changed, independent of partitioning, and given without a shuffle.
Products, where one change creates several rows, are numbered instead.

Every load takes the current table (None when empty) and a batch of changes and
returns the next table plus the rejected candidates.  A full build is one call with
no current table and every change as the batch; incremental runs feed successive
batches.  Rejects carry the candidate row so it can be offered again later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.timestamps import calendar_parts
from ledgerloom.operators.keys import first_per_key
from ledgerloom.operators.lookups import first_failure, latest_versions, lookup_as_of, lookup_surrogate
from ledgerloom.operators.merge import existing_keys, insert_if_absent
from ledgerloom.operators.scd2 import current_versions, scd2_merge


@dataclass
class LoadResult:
    table: DataFrame
    """The next full state of the table."""
    added: DataFrame | None
    """Rows appended by this batch (insert-only tables), else None."""
    rejects: DataFrame
    """Rejected candidates with a ``reason`` column."""


def _fork(df: DataFrame, cache: list | None) -> DataFrame:
    """Persist a frame that several outputs derive from, when the caller collects them."""
    if cache is None:
        return df
    df = df.persist()
    cache.append(df)
    return df


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _append(current: DataFrame | None, added: DataFrame) -> DataFrame:
    return added if current is None else current.unionByName(added.select(*current.columns))


# ---------------------------------------------------------------- users
DM_USERS_COLUMNS = ["id", "user_id", "user_login", "user_name", "seq"]


def load_dm_users(current: DataFrame | None, users: DataFrame) -> LoadResult:
    """Insert-only user dimension: the first accepted row per user, kept forever.

    ``users`` are rows of :func:`ledgerloom.plans.feeds.user_fields`.  Malformed rows
    are skipped (quarantined at landing); a JSON null login or name rejects the row.
    """
    valid = users.where("is_valid")
    rejects = valid.where("has_null_field").withColumn("reason", F.lit("null_field"))
    accepted = valid.where(~F.col("has_null_field")).select(
        F.col("object_id").alias("user_id"),
        F.col("login").alias("user_login"),
        F.col("name").alias("user_name"),
        "seq",
    )
    fresh = insert_if_absent(current, accepted, ["user_id"], ["seq"])
    added = fresh.withColumn("id", F.col("seq")).select(*DM_USERS_COLUMNS)
    return LoadResult(_append(current, added), added, rejects)


# ---------------------------------------------------------------- restaurants
def load_dm_restaurants(
    current: DataFrame | None,
    restaurants: DataFrame,
    cache: list | None = None,
) -> LoadResult:
    """Type-2 history of the restaurant name (see :func:`scd2_merge`).

    ``restaurants`` are rows of :func:`ledgerloom.plans.feeds.restaurant_fields`.
    A JSON null name rejects the row; a change older than the newest applied one is
    rejected as ``late``.
    """
    valid = restaurants.where("is_valid")
    null_name = valid.where(F.col("name").isNull()).withColumn("reason", F.lit("null_field"))
    changes = valid.where(F.col("name").isNotNull()).select(
        F.col("object_id").alias("restaurant_id"),
        F.col("name").alias("restaurant_name"),
        "update_ts",
        "seq",
    )
    merged = scd2_merge(
        current,
        changes,
        key=["restaurant_id"],
        tracked=["restaurant_name"],
        ts_col="update_ts",
        order_cols=["seq"],
        valid_from="active_from",
        valid_to="active_to",
        id_col="id",
        id_from_order=lambda order: order["seq"],
        cache=cache,
    )
    late = merged.late.select(
        "seq", F.col("restaurant_id").alias("object_id"), "update_ts", F.lit(True).alias("is_valid"),
        F.col("restaurant_name").alias("name"), F.lit("late").alias("reason"),
    )
    return LoadResult(merged.versions, None, null_name.unionByName(late))


# ---------------------------------------------------------------- timestamps
DM_TIMESTAMPS_COLUMNS = ["id", "ts", "year", "month", "day", "date", "time", "seq"]


def load_dm_timestamps(current: DataFrame | None, orders: DataFrame) -> LoadResult:
    """Insert-only time dimension: one row per distinct order time of final orders."""
    finals = orders.where("is_final")
    rejects = finals.where(F.col("ts").isNull()).withColumn("reason", F.lit("date"))
    times = finals.where(F.col("ts").isNotNull()).select("ts", "seq")
    fresh = insert_if_absent(current, times, ["ts"], ["seq"])
    parts = calendar_parts(F.col("ts"))
    added = fresh.select(
        F.col("seq").alias("id"), "ts", *[expr.alias(name) for name, expr in parts.items()], "seq"
    )
    return LoadResult(_append(current, added), added, rejects)


# ---------------------------------------------------------------- products
def load_dm_products(
    current: DataFrame | None,
    items: DataFrame,
    restaurants: DataFrame,
    id_start: int | None = None,
    id_bounds: tuple[int, int, int] | None = None,
    cache: list | None = None,
) -> LoadResult:
    """Type-2 history of menu products' name and price.

    ``items`` are rows of :func:`ledgerloom.plans.feeds.menu_items`; ``restaurants``
    the complete restaurant dimension.  Each change is linked to the restaurant
    version valid at its time (a point-in-time join).  Checks, first failure wins:
    ``price`` (null or not numeric), ``restaurant`` (no valid version), ``late``.
    """
    priced = items.where("price_ok")
    bad_price = items.where(~F.col("price_ok")).withColumn("reason", F.lit("price"))
    linked = _fork(lookup_as_of(
        priced, restaurants, "object_id", "update_ts", "restaurant_id", "active_from", "active_to",
        {"id": "_restaurant_sk"},
    ), cache)
    no_restaurant = linked.where(F.col("_restaurant_sk").isNull()).drop("_restaurant_sk").withColumn(
        "reason", F.lit("restaurant")
    )
    changes = linked.where(F.col("_restaurant_sk").isNotNull()).select(
        F.col("product_id"),
        F.col("name").alias("product_name"),
        F.col("price").alias("product_price"),
        F.col("_restaurant_sk").alias("restaurant_id"),
        F.col("object_id").alias("restaurant_key"),
        "update_ts",
        "seq",
        "position",
        "price_ok",
        "category",
    )
    merged = scd2_merge(
        current,
        changes,
        key=["product_id"],
        tracked=["product_name", "product_price"],
        ts_col="update_ts",
        order_cols=["seq", "position"],
        carried=["restaurant_id", "restaurant_key"],
        valid_from="active_from",
        valid_to="active_to",
        id_col="id",
        id_start=id_start,
        id_bounds=id_bounds,
        cache=cache,
    )
    late = merged.late.select(
        "seq", F.col("restaurant_key").alias("object_id"), "update_ts", "position", "product_id",
        F.col("product_name").alias("name"), F.col("product_price").alias("price"), "price_ok", "category",
        F.lit("late").alias("reason"),
    )
    return LoadResult(merged.versions, None, _union_all([bad_price, no_restaurant, late.select(*bad_price.columns)]))


# ---------------------------------------------------------------- orders
DM_ORDERS_COLUMNS = [
    "id", "order_key", "order_status", "restaurant_id", "timestamp_id", "user_id",
    "restaurant_key", "user_key", "ts", "seq", "update_ts",
]
ORDER_CANDIDATE_COLUMNS = ["seq", "object_id", "update_ts", "final_status", "ts", "restaurant_key", "user_key"]


def order_candidates(orders: DataFrame) -> DataFrame:
    """Final order rows with a parseable time: the rows the order dimension considers."""
    return orders.where(F.col("is_final") & F.col("ts").isNotNull()).select(*ORDER_CANDIDATE_COLUMNS)


def first_candidates(candidates: DataFrame, current: DataFrame | None) -> DataFrame:
    """The first candidate per order in arrival order, for orders not loaded yet."""
    first = first_per_key(candidates, ["object_id"], ["seq"])
    if current is None:
        return first
    loaded = existing_keys(current.select(F.col("order_key").alias("object_id")), first, ["object_id"])
    return first.join(loaded, "object_id", "left_anti")


def load_dm_orders(
    current: DataFrame | None,
    candidates: DataFrame,
    restaurants: DataFrame,
    users: DataFrame,
    timestamps: DataFrame,
    cache: list | None = None,
) -> LoadResult:
    """Insert-only order dimension with its restaurant, user and time surrogates.

    ``update_ts`` tells when the version that made the row was saved.

    ``candidates`` are :func:`order_candidates` rows (new ones plus earlier rejects
    offered again).  Lookups, in order: restaurant to its current version, user,
    time; the first miss is the reject ``reason``.
    """
    first = first_candidates(candidates, current)
    resolved = lookup_surrogate(first, current_versions(restaurants, "active_to"), "restaurant_key", "restaurant_id",
                                {"id": "_restaurant_sk"})
    resolved = lookup_surrogate(resolved, users, "user_key", "user_id", {"id": "_user_sk"})
    resolved = lookup_surrogate(resolved, timestamps, "ts", "ts", {"id": "_timestamp_sk"})
    reason = first_failure([
        ("restaurant", F.col("_restaurant_sk").isNull()),
        ("user", F.col("_user_sk").isNull()),
        ("timestamp", F.col("_timestamp_sk").isNull()),
    ])
    resolved = _fork(resolved.withColumn("reason", reason), cache)
    rejects = resolved.where(F.col("reason").isNotNull()).select(*ORDER_CANDIDATE_COLUMNS, "reason")
    accepted = resolved.where(F.col("reason").isNull()).select(
        F.col("object_id").alias("order_key"),
        F.col("final_status").alias("order_status"),
        F.col("_restaurant_sk").alias("restaurant_id"),
        F.col("_timestamp_sk").alias("timestamp_id"),
        F.col("_user_sk").alias("user_id"),
        "restaurant_key",
        "user_key",
        "ts",
        "seq",
        "update_ts",
    )
    added = accepted.withColumn("id", F.col("seq")).select(*DM_ORDERS_COLUMNS)
    return LoadResult(_append(current, added), added, rejects)


# ---------------------------------------------------------------- sales facts
FCT_COLUMNS = [
    "product_id", "order_id", "order_key", "product_key", "count", "price", "total_sum",
    "bonus_payment", "bonus_grant", "event_id", "position", "event_ts",
]
SALES_REJECT_COLUMNS = ["event_id", "position", "order_key", "product_key", "reason"]
# Rejects that a later order or product can still turn into facts.
RETRY_REASONS = ["order", "product"]


@dataclass
class FactResult(LoadResult):
    retry: DataFrame | None = None
    """Events to offer again next time (an order or product not loaded yet)."""


def load_fct_product_sales(
    current: DataFrame | None,
    transactions: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    cache: list | None = None,
) -> FactResult:
    """Insert-only sales facts, one per (order, product), from bonus transactions.

    ``transactions`` / ``lines`` come from :func:`ledgerloom.plans.feeds.bonus_transactions`
    and :func:`ledgerloom.plans.feeds.transaction_lines`.  An event is rejected when its
    payload is malformed or its order is not in the order dimension; a line when its
    product is unknown (checked first) or a measure is null.  Products bind to their
    latest version.  The first accepted line per (order, product) by (event id,
    position) wins; replays and repeated lines add nothing.
    """
    order_sk = orders.select(F.col("order_key").alias("_ok"), F.col("id").alias("_order_sk"))
    events = transactions.select("id", "is_valid", "order_key")
    checked = _fork(events.join(order_sk, F.col("order_key") == F.col("_ok"), "left"), cache)
    event_reason = first_failure([("malformed", ~F.col("is_valid")), ("order", F.col("_order_sk").isNull())])
    event_rejects = checked.withColumn("reason", event_reason).where(F.col("reason").isNotNull()).select(
        F.col("id").alias("event_id"),
        F.lit(None).cast("int").alias("position"),
        "order_key",
        F.lit(None).cast("string").alias("product_key"),
        "reason",
    )
    latest = latest_versions(products, "product_id", "active_from", "active_to")
    product_sk = latest.select(F.col("product_id").alias("_pk"), F.col("id").alias("_product_sk"))
    resolved = lines.join(order_sk, F.col("order_key") == F.col("_ok"), "inner").join(
        product_sk, F.col("product_key") == F.col("_pk"), "left"
    )
    null_measure = F.greatest(*[F.col(c).isNull() for c in ("quantity", "price", "product_cost", "bonus_payment", "bonus_grant")])
    line_reason = first_failure([("product", F.col("_product_sk").isNull()), ("null_measure", null_measure)])
    resolved = _fork(resolved.withColumn("reason", line_reason), cache)
    line_rejects = resolved.where(F.col("reason").isNotNull()).select(*SALES_REJECT_COLUMNS)
    accepted = resolved.where(F.col("reason").isNull()).select(
        F.col("_product_sk").alias("product_id"),
        F.col("_order_sk").alias("order_id"),
        "order_key",
        "product_key",
        F.col("quantity").alias("count"),
        "price",
        F.col("product_cost").alias("total_sum"),
        "bonus_payment",
        "bonus_grant",
        "event_id",
        "position",
        "event_ts",
    )
    added = insert_if_absent(
        current, accepted, ["order_key", "product_key"], ["event_id", "position"]
    ).select(*FCT_COLUMNS)
    rejects = event_rejects.unionByName(line_rejects)
    retry_ids = rejects.where(F.col("reason").isin(*RETRY_REASONS)).select("event_id").distinct()
    return FactResult(_append(current, added), added, rejects, retry_ids)
