"""The settlement mart: what each restaurant is owed per day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.scd2 import current_versions
from ledgerloom.schemas import BILLED_STATUS, DEFAULT_FEE_RATE

SUM_TYPE = "decimal(29,5)"
AMOUNT_TYPE = "decimal(33,7)"

MART_COLUMNS = [
    "restaurant_id", "restaurant_name", "settlement_date", "orders_count", "orders_total_sum",
    "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee", "restaurant_reward_sum",
]

MART_SCHEMA = (
    "restaurant_id string, restaurant_name string, orders_count bigint, orders_total_sum decimal(29,5), "
    "orders_bonus_payment_sum decimal(29,5), orders_bonus_granted_sum decimal(29,5), "
    "order_processing_fee decimal(33,7), restaurant_reward_sum decimal(33,7), settlement_date date"
)


def snowflake_join(facts: DataFrame, orders: DataFrame, restaurants: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Each sales fact with its order, the order's bound restaurant version and time.

    Inner equi joins on surrogate keys.  Orders are the large side; the restaurant
    and time dimensions are small, and adaptive execution broadcasts them after
    measuring their size.
    """
    f = facts.select("order_id", "order_key", "product_key", "total_sum", "bonus_payment", "bonus_grant")
    o = orders.select(
        F.col("id").alias("_order_sk"), "order_status", F.col("restaurant_id").alias("_restaurant_sk"),
        F.col("timestamp_id").alias("_timestamp_sk"),
    )
    r = restaurants.select(
        F.col("id").alias("_r_sk"), F.col("restaurant_id").alias("restaurant_key"), "restaurant_name"
    )
    t = timestamps.select(F.col("id").alias("_t_sk"), "date")
    joined = (
        f.join(o, F.col("order_id") == F.col("_order_sk"), "inner")
        .join(r, F.col("_restaurant_sk") == F.col("_r_sk"), "inner")
        .join(t, F.col("_timestamp_sk") == F.col("_t_sk"), "inner")
    )
    return joined.select(
        "order_key", "product_key", "order_status", "restaurant_key", "restaurant_name", "date",
        "total_sum", "bonus_payment", "bonus_grant",
    )


def _per_order(rows: DataFrame, group: list[str]) -> DataFrame:
    """Collapse facts to one row per order first, so the day totals need no distinct count."""
    return rows.groupBy(*group, "order_key").agg(
        F.sum("total_sum").alias("_total"),
        F.sum("bonus_payment").alias("_paid"),
        F.sum("bonus_grant").alias("_granted"),
    )


def settlement_totals(joined: DataFrame) -> DataFrame:
    """Closed orders' sales per (restaurant key, bound version name, date).

    ``orders_count`` counts distinct orders: facts are first reduced to one row per
    order (partially aggregated before the shuffle), then summed per group.
    """
    closed = joined.where(F.col("order_status") == BILLED_STATUS)
    per_order = _per_order(closed, ["restaurant_key", "restaurant_name", "date"])
    return per_order.groupBy("restaurant_key", "restaurant_name", "date").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("_total").cast(SUM_TYPE).alias("total_sum"),
        F.sum("_paid").cast(SUM_TYPE).alias("bonus_payment_sum"),
        F.sum("_granted").cast(SUM_TYPE).alias("bonus_grant_sum"),
    )


def settlement_amounts(report: DataFrame, rate: str | Decimal = DEFAULT_FEE_RATE) -> DataFrame:
    """Add the processing fee (total times ``rate``) and the reward (total minus bonus
    payments minus fee).  Exact decimals, no rounding; granted bonuses are not deducted."""
    rate_lit = F.lit(Decimal(str(rate)))
    fee = (F.col("orders_total_sum") * rate_lit).cast(AMOUNT_TYPE)
    return report.withColumn("order_processing_fee", fee).withColumn(
        "restaurant_reward_sum",
        (F.col("orders_total_sum") - F.col("orders_bonus_payment_sum") - F.col("order_processing_fee")).cast(AMOUNT_TYPE),
    )


def settlement_report(
    facts: DataFrame,
    orders: DataFrame,
    restaurants: DataFrame,
    timestamps: DataFrame,
    rate: str | Decimal = DEFAULT_FEE_RATE,
    dates: DataFrame | None = None,
) -> DataFrame:
    """Mart rows per (restaurant natural key, settlement date) for closed orders.

    Orders without facts do not count.  ``restaurant_name`` is the restaurant's
    current name.  With ``dates`` (a one-column frame of ``settlement_date``), only
    those days are recomputed, which is what an incremental run upserts; orders of other
    days are left out before the facts are joined.
    """
    billed = orders.where(F.col("order_status") == BILLED_STATUS)
    if dates is not None:
        billed = billed.withColumn("settlement_date", F.to_date("ts")).join(dates, "settlement_date", "left_semi")
    joined = snowflake_join(facts, billed, restaurants, timestamps)
    per_order = _per_order(joined, ["restaurant_key", "date"])
    totals = per_order.groupBy("restaurant_key", "date").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("_total").cast(SUM_TYPE).alias("orders_total_sum"),
        F.sum("_paid").cast(SUM_TYPE).alias("orders_bonus_payment_sum"),
        F.sum("_granted").cast(SUM_TYPE).alias("orders_bonus_granted_sum"),
    )
    names = current_versions(restaurants, "active_to").select(
        F.col("restaurant_id").alias("restaurant_key"), "restaurant_name"
    )
    report = totals.join(names, "restaurant_key", "left").select(
        F.col("restaurant_key").alias("restaurant_id"),
        "restaurant_name",
        F.col("date").alias("settlement_date"),
        "orders_count",
        "orders_total_sum",
        "orders_bonus_payment_sum",
        "orders_bonus_granted_sum",
    )
    return settlement_amounts(report, rate).select(*MART_COLUMNS)


def settlement_adjustments(facts: DataFrame, orders: DataFrame, rate: str | Decimal = DEFAULT_FEE_RATE) -> DataFrame:
    """Days whose settlement changed after they ended, split into what was known then and later.

    A fact is known once both its order's final version was saved and its bonus event was
    written.  Facts known at or after the midnight that ends the settlement date are late.  The
    first and late sums of a row add up to the day's settlement.
    """
    day = F.to_date("ts")
    closed = orders.where(F.col("order_status") == BILLED_STATUS).select(
        F.col("id").alias("order_id"), F.col("restaurant_key").alias("restaurant_id"), day.alias("settlement_date"), "update_ts"
    )
    known = facts.select("order_id", "total_sum", "bonus_payment", "event_ts").join(closed, "order_id").withColumn(
        "_known_at", F.greatest("update_ts", "event_ts")
    )
    late = F.col("_known_at") >= F.date_add("settlement_date", 1).cast("timestamp_ntz")

    def sum_where(condition, amount: str):
        return F.sum(F.when(condition, F.col(amount)).otherwise(F.lit(0)))

    per_order = known.groupBy("restaurant_id", "settlement_date", "order_id").agg(
        F.max(late).alias("_is_late"),
        F.max("_known_at").alias("_known_at"),
        *[sum_where(~late, c).alias(f"_first_{c}") for c in ("total_sum", "bonus_payment")],
        *[sum_where(late, c).alias(f"_late_{c}") for c in ("total_sum", "bonus_payment")],
    )
    per_day = per_order.groupBy("restaurant_id", "settlement_date").agg(
        F.count_if("_is_late").alias("late_orders"),
        *[F.sum(f"_{part}_{c}").cast(SUM_TYPE).alias(f"_{part}_{c}")
          for part in ("first", "late") for c in ("total_sum", "bonus_payment")],
        F.max("_known_at").alias("complete_at"),
    ).where("late_orders > 0")
    rate_lit = F.lit(Decimal(str(rate)))

    def reward(part: str):
        total, paid = F.col(f"_{part}_total_sum"), F.col(f"_{part}_bonus_payment")
        return (total - paid - (total * rate_lit).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias(f"{part}_reward_sum")

    return per_day.select(
        "restaurant_id", "settlement_date", "late_orders",
        F.col("_first_total_sum").alias("first_total_sum"), F.col("_late_total_sum").alias("late_total_sum"),
        reward("first"), reward("late"), "complete_at",
    )


def unbilled_orders(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Closed orders with no sales facts, which the mart therefore does not count."""
    closed = orders.where(F.col("order_status") == BILLED_STATUS)
    missing = closed.join(facts.select("order_key"), "order_key", "left_anti")
    return missing.select("order_key", "restaurant_key", "ts", F.to_date("ts").alias("settlement_date"))


def order_status_summary(orders: DataFrame, order_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Per restaurant and order day: closed, cancelled, unbilled, never-final and rejected orders.

    ``orders`` is the order dimension, ``order_rows`` the parsed order documents (see
    :func:`ledgerloom.plans.feeds.order_fields`), ``facts`` the sales facts.  Orders
    that never reached a final status, or that the dimension rejected, are dated by their
    latest valid version.  Closed, cancelled, never-final and rejected orders together are all valid
    orders, and ``closed - unbilled`` are those that the mart counts.
    """
    billed = facts.select("order_key").distinct().withColumn("_billed", F.lit(True))
    final = orders.join(billed, "order_key", "left").select(
        "restaurant_key",
        F.to_date("ts").alias("order_date"),
        (F.col("order_status") == BILLED_STATUS).cast("int").alias("closed"),
        (F.col("order_status") != BILLED_STATUS).cast("int").alias("cancelled"),
        F.lit(0).alias("never_final"),
        F.lit(0).alias("rejected"),
        ((F.col("order_status") == BILLED_STATUS) & F.col("_billed").isNull()).cast("int").alias("unbilled"),
    )
    valid = order_rows.where("is_valid")
    finals = valid.where("is_final").select(F.col("object_id").alias("_k")).distinct()
    latest = valid.groupBy("object_id").agg(
        F.max_by(F.struct("restaurant_key", "ts"), F.struct("update_ts", "seq")).alias("_v")
    )
    loaded = orders.select(F.col("order_key").alias("object_id"))
    others = latest.join(loaded, "object_id", "left_anti").join(finals, F.col("object_id") == F.col("_k"), "left").select(
        F.col("_v.restaurant_key").alias("restaurant_key"),
        F.to_date("_v.ts").alias("order_date"),
        F.lit(0).alias("closed"),
        F.lit(0).alias("cancelled"),
        F.col("_k").isNull().cast("int").alias("never_final"),
        F.col("_k").isNotNull().cast("int").alias("rejected"),
        F.lit(0).alias("unbilled"),
    )
    return final.unionByName(others).groupBy("restaurant_key", "order_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("closed", "cancelled", "never_final", "rejected", "unbilled")]
    )
