"""Loyalty ranks: which one a user held when ordering, and which one the payments earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.json_docs import object_id, parse_payload
from ledgerloom.functions.timestamps import date_text, parse_order_timestamp
from ledgerloom.operators.keys import first_per_key
from ledgerloom.operators.lookups import lookup_in_force, lookup_surrogate
from ledgerloom.plans import feeds
from ledgerloom.plans.mart import SUM_TYPE
from ledgerloom.plans.warehouse_jobs import run_load
from ledgerloom.schemas import BILLED_STATUS, BONUS_TRANSACTION
from ledgerloom.sources.tables import read_source


def orders_in_log(outbox: DataFrame) -> DataFrame:
    """Each order of the bonus event log with its user and date, from its first usable event."""
    v = parse_payload(F.col("event_value"))
    named = outbox.where(F.col("event_type") == BONUS_TRANSACTION).select(
        "id",
        object_id(v, "$.order_id").alias("order_id"),
        F.try_variant_get(v, "$.user_id", "bigint").alias("user_id"),
        parse_order_timestamp(date_text(v, "$.order_date")).alias("order_ts"),
    )
    return first_per_key(named.dropna(), ["order_id"], ["id"]).drop("id")


def ranks_at_orders(outbox: DataFrame) -> DataFrame:
    """The rank each order's user held at the order's date, null before the first rank.

    Event times decide what is earlier, as ids can be given out of order.
    """
    return lookup_in_force(
        orders_in_log(outbox), feeds.rank_events(outbox), ["user_id"], at="order_ts", since="event_ts", tie="event_id",
        columns={"rank_id": "rank_id", "rank_name": "rank_name", "event_ts": "assigned_at"},
    )


def rank_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order of the bonus event log with the loyalty rank its user held then."""
    return ranks_at_orders(read_source(spark, base_dir, "outbox")).select(
        "order_id", "user_id", "order_ts", "rank_id", "rank_name", "assigned_at"
    )


def compare_ranks(
    accounts: DataFrame, facts: DataFrame, orders: DataFrame, ranks: DataFrame, outbox: DataFrame
) -> DataFrame:
    """Per user of the ordering system, the rank earned by payments and the one assigned.

    ``payments`` are the user's closed orders' sales less bonus payments.  The earned rank has
    the greatest threshold not above them.  A user's accounts (``accounts``: id, order_user_id)
    count together: the latest rank event of any of them is the assigned rank.
    """
    closed = orders.where(F.col("order_status") == BILLED_STATUS).select(F.col("id").alias("order_id"), "user_key")
    paid = facts.join(closed, "order_id").groupBy("user_key").agg(
        F.sum(F.col("total_sum") - F.col("bonus_payment")).cast(SUM_TYPE).alias("_paid")
    )
    latest = first_per_key(feeds.rank_events(outbox), ["user_id"], ["event_ts", "event_id"], last=True)
    assigned = lookup_surrogate(
        accounts, latest, "id", "user_id", {"rank_id": "_rank", "event_ts": "_ts", "event_id": "_event"}
    ).groupBy(F.col("order_user_id").alias("user_key")).agg(
        F.max(F.when(F.col("_event").isNotNull(), F.struct("_ts", "_event", "_rank"))).alias("_latest")
    )
    users = lookup_surrogate(assigned, paid, "user_key", "user_key", {"_paid": "_paid"}).select(
        "user_key",
        F.coalesce("_paid", F.lit(0)).cast(SUM_TYPE).alias("payments"),
        F.col("_latest._rank").alias("assigned_rank_id"),
    )
    limits = ranks.select(F.col("id").alias("rank_id"), F.col("min_payment_threshold").cast(SUM_TYPE).alias("least"))
    earned = lookup_in_force(users, limits, [], at="payments", since="least", tie="rank_id", columns={"rank_id": "earned_rank_id"})
    return earned.select(
        "user_key", "payments", "earned_rank_id", "assigned_rank_id",
        F.col("earned_rank_id").eqNullSafe(F.col("assigned_rank_id")).alias("agrees"),
    )


def earned_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loyalty rank each user has earned by payments beside the one assigned."""
    warehouse = run_load(spark, base_dir, "fct_product_sales", "stg_ranks")
    return compare_ranks(
        read_source(spark, base_dir, "bonus_users"), warehouse.table("fct_product_sales"), warehouse.table("dm_orders"),
        warehouse.table("stg_ranks"), read_source(spark, base_dir, "outbox"),
    )
