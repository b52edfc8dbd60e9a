"""Model-layer jobs over a folder of raw exports: each takes ``(spark, base_dir)``.

Jobs named after a table or its rejects run that load and those before it from an empty
state, and return what was written.  The others compute their result in the session (see
:class:`WarehouseBuild`) and write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.intervals import value_intervals
from ledgerloom.operators.lookups import latest_versions, lookup_as_of, lookup_surrogate
from ledgerloom.operators.scd2 import current_versions
from ledgerloom.plans import mart
from ledgerloom.plans.build import WarehouseBuild
from ledgerloom.plans.model import first_candidates
from ledgerloom.plans.warehouse_jobs import run_load


def dm_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """User dimension: one row per user, first accepted login and name kept forever."""
    return run_load(spark, base_dir, "dm_users").table("dm_users").select("id", "user_id", "user_login", "user_name")


def dm_restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of restaurant names over the restaurant document feed."""
    return run_load(spark, base_dir, "dm_restaurants").table("dm_restaurants").select(
        "id", "restaurant_id", "restaurant_name", "active_from", "active_to"
    )


def dm_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time dimension: distinct order times of final orders with calendar parts."""
    return run_load(spark, base_dir, "dm_timestamps").table("dm_timestamps").select("id", "ts", "year", "month", "day", "date", "time")


def calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month, day, date and time of day of each distinct final order time."""
    return WarehouseBuild(spark, base_dir).dm_timestamps.select("ts", "year", "month", "day", "date", "time")


def dm_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of menu products' name and price, linked to restaurant versions."""
    return run_load(spark, base_dir, "dm_products").table("dm_products").select(
        "id", "restaurant_id", "restaurant_key", "product_id", "product_name", "product_price", "active_from", "active_to"
    )


def product_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Menu items that could not enter the product dimension, with the reason."""
    rejects = run_load(spark, base_dir, "dm_products").table("dm_products_rejects")
    return rejects.select(
        "seq", "position", F.col("object_id").alias("restaurant_key"), F.col("product_id").alias("product_key"), "reason"
    )


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price of each product with the interval it held; a new name alone opens none."""
    versions = run_load(spark, base_dir, "dm_products").table("dm_products")
    prices = value_intervals(versions, "product_id", "product_price", ["product_name"], "active_from", "active_to")
    return prices.select(
        "product_id", F.col("active_from").alias("valid_from"), F.col("active_to").alias("valid_to"),
        F.col("product_price").alias("price"), F.col("previous").alias("previous_price"), "product_name",
    )


def current_menu(spark: SparkSession, base_dir: str) -> DataFrame:
    """The open version of every product with its price and restaurant."""
    products = WarehouseBuild(spark, base_dir).dm_products
    return current_versions(products, "active_to").select(
        "product_id", "restaurant_key", "product_name", "product_price", "active_from"
    )


def current_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The open version of every restaurant."""
    restaurants = WarehouseBuild(spark, base_dir).dm_restaurants
    return current_versions(restaurants, "active_to").select("restaurant_id", "restaurant_name", "active_from")


def dm_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order dimension: first final version of each order with its surrogate keys."""
    return run_load(spark, base_dir, "dm_orders").table("dm_orders").select(
        "id", "order_key", "order_status", "restaurant_id", "timestamp_id", "user_id", "restaurant_key", "user_key", "ts"
    )


def order_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final orders that could not enter the order dimension, with the first reason."""
    rejects = run_load(spark, base_dir, "dm_orders").table("dm_orders_rejects")
    return rejects.select(F.col("object_id").alias("order_key"), "restaurant_key", "user_key", "reason")


def fct_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales facts: one row per order and product from bonus transactions."""
    return run_load(spark, base_dir, "fct_product_sales").table("fct_product_sales").select(
        "product_id", "order_id", "order_key", "product_key", "count", "price", "total_sum", "bonus_payment", "bonus_grant"
    )


def sales_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bonus transactions and lines that could not become sales facts, with the reason."""
    return run_load(spark, base_dir, "fct_product_sales").table("fct_product_sales_rejects")


def snowflake_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sales fact joined to its order, bound restaurant version and time."""
    return WarehouseBuild(spark, base_dir).snowflake()


def settlement_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed orders' sales per restaurant, bound version name and day."""
    return mart.settlement_totals(WarehouseBuild(spark, base_dir).snowflake())


def settlement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each restaurant is owed per day: order count, sums, fee and reward."""
    return run_load(spark, base_dir, "settlement_report").table("settlement_report")


def settlement_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose settlement changed after they ended, with what was known then and later."""
    warehouse = run_load(spark, base_dir, "fct_product_sales")
    return mart.settlement_adjustments(warehouse.table("fct_product_sales"), warehouse.table("dm_orders"))


def settlement_amounts(spark: SparkSession, base_dir: str, rate: str = "0.25") -> DataFrame:
    """Fee and reward of every mart row at ``rate``, with a zero balance check."""
    report = WarehouseBuild(spark, base_dir).settlement_report().drop("order_processing_fee", "restaurant_reward_sum")
    amounts = mart.settlement_amounts(report, rate)
    balance = (
        F.col("orders_total_sum") - F.col("order_processing_fee") - F.col("restaurant_reward_sum")
        - F.col("orders_bonus_payment_sum")
    ).cast(mart.AMOUNT_TYPE)
    return amounts.select(
        "restaurant_id", "settlement_date", "order_processing_fee", "restaurant_reward_sum", balance.alias("balance_check")
    )


def unbilled_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed orders the mart does not count because they have no sales facts."""
    build = WarehouseBuild(spark, base_dir)
    return mart.unbilled_orders(build.dm_orders, build.fct_product_sales)


def _candidates(build: WarehouseBuild) -> DataFrame:
    return first_candidates(build.order_candidates, None)


def lookup_surrogate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each final order's user key resolved against the user dimension, misses kept."""
    build = WarehouseBuild(spark, base_dir)
    resolved = lookup_surrogate(_candidates(build), build.dm_users, "user_key", "user_id", {"user_login": "user_login", "id": "_sk"})
    return resolved.select(
        F.col("object_id").alias("order_key"), "user_key", "user_login", F.col("_sk").isNotNull().alias("found")
    )


def lookup_latest_version_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each final order bound to the latest version of its restaurant."""
    build = WarehouseBuild(spark, base_dir)
    latest = latest_versions(build.dm_restaurants, "restaurant_id", "active_from", "active_to")
    resolved = lookup_surrogate(
        _candidates(build), latest, "restaurant_key", "restaurant_id",
        {"restaurant_name": "restaurant_name", "active_from": "active_from"},
    )
    return resolved.select(F.col("object_id").alias("order_key"), "restaurant_key", "restaurant_name", "active_from")


def lookup_as_of_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each final order bound to the restaurant version valid at the order's time."""
    build = WarehouseBuild(spark, base_dir)
    resolved = lookup_as_of(
        _candidates(build), build.dm_restaurants, "restaurant_key", "ts", "restaurant_id", "active_from", "active_to",
        {"restaurant_name": "restaurant_name", "active_from": "active_from"},
    )
    return resolved.select(
        F.col("object_id").alias("order_key"), "restaurant_key", "ts", "restaurant_name", "active_from"
    )


def order_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per restaurant and day: closed, cancelled, never-final and unbilled orders."""
    build = WarehouseBuild(spark, base_dir)
    return mart.order_status_summary(build.dm_orders, build.orders, build.fct_product_sales)
