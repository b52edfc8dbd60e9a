"""Reports on the loaded sales: prices charged against the menu, and users who keep ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.lookups import lookup_as_of
from ledgerloom.plans.warehouse_jobs import run_load


def mispriced_sales(facts: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose price is not the one on the menu at the time of the order.

    ``facts``, ``orders`` and ``products`` are the sales facts, the order dimension and the versions
    of products.  An order older than its product's first version has no menu price.
    """
    sales = facts.select("order_key", "product_key", "count", F.col("price").alias("charged_price")).join(
        orders.select("order_key", "restaurant_key", "ts"), "order_key"
    )
    priced = lookup_as_of(
        sales, products, "product_key", "ts", "product_id", "active_from", "active_to", {"product_price": "menu_price"}
    )
    return priced.where(~F.col("charged_price").eqNullSafe(F.col("menu_price"))).select(
        "order_key", "product_key", "restaurant_key", "ts", "charged_price", "menu_price",
        ((F.col("charged_price") - F.col("menu_price")) * F.col("count")).cast("decimal(29,5)").alias("overcharge"),
    )


def charged_price_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales charged at another price than the menu showed at the order's time."""
    warehouse = run_load(spark, base_dir, "fct_product_sales")
    return mispriced_sales(*map(warehouse.table, ("fct_product_sales", "dm_orders", "dm_products")))


def _months(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and month since: users of the cohort, those who ordered, and their orders.

    ``orders`` has ``user_key`` and ``ts``.  Every cohort has a row for each month up to the last order
    of anyone.  Users are counted per month before they meet their cohort, so one user with
    very many orders is summed up where the rows lie.
    """
    monthly = orders.groupBy("user_key", F.trunc("ts", "month").alias("month")).agg(F.count("*").alias("orders"))
    joined = F.min("month").over(Window.partitionBy("user_key"))
    active = (
        monthly.withColumn("cohort_month", joined)
        .groupBy("cohort_month", _months(F.col("month"), F.col("cohort_month")).alias("months_since"))
        .agg(F.count("*").alias("active_users"), F.sum("orders").alias("orders"), F.max("month").alias("month"))
    )
    # From here on, rows are pairs of months: few, whatever the number of orders.
    cohorts = active.groupBy("cohort_month").agg(
        F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).alias("cohort_users"), F.max("month").alias("last_month")
    )
    last_month = F.max("last_month").over(Window.partitionBy(F.lit(0)))
    grid = cohorts.withColumn("last_month", last_month).select(
        "cohort_month", "cohort_users",
        F.explode(F.sequence(F.lit(0), _months(F.col("last_month"), F.col("cohort_month")))).alias("months_since"),
    )
    return grid.join(active.drop("month"), ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_users",
        F.coalesce("active_users", F.lit(0)).alias("active_users"), F.coalesce("orders", F.lit(0)).alias("orders"),
    )


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users of each starting month keep ordering in the months after."""
    orders = run_load(spark, base_dir, "dm_orders").table("dm_orders")
    return retention(orders.where("order_status = 'CLOSED'"))
