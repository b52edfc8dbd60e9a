"""A full build of staging, model and mart from the raw exports, in one session.

Each parsed feed and each dimension is persisted (memory, spilling to disk) the first
time it is computed, because several later loads read it; JSON parsing therefore
happens once per export.  A lost executor only means its blocks are recomputed from
lineage.  Runs that must survive restarts write their tables instead (see
:mod:`ledgerloom.plans.warehouse`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import feeds, mart, model
from ledgerloom.sources.tables import Sources


class WarehouseBuild:
    """Lazily built tables of one full run over ``base_dir`` (empty initial state)."""

    def __init__(self, spark: SparkSession, base_dir: str, materialize: bool = True):
        self.spark = spark
        self.sources = Sources(spark, base_dir)
        self.materialize = materialize
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def _fork_cache(self) -> list[DataFrame] | None:
        """Where loads put the intermediate frames several of their outputs share."""
        return self._persisted if self.materialize else None

    def release(self) -> None:
        """Drop the persisted feeds and tables once their results have been consumed."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # parsed feeds
    @cached_property
    def users(self) -> DataFrame:
        return self._keep(feeds.user_fields(self.sources.user_docs))

    @cached_property
    def restaurants(self) -> DataFrame:
        return self._keep(feeds.restaurant_fields(self.sources.restaurant_docs))

    @cached_property
    def menu_items(self) -> DataFrame:
        return self._keep(feeds.menu_items(self.sources.restaurant_docs))

    @cached_property
    def orders(self) -> DataFrame:
        return self._keep(feeds.order_fields(self.sources.order_docs))

    @cached_property
    def transactions(self) -> DataFrame:
        return self._keep(feeds.bonus_transactions(self.sources.outbox))

    @cached_property
    def lines(self) -> DataFrame:
        return feeds.transaction_lines(self.transactions)

    @cached_property
    def transaction_heads(self) -> DataFrame:
        return self.transactions.select("id", "event_ts", "is_valid", "order_key")

    # model
    @cached_property
    def dm_users_load(self) -> model.LoadResult:
        return model.load_dm_users(None, self.users)

    @cached_property
    def dm_users(self) -> DataFrame:
        return self._keep(self.dm_users_load.table)

    @cached_property
    def dm_restaurants_load(self) -> model.LoadResult:
        return model.load_dm_restaurants(None, self.restaurants, cache=self._fork_cache())

    @cached_property
    def dm_restaurants(self) -> DataFrame:
        return self._keep(self.dm_restaurants_load.table)

    @cached_property
    def dm_timestamps_load(self) -> model.LoadResult:
        return model.load_dm_timestamps(None, self.orders)

    @cached_property
    def dm_timestamps(self) -> DataFrame:
        return self._keep(self.dm_timestamps_load.table)

    @cached_property
    def dm_products_load(self) -> model.LoadResult:
        stats = self.menu_items.agg(
            F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")
        ).first()
        bounds = (stats["lo"] or 0, stats["hi"] or 0, stats["n"])
        return model.load_dm_products(
            None, self.menu_items, self.dm_restaurants, id_start=0, id_bounds=bounds, cache=self._fork_cache()
        )

    @cached_property
    def dm_products(self) -> DataFrame:
        return self._keep(self.dm_products_load.table)

    @cached_property
    def order_candidates(self) -> DataFrame:
        return model.order_candidates(self.orders)

    @cached_property
    def dm_orders_load(self) -> model.LoadResult:
        return model.load_dm_orders(
            None, self.order_candidates, self.dm_restaurants, self.dm_users, self.dm_timestamps, cache=self._fork_cache()
        )

    @cached_property
    def dm_orders(self) -> DataFrame:
        return self._keep(self.dm_orders_load.table)

    @cached_property
    def fct_load(self) -> model.FactResult:
        return model.load_fct_product_sales(
            None, self.transaction_heads, self.lines, self.dm_orders, self.dm_products, cache=self._fork_cache()
        )

    @cached_property
    def fct_product_sales(self) -> DataFrame:
        return self._keep(self.fct_load.table)

    # mart
    def snowflake(self) -> DataFrame:
        return mart.snowflake_join(self.fct_product_sales, self.dm_orders, self.dm_restaurants, self.dm_timestamps)

    def settlement_report(self) -> DataFrame:
        return mart.settlement_report(self.fct_product_sales, self.dm_orders, self.dm_restaurants, self.dm_timestamps)
