"""Reports on the exports themselves: rows that came late, and time spent in each order status."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.json_docs import object_id, with_payload
from ledgerloom.functions.timestamps import date_text, parse_order_timestamp, seconds_between
from ledgerloom.operators.merge import latest_documents
from ledgerloom.operators.running import with_earlier_max
from ledgerloom.plans.warehouse_jobs import run_load
from ledgerloom.schemas import DOCUMENT_SOURCES
from ledgerloom.sources.tables import read_source, write_once

log = logging.getLogger(__name__)


def overtaken_rows(exports: DataFrame) -> DataFrame:
    """Add ``newest_ts`` to rows (source, object_id, seq, update_ts): the object's greatest
    update time among the rows that arrived before."""
    return with_earlier_max(exports, ["source", "object_id"], ["seq"], F.col("update_ts"), "newest_ts")


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows that arrived after a newer version of the same object.

    The number of all and of late rows of each source goes to the log.
    """
    exports = None
    for name in DOCUMENT_SOURCES:
        rows = read_source(spark, base_dir, name).select(F.lit(name).alias("source"), "object_id", "seq", "update_ts")
        exports = rows if exports is None else exports.unionByName(rows)
    checked = write_once(overtaken_rows(exports), "arrivals")
    late = F.col("newest_ts") > F.col("update_ts")
    for r in checked.groupBy("source").agg(F.count(F.lit(1)).alias("all"), F.count_if(late).alias("late")).collect():
        log.warning("%s: %d of %d rows arrived late", r["source"], r["late"], r["all"])
    return checked.where(late).select(
        "source", "seq", "object_id", "update_ts", "newest_ts",
        seconds_between(F.col("update_ts"), F.col("newest_ts")).alias("late_seconds"),
    )


STAY = ["restaurant_key", "day", "status"]


def status_stays(documents: DataFrame) -> DataFrame:
    """One row per stay of an order in a status: restaurant, day, status and seconds.

    ``documents`` holds one document (``doc``) per order.  A stay lasts from one entry of its
    status list to the next in time; the last entry has none.  Entries without a text status
    or a readable time do not count, nor do orders without a restaurant.
    """
    v = F.col("_v")

    # Two steps, each a list of its own, so that no entry's text is read or parsed twice.
    def as_written(item: Column) -> Column:
        name = F.variant_get(item, "$.status", "variant")
        return F.struct(
            date_text(item, "$.dttm").alias("text"),
            F.when(F.schema_of_variant(name) == "STRING", F.variant_get(name, "$", "string")).alias("status"),
        )

    def timed(entry: Column, position: Column) -> Column:
        return F.struct(parse_order_timestamp(entry["text"]).alias("at"), position.alias("position"), entry["status"].alias("status"))

    entries = F.transform(F.transform(F.try_variant_get(v, "$.statuses", "array<variant>"), as_written), timed)
    usable = F.filter(entries, lambda e: e["at"].isNotNull() & e["status"].isNotNull())
    start = F.lit("0001-01-01").cast("timestamp_ntz")
    entry = F.transform(usable, lambda e: F.struct(
        seconds_between(start, e["at"]).alias("second"), e["position"].alias("position"),
        F.to_date(e["at"]).alias("day"), e["status"].alias("status"),
    ))
    # Out of a one-element array, as later filters on a plain column would build the list again.
    stays = with_payload(documents).where("is_valid").select(
        object_id(v, "$.restaurant.id").alias("restaurant_key"), F.explode(F.array(F.array_sort(entry))).alias("_entries")
    ).where(F.col("restaurant_key").isNotNull())
    return stays.select("restaurant_key", F.posexplode("_entries").alias("_i", "_from"), "_entries").select(
        "restaurant_key", "_from.day", "_from.status",
        (F.get("_entries", F.col("_i") + 1)["second"] - F.col("_from.second")).alias("seconds"),
    ).where(F.col("seconds").isNotNull())


def stay_lengths(stays: DataFrame) -> DataFrame:
    """Number, median, ninth decile and maximum of the stays of each restaurant, day and status.

    A percentile is the smallest length that enough stays do not exceed.  Stays are counted
    by length first, so a group is as long as its distinct lengths and never gathered.
    """
    counted = stays.groupBy(*STAY, "seconds").agg(F.count(F.lit(1)).alias("_n"))
    totals = counted.groupBy(*STAY).agg(F.sum("_n").alias("stays"), F.max("seconds").alias("longest_seconds"))
    up_to = F.sum("_n").over(Window.partitionBy(*STAY).orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0))
    return counted.withColumn("_up_to", up_to).join(totals, STAY).groupBy(*STAY, "stays", "longest_seconds").agg(
        F.min(F.when(F.col("_up_to") * 2 >= F.col("stays"), F.col("seconds"))).alias("median_seconds"),
        F.min(F.when(F.col("_up_to") * 10 >= F.col("stays") * 9, F.col("seconds"))).alias("p90_seconds"),
    ).select(*STAY, "stays", "median_seconds", "p90_seconds", "longest_seconds")


def status_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long orders stay in each status, per restaurant and day, from their landed versions."""
    changes = run_load(spark, base_dir, "stg_orders").table("stg_orders_changes")
    return stay_lengths(status_stays(latest_documents(changes, value="doc")))
