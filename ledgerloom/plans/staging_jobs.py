"""Staging, scan and merge jobs over a folder of raw exports: ``(spark, base_dir)``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.json_docs import object_id, parse_payload
from ledgerloom.operators.constraints import check_constraints
from ledgerloom.operators.keys import assign_surrogate_keys, first_per_key
from ledgerloom.operators.merge import insert_if_absent, land_documents, upsert
from ledgerloom.operators.scd2 import scd2_merge
from ledgerloom.plans import feeds, staging
from ledgerloom.plans.warehouse_jobs import run_load
from ledgerloom.schemas import BONUS_TRANSACTION
from ledgerloom.sources import scans
from ledgerloom.sources.tables import read_source

LANDED_COLUMNS = ["id", "object_id", "object_value", "update_ts"]


# ---------------------------------------------------------------- scans
def snapshot_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """All bonus users, the source id kept as the arrival-order column ``seq``."""
    return scans.snapshot_scan(read_source(spark, base_dir, "bonus_users"), ["order_user_id"])


def id_cursor_page(spark: SparkSession, base_dir: str, cursor: int = 1000, limit: int = 500) -> DataFrame:
    """One keyset page of bonus users after an id cursor."""
    users = read_source(spark, base_dir, "bonus_users")
    return scans.id_cursor_page(users, cursor, limit).select("id", "order_user_id")


def outbox_tail(spark: SparkSession, base_dir: str, written_before: _dt.datetime = _dt.datetime(2025, 4, 1)) -> DataFrame:
    """Every event after a saved id cursor: the greatest id written before ``written_before``."""
    outbox = read_source(spark, base_dir, "outbox")
    cursor = outbox.where(F.col("event_ts") < F.lit(written_before).cast("timestamp_ntz")).agg(F.max("id")).first()[0]
    return scans.outbox_tail(outbox, -1 if cursor is None else int(cursor))


def typed_event_page(spark: SparkSession, base_dir: str, cursor: int = -1, limit: int = 1000) -> DataFrame:
    """The first bonus transactions after the cursor, type filtered before the limit."""
    outbox = read_source(spark, base_dir, "outbox")
    return scans.typed_event_page(outbox, cursor, BONUS_TRANSACTION, limit).select("id", "event_ts", "event_value")


def timestamp_cursor_page(
    spark: SparkSession, base_dir: str, cursor_ts: _dt.datetime = _dt.datetime(2025, 3, 1), cursor_key: str = "",
    limit: int = 1000,
) -> DataFrame:
    """The next page of order documents after a composite (update time, object id) cursor."""
    docs = read_source(spark, base_dir, "order_docs")
    page, _ = scans.timestamp_cursor_page(docs, cursor_ts, cursor_key, limit)
    return page.select("seq", "object_id", "update_ts", "doc")


# ---------------------------------------------------------------- operators on real feeds
def upsert_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bonus user's current rank: rank events upserted on user id, last write wins."""
    events = feeds.rank_events(read_source(spark, base_dir, "outbox")).drop("event_ts")
    return upsert(None, events, ["user_id"], ["event_id"])


def land_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurant documents landed in arrival order; the greatest seq wins even if older."""
    docs = feeds.canonical_documents(read_source(spark, base_dir, "restaurant_docs"))
    return land_documents(None, docs, only_newer=False).select(*LANDED_COLUMNS)


def insert_if_absent_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First valid user document per object id in arrival order."""
    docs = feeds.documents(read_source(spark, base_dir, "user_docs")).where("is_valid")
    return insert_if_absent(None, docs.select("object_id", "seq", "update_ts", "doc"), ["object_id"], ["seq"])


def scd2_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of each user's login and name over the user document feed."""
    users = feeds.user_fields(read_source(spark, base_dir, "user_docs")).where("is_valid")
    changes = users.select(F.col("object_id").alias("user_id"), "login", "name", "update_ts", "seq")
    merged = scd2_merge(None, changes, ["user_id"], ["login", "name"], "update_ts", ["seq"])
    return merged.versions.select("user_id", "login", "name", "valid_from", "valid_to")


def assign_surrogate_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A gap-free id per order in order of first arrival, independent of partitioning."""
    docs = read_source(spark, base_dir, "order_docs")
    firsts = docs.groupBy("object_id").agg(F.min("seq").alias("first_seq"))
    return assign_surrogate_keys(firsts, ["first_seq", "object_id"]).select("object_id", "id", "first_seq")


def check_constraints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loyalty-rank row that breaks a staging constraint, one row per rule."""
    ranks = read_source(spark, base_dir, "bonus_ranks")
    return check_constraints(ranks, ["id"], staging.RANK_AMOUNTS, staging.RANK_AMOUNTS)


def changed_rows(spark: SparkSession, base_dir: str, as_of: _dt.datetime = _dt.datetime(2025, 4, 1)) -> DataFrame:
    """Menu products whose name or price differs between the catalogue as of ``as_of``
    and the latest catalogue."""
    docs = read_source(spark, base_dir, "restaurant_docs")
    valid = feeds.documents(docs).where("is_valid").select("seq", "object_id", "update_ts")

    def catalogue(rows: DataFrame) -> DataFrame:
        latest = first_per_key(rows, ["object_id"], ["update_ts", "seq"], last=True).select("seq")
        items = feeds.menu_items(docs.join(latest, "seq", "left_semi"))
        items = items.where(F.col("price_ok") & (F.col("product_id") != ""))
        return first_per_key(
            items.select("product_id", "name", "price", "object_id", "position"), ["product_id"], ["object_id", "position"]
        )

    old = catalogue(valid.where(F.col("update_ts") < F.lit(as_of).cast("timestamp_ntz")))
    new = catalogue(valid)
    both = old.select("product_id", F.col("name").alias("old_name"), F.col("price").alias("old_price")).join(
        new.select("product_id", F.col("name").alias("new_name"), F.col("price").alias("new_price")), "product_id"
    )
    return both.where((F.col("old_name") != F.col("new_name")) | (F.col("old_price") != F.col("new_price")))


def replayed_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bonus transactions sent again under a new event id (same payload as JSON value)."""
    outbox = read_source(spark, base_dir, "outbox")
    typed = outbox.where(F.col("event_type") == BONUS_TRANSACTION)
    v = parse_payload(F.col("event_value"))
    keyed = typed.select(
        "id",
        F.sha2(F.to_json(v), 256).alias("_payload_hash"),
        object_id(v, "$.order_id").alias("order_id"),
    ).where(F.col("_payload_hash").isNotNull())
    keyed = scans.distinct_ids(keyed)
    firsts = keyed.groupBy("_payload_hash").agg(F.min("id").alias("first_id"))
    return keyed.join(firsts, "_payload_hash").where(F.col("id") > F.col("first_id")).select("id", "first_id", "order_id")


# ---------------------------------------------------------------- staging loads from empty state
def stg_ranks_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyalty ranks that pass the staging constraints."""
    return run_load(spark, base_dir, "stg_ranks").table("stg_ranks")


def stg_bonus_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged bonus-user list: every source row's ordering-system user id."""
    return run_load(spark, base_dir, "stg_bonus_users").table("stg_bonus_users")


def stg_outbox_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bonus-system event staged once under its source id."""
    return run_load(spark, base_dir, "stg_outbox_events").table("stg_outbox_events")


def stg_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of each user document as canonical JSON."""
    return run_load(spark, base_dir, "stg_users").table("stg_users").select(*LANDED_COLUMNS)


def stg_restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of each restaurant document, menu included, as canonical JSON."""
    return run_load(spark, base_dir, "stg_restaurants").table("stg_restaurants").select(*LANDED_COLUMNS)


def stg_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of each order document of any status as canonical JSON."""
    return run_load(spark, base_dir, "stg_orders").table("stg_orders").select(*LANDED_COLUMNS)
