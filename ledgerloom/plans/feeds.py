"""Typed views of the raw exports: each payload is parsed once, fields read once.

These are the inputs every load shares.  They keep one row per export row (or per
array element) and add a validity flag instead of dropping anything, so rejects and
quarantine can be reported from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.json_docs import (
    canonical_json,
    is_absent,
    is_json_null,
    money_or_zero,
    object_id,
    parse_payload,
    quantity_or_zero,
    text_or_default,
    text_value,
    with_payload,
)
from ledgerloom.functions.timestamps import date_text, parse_order_timestamp
from ledgerloom.schemas import BONUS_TRANSACTION, FINAL_STATUSES, USER_RANK


def documents(exports: DataFrame) -> DataFrame:
    """Export rows with the parsed payload ``_v`` and ``is_valid``."""
    return with_payload(exports)


def canonical_documents(exports: DataFrame) -> DataFrame:
    """Valid export rows as ``seq, object_id, update_ts, object_value`` (canonical JSON)."""
    docs = documents(exports).where("is_valid")
    return docs.select("seq", "object_id", "update_ts", canonical_json(F.col("_v")).alias("object_value"))


def user_fields(exports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """User rows: ``login`` and ``name`` default to "" when absent and are NULL when JSON null.

    ``keep`` names further export columns to pass on, here and in the functions below.
    """
    docs = documents(exports)
    v = F.col("_v")
    return docs.select(
        "seq",
        "object_id",
        "update_ts",
        "is_valid",
        F.when(F.col("is_valid"), text_or_default(v, "$.login")).alias("login"),
        F.when(F.col("is_valid"), text_or_default(v, "$.name")).alias("name"),
        (is_json_null(v, "$.login") | is_json_null(v, "$.name")).alias("has_null_field"),
        *keep,
    )


def restaurant_fields(exports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Restaurant rows with ``name`` ("" when absent, NULL when JSON null)."""
    docs = documents(exports)
    v = F.col("_v")
    return docs.select(
        "seq",
        "object_id",
        "update_ts",
        "is_valid",
        F.when(F.col("is_valid"), text_or_default(v, "$.name")).alias("name"),
        *keep,
    )


def menu_items(exports: DataFrame) -> DataFrame:
    """One row per menu element of each valid restaurant row, in array order.

    ``price`` is exact (numbers and numeric strings), 0 when absent, NULL when JSON
    null or not numeric; ``price_ok`` is false in the NULL case.
    """
    docs = documents(exports).where("is_valid")
    items = docs.select(
        "seq",
        "object_id",
        "update_ts",
        F.posexplode(F.try_variant_get(F.col("_v"), "$.menu", "array<variant>")).alias("position", "_item"),
    )
    item = F.col("_item")
    product_id = F.when(is_absent(item, "$._id"), F.lit("")).otherwise(F.coalesce(object_id(item, "$._id"), F.lit("")))
    price = money_or_zero(item, "$.price")
    return items.select(
        "seq",
        "object_id",
        "update_ts",
        F.col("position").cast("int").alias("position"),
        product_id.alias("product_id"),
        F.coalesce(text_or_default(item, "$.name"), F.lit("")).alias("name"),
        price.alias("price"),
        price.isNotNull().alias("price_ok"),
        text_value(item, "$.category").alias("category"),
    )


def order_fields(exports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order rows with status, date text, parsed wall time and the nested ids.

    ``is_final``: a valid row whose status is exactly CLOSED or CANCELLED and whose
    date is present, not null and not "".  ``ts`` is NULL when the date does not parse.
    """
    docs = documents(exports)
    v = F.col("_v")
    status = text_value(v, "$.final_status")
    written = date_text(v)
    restaurant_key = object_id(v, "$.restaurant.id")
    user_key = object_id(v, "$.user.id")
    missing = F.when(restaurant_key.isNull(), F.lit("restaurant.id")).when(user_key.isNull(), F.lit("user.id"))
    return docs.select(
        "seq",
        "object_id",
        "update_ts",
        "is_valid",
        status.alias("final_status"),
        F.when(F.col("is_valid"), ~is_absent(v, "$.date")).otherwise(F.lit(False)).alias("has_date_key"),
        written.alias("date_text"),
        parse_order_timestamp(written).alias("ts"),
        restaurant_key.alias("restaurant_key"),
        user_key.alias("user_key"),
        missing.alias("missing"),
        *keep,
    ).withColumn(
        "is_final",
        F.col("is_valid")
        & F.coalesce(F.col("final_status").isin(*FINAL_STATUSES), F.lit(False))
        & F.coalesce(F.col("date_text") != "", F.lit(False)),
    )


def bonus_transactions(events: DataFrame) -> DataFrame:
    """Distinct ``bonus_transaction`` events with ``is_valid`` and ``order_key``."""
    typed = events.where(F.col("event_type") == BONUS_TRANSACTION).dropDuplicates(["id"])
    parsed = with_payload(typed, "event_value")
    return parsed.select(
        "id",
        "event_ts",
        "event_value",
        "is_valid",
        object_id(F.col("_v"), "$.order_id").alias("order_key"),
        F.col("_v"),
    )


def rank_events(events: DataFrame) -> DataFrame:
    """Rank assignments of the event log that name a user and a rank, one row per delivery."""
    v = F.col("_v")
    return with_payload(events.where(F.col("event_type") == USER_RANK), "event_value").select(
        F.try_variant_get(v, "$.user_id", "bigint").alias("user_id"),
        F.try_variant_get(v, "$.rank_id", "bigint").alias("rank_id"),
        text_value(v, "$.rank_name").alias("rank_name"),
        F.col("id").alias("event_id"),
        "event_ts",
    ).where(F.col("user_id").isNotNull() & F.col("rank_id").isNotNull())


def transaction_lines(transactions: DataFrame) -> DataFrame:
    """One row per ``product_payments`` element of valid transactions, in array order.

    Ids become text; quantity an integer truncated toward zero; money exact decimals.
    Absent measures are 0, JSON null (or non-numeric) measures are NULL.
    """
    lines = transactions.where("is_valid").select(
        "id",
        "event_ts",
        "order_key",
        F.posexplode(F.try_variant_get(F.col("_v"), "$.product_payments", "array<variant>")).alias("position", "_line"),
    )
    line = F.col("_line")
    return lines.select(
        F.col("id").alias("event_id"),
        "event_ts",
        F.col("position").cast("int").alias("position"),
        "order_key",
        F.when(is_absent(line, "$.product_id"), F.lit("")).otherwise(object_id(line, "$.product_id")).alias("product_key"),
        object_id(line, "$.product_id").alias("product_id_text"),
        quantity_or_zero(line, "$.quantity").alias("quantity"),
        money_or_zero(line, "$.price").alias("price"),
        money_or_zero(line, "$.product_cost").alias("product_cost"),
        money_or_zero(line, "$.bonus_payment").alias("bonus_payment"),
        money_or_zero(line, "$.bonus_grant").alias("bonus_grant"),
    )
