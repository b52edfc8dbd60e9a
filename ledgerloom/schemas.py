"""Table schemas and shared constants of the warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Exact money type of every amount column.
MONEY = T.DecimalType(19, 5)

# Upper bound of an open type-2 version (its valid_to / active_to).
OPEN_END = _dt.datetime(2099, 12, 31, 0, 0, 0)

# Settlement fee rate: share of the order total kept by the platform.
DEFAULT_FEE_RATE = "0.25"

# Final order statuses (exact, case-sensitive) and the status the mart bills.
FINAL_STATUSES = ("CLOSED", "CANCELLED")
BILLED_STATUS = "CLOSED"

# Event type of bonus transactions in the outbox.
BONUS_TRANSACTION = "bonus_transaction"
USER_RANK = "user_rank"

# Initial cursors of a workflow that has read nothing yet.
INITIAL_ID_CURSOR = -1
INITIAL_TS_CURSOR = _dt.datetime(2000, 1, 1, 0, 0, 0)
INITIAL_KEY_CURSOR = ""

DOCUMENT_EXPORT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("update_ts", T.TimestampNTZType()),
        T.StructField("doc", T.StringType()),
    ]
)

OUTBOX = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_value", T.StringType()),
    ]
)

BONUS_USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_user_id", T.StringType()),
    ]
)

BONUS_RANKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("bonus_percent", MONEY),
        T.StructField("min_payment_threshold", MONEY),
    ]
)

SOURCE_SCHEMAS = {
    "user_docs": DOCUMENT_EXPORT,
    "restaurant_docs": DOCUMENT_EXPORT,
    "order_docs": DOCUMENT_EXPORT,
    "outbox": OUTBOX,
    "bonus_users": BONUS_USERS,
    "bonus_ranks": BONUS_RANKS,
}

DOCUMENT_SOURCES = ("user_docs", "restaurant_docs", "order_docs")
