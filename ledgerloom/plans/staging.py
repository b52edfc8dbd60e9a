"""Staging loads: raw exports into the staging layer.

Like the model loads, each takes the current table (None when empty) and a batch
and returns the next state; the warehouse runner decides which rows form a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.constraints import check_constraints, passing_rows
from ledgerloom.operators.keys import deal_payloads
from ledgerloom.operators.merge import insert_if_absent, land_documents, latest_documents, replace_snapshot, upsert
from ledgerloom.plans import feeds

RANK_COLUMNS = ["id", "name", "bonus_percent", "min_payment_threshold"]
RANK_AMOUNTS = ["bonus_percent", "min_payment_threshold"]


@dataclass
class StagingResult:
    table: DataFrame
    added: DataFrame | None
    """Batch rows that entered the table."""
    rejects: DataFrame | None


def load_ranks(current: DataFrame | None, ranks: DataFrame) -> StagingResult:
    """Upsert loyalty ranks that pass the staging constraints; report the others.

    Null or negative amounts and ids occurring on several source rows are rejected
    (every row of such an id).  Ids missing from the batch are never deleted.
    """
    ranks = ranks.select(*RANK_COLUMNS)
    ok = passing_rows(ranks, ["id"], RANK_AMOUNTS, RANK_AMOUNTS)
    rejects = check_constraints(ranks, ["id"], RANK_AMOUNTS, RANK_AMOUNTS)
    return StagingResult(upsert(current, ok, ["id"], ["id"]), ok, rejects)


def load_bonus_users(users: DataFrame) -> StagingResult:
    """Replace the staged bonus users with the source's ordering-system user ids."""
    return StagingResult(replace_snapshot(users, ["order_user_id"]), None, None)


def load_outbox_events(current: DataFrame | None, events: DataFrame) -> StagingResult:
    """Stage new events of every type under their source ids, one row per id.

    Rows sharing an id are identical deliveries, so keeping the first is the same as
    an upsert where the last write wins; an id already staged is not written again.
    """
    batch = events.select("id", "event_ts", "event_type", "event_value")
    added = insert_if_absent(current, batch, ["id"], ["id"])
    table = added if current is None else current.unionByName(added)
    return StagingResult(table, added, None)


@dataclass
class LandingResult:
    table: DataFrame
    """Landed envelope: ``id, object_id, object_value, update_ts, seq``."""
    changes: DataFrame
    """Every valid document of the batch with its canonical value (the change feed)."""
    quarantine: DataFrame
    """Batch rows whose document is not a JSON object."""


def check_documents(exports: DataFrame) -> DataFrame:
    """Export rows with ``is_valid`` and, for valid ones, the canonical ``object_value``.

    The one place a landing batch is parsed; callers may persist the result.
    """
    docs = feeds.documents(exports)
    return docs.select(
        "seq", "object_id", "update_ts", "doc", "is_valid",
        F.when(F.col("is_valid"), feeds.canonical_json(F.col("_v"))).alias("object_value"),
    )


def land_checked_documents(current: DataFrame | None, checked: DataFrame, only_newer: bool = True) -> LandingResult:
    """Land documents already passed through :func:`check_documents`."""
    quarantine = checked.where(~F.col("is_valid")).select("seq", "object_id", "update_ts", F.col("doc").alias("raw"))
    changes = checked.where("is_valid").select("seq", "object_id", "update_ts", "object_value", "doc")
    table = land_documents(current, changes, only_newer=only_newer)
    return LandingResult(table, changes, quarantine)


def land_changed_documents(current: DataFrame | None, exports: DataFrame, only_newer: bool = True) -> LandingResult:
    """Land a batch of exported documents: quarantine, canonicalise, upsert on object id.

    With ``only_newer`` a landed row is replaced only by a greater ``(update_ts, seq)``.
    """
    return land_checked_documents(current, check_documents(exports), only_newer)


def envelope_from_changes(changes: DataFrame) -> DataFrame:
    """The landed envelope (``id, object_id, object_value, update_ts, seq``) merged on
    read from the log of landed raw documents: the newest ``(update_ts, seq)`` per
    object wins and keeps the id of its first landing.  Only winners are parsed."""
    landed = deal_payloads(changes.select("seq", "object_id", "update_ts", "doc"), ["object_id"])
    latest = latest_documents(landed, True, value="doc")
    return latest.select(
        "id", "object_id", feeds.canonical_json(feeds.parse_payload(F.col("doc"))).alias("object_value"), "update_ts", "seq"
    )
