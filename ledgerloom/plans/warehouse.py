"""The whole warehouse as a sequence of cursor-driven, idempotent loads.

One :meth:`Warehouse.run` executes every load in dependency order against the raw
sources as they stand.  Each load reads only what is past its saved cursor (plus
earlier rejects offered again), writes its data under its next commit number, and
then saves its cursor.  A stop anywhere leaves the committed state untouched, so the
next run simply redoes the interrupted load.  A load whose upstream load failed is
skipped in that run.  Loads that do not need each other run at the same time.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.merge import insert_if_absent
from ledgerloom.plans import feeds, mart, model, staging
from ledgerloom.plans.state import Cursor, StateStore
from ledgerloom.schemas import DEFAULT_FEE_RATE, INITIAL_ID_CURSOR, INITIAL_KEY_CURSOR, INITIAL_TS_CURSOR
from ledgerloom.sources.scans import after_composite_cursor
from ledgerloom.sources.tables import write_once

log = logging.getLogger(__name__)

LAYER = {
    "stg_ranks": "stg", "stg_bonus_users": "stg", "stg_outbox_events": "stg", "stg_users": "stg",
    "stg_restaurants": "stg", "stg_orders": "stg", "dm_users": "dds", "dm_restaurants": "dds",
    "dm_timestamps": "dds", "dm_products": "dds", "dm_orders": "dds", "fct_product_sales": "dds",
    "settlement_report": "cdm",
}
LOAD_ORDER = list(LAYER)
UPSTREAM = {
    "dm_users": ["stg_users"],
    "dm_restaurants": ["stg_restaurants"],
    "dm_timestamps": ["stg_orders"],
    "dm_products": ["stg_restaurants", "dm_restaurants"],
    "dm_orders": ["stg_orders", "dm_restaurants", "dm_users", "dm_timestamps"],
    "fct_product_sales": ["stg_outbox_events", "dm_orders", "dm_products"],
    "settlement_report": ["fct_product_sales", "dm_orders", "dm_restaurants", "dm_timestamps"],
}
# What each document load reads from a payload: parsed once at landing and stored beside it.
LANDED_FIELDS = {
    "stg_users": feeds.user_fields, "stg_restaurants": feeds.restaurant_fields, "stg_orders": feeds.order_fields,
}
DOCUMENT_LOADS = {"stg_users": "user_docs", "stg_restaurants": "restaurant_docs", "stg_orders": "order_docs"}
# Loads that keep a read cursor (the others recompute from a snapshot or from facts).
CURSOR_WORKFLOWS = [
    "stg_ranks", "stg_outbox_events", "stg_users", "stg_restaurants", "stg_orders", "dm_users",
    "dm_restaurants", "dm_products", "dm_timestamps", "dm_orders", "fct_product_sales",
]

# table -> (owning workflow, kind); "snapshot" tables are rewritten per commit,
# "append" tables get one delta per commit, "view" tables (landed envelopes) are
# merged on read from their append-only change log, "rejects" are final rejects
# (appended once) together with open ones (a snapshot, offered again every run),
# "dated" is the mart partitioned by date.
TABLES = {
    "stg_ranks": ("stg_ranks", "snapshot"),
    "stg_ranks_rejects": ("stg_ranks", "snapshot"),
    "stg_bonus_users": ("stg_bonus_users", "snapshot"),
    "stg_outbox_events": ("stg_outbox_events", "append"),
    "stg_users": ("stg_users", "view"),
    "stg_users_changes": ("stg_users", "append"),
    "stg_users_quarantine": ("stg_users", "append"),
    "stg_restaurants": ("stg_restaurants", "view"),
    "stg_restaurants_changes": ("stg_restaurants", "append"),
    "stg_restaurants_quarantine": ("stg_restaurants", "append"),
    "stg_orders": ("stg_orders", "view"),
    "stg_orders_changes": ("stg_orders", "append"),
    "stg_orders_quarantine": ("stg_orders", "append"),
    "dm_users": ("dm_users", "append"),
    "dm_users_rejects": ("dm_users", "append"),
    "dm_restaurants": ("dm_restaurants", "snapshot"),
    "dm_restaurants_rejects": ("dm_restaurants", "append"),
    "dm_timestamps": ("dm_timestamps", "append"),
    "dm_timestamps_rejects": ("dm_timestamps", "append"),
    "dm_products": ("dm_products", "snapshot"),
    "dm_products_rejects": ("dm_products", "append"),
    "dm_orders": ("dm_orders", "append"),
    "dm_orders_rejects": ("dm_orders", "snapshot"),
    "fct_product_sales": ("fct_product_sales", "append"),
    "fct_product_sales_rejects": ("fct_product_sales", "rejects"),
    "fct_product_sales_rejects_final": ("fct_product_sales", "append"),
    "fct_product_sales_rejects_open": ("fct_product_sales", "snapshot"),
    "fct_product_sales_retry": ("fct_product_sales", "snapshot"),
    "settlement_report": ("settlement_report", "dated"),
}


def _later(seen: int | None, last: int) -> int:
    """The greatest id seen so far; ``seen`` is null when a batch has none."""
    return last if seen is None else max(int(seen), last)


class BatchRefused(RuntimeError):
    """Raised in strict mode, before anything is written, by a batch with bad rows."""

    def __init__(self, workflow: str, bad_rows: int):
        super().__init__(f"{workflow}: {bad_rows} bad rows in the batch")
        self.bad_rows = bad_rows


class StopRequested(RuntimeError):
    """Raised on purpose between a load's data write and its cursor write."""


@dataclass
class RunReport:
    status: dict[str, str] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    @property
    def failed(self) -> list[str]:
        return [w for w, s in self.status.items() if s == "failed"]


class Warehouse:
    """Staging, model and mart tables of one warehouse kept under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fee_rate: str = DEFAULT_FEE_RATE,
        ranks_page_size: int | None = None,
        stream_mode: bool = False,
        strict: bool = False,
    ):
        self.spark = spark
        self.store = StateStore(spark, root)
        self.fee_rate = fee_rate
        self.ranks_page_size = ranks_page_size
        # In stream mode each micro-batch is landed whole: the stream's checkpoint,
        # not a read cursor, records which source rows were consumed.
        self.stream_mode = stream_mode
        # In strict mode a staging load writes nothing of a batch with rows that it would
        # otherwise set aside, so the same batch fails until its source is mended.
        self.strict = strict
        self.stop_after_data: set[str] = set()
        self._cursors: dict[str, Cursor] = {}
        self._stream_batches: dict[str, str] = {}
        self._only_new: set[str] = set()
        self.reload_cursors()

    # ------------------------------------------------------------ state access
    def reload_cursors(self) -> None:
        self._cursors = {}
        # Whether the id cursor is known to lie at or above every staged event.
        self._events_behind_cursor = False
        for layer in ("stg", "dds", "cdm"):
            self._cursors.update(self.store.cursors(layer))

    def cursor(self, workflow: str) -> Cursor:
        return self._cursors.get(workflow) or Cursor(workflow)

    def table(self, name: str) -> DataFrame | None:
        """A table as of the last committed load that owns it."""
        workflow, kind = TABLES[name]
        commit = self.cursor(workflow).commit
        if kind == "snapshot":
            return self.store.snapshot(name, commit)
        if kind == "append":
            df = self.store.appended(name, commit)
            return None if df is None else df.drop("batch")
        if kind == "view":
            changes = self.store.appended(f"{name}_changes", commit)
            return None if changes is None else staging.envelope_from_changes(changes)
        if kind == "rejects":
            final, still_open = self.table(f"{name}_final"), self.table(f"{name}_open")
            return None if final is None else final.unionByName(still_open)
        if commit <= 0:
            return None
        # A mart without rows has no files, so its columns are declared.
        return self.spark.read.schema(mart.MART_SCHEMA).parquet(self.store.path(name)).select(*mart.MART_COLUMNS)

    def _commit(
        self, workflow: str, cursor: Cursor, writes: dict[str, DataFrame], cache: list[DataFrame] | None = None
    ) -> None:
        """Write the data, then the cursor; release frames persisted for the writes."""
        try:
            with ThreadPoolExecutor(len(writes)) as pool:
                list(pool.map(lambda name: self.store.write(name, writes[name], cursor.commit), writes))
        finally:
            for df in cache or []:
                df.unpersist()
        self._save(workflow, cursor)

    def _refuse_bad_rows(self, workflow: str, bad_rows: int) -> None:
        if self.strict and bad_rows:
            raise BatchRefused(workflow, bad_rows)

    def _save(self, workflow: str, cursor: Cursor) -> None:
        if workflow in self.stop_after_data:
            self.stop_after_data.discard(workflow)
            raise StopRequested(workflow)
        cursor = replace(
            cursor, upstream_commits=self._upstream_commits(workflow), stream_batch=self._stream_batches.get(workflow)
        )
        self.store.save_cursor(LAYER[workflow], cursor)
        self._cursors[workflow] = cursor

    def _upstream_commits(self, workflow: str) -> int:
        """Commits of all loads that this one reads; it grows whenever one of them writes."""
        return sum(self.cursor(u).commit for u in UPSTREAM.get(workflow, []))

    # ------------------------------------------------------------ the run
    def run_load(
        self, workflow: str, sources: dict[str, DataFrame], stream_batch: str | None = None, only_new: bool = False
    ) -> str:
        """Run one load past its cursor: ``loaded`` or ``empty``.

        A model load is empty until all loads that it reads have committed, and when none of
        them has since.  The first run of a load over an empty source creates its tables.
        ``stream_batch`` names the micro-batch in ``sources``; one that was already staged
        and is delivered again is empty too.  With ``only_new`` the caller has left out what a staging
        load read before, and its rows are not compared with the cursor again.
        """
        last = self.cursor(workflow)
        upstream = UPSTREAM.get(workflow)
        if upstream and not all(self.cursor(u).commit for u in upstream):
            return "empty"
        if upstream and last.commit and last.upstream_commits == self._upstream_commits(workflow):
            return "empty"
        if stream_batch is not None:
            if last.stream_batch == stream_batch:
                return "empty"
            self._stream_batches[workflow] = stream_batch
        (self._only_new.add if only_new else self._only_new.discard)(workflow)
        return getattr(self, f"_load_{workflow}")(sources)

    def _attempt(self, workflow: str, sources: dict[str, DataFrame], report: RunReport) -> None:
        """Run one load and note in ``report`` how it went."""
        if any(report.status.get(u) in ("failed", "stopped", "skipped") for u in UPSTREAM.get(workflow, [])):
            report.status[workflow] = "skipped"
            return
        try:
            report.status[workflow] = self.run_load(workflow, sources)
        except StopRequested:
            report.status[workflow] = "stopped"
        except Exception as exc:
            log.exception("load %s failed", workflow)
            report.status[workflow] = "failed"
            report.errors[workflow] = repr(exc)

    def run(self, sources: dict[str, DataFrame], workflows: list[str] | None = None) -> RunReport:
        """Run every load (or the named ones) once, in dependency order, past the saved cursors."""
        report = RunReport()
        pending = [w for w in LOAD_ORDER if workflows is None or w in workflows]
        with ThreadPoolExecutor(len(LOAD_ORDER)) as pool:
            while pending:
                ready = [w for w in pending if not set(UPSTREAM.get(w, [])) & set(pending)]
                list(pool.map(lambda workflow: self._attempt(workflow, sources, report), ready))
                pending = [w for w in pending if w not in ready]
        return report

    # ------------------------------------------------------------ staging loads
    def _load_stg_ranks(self, sources: dict[str, DataFrame]) -> str:
        # The source is small and its ranks are edited in place, so every run reads it
        # whole; with a page size, only the next page past the cursor.
        cur = self.cursor("stg_ranks")
        last = cur.last_id if cur.commit else INITIAL_ID_CURSOR
        batch = sources["bonus_ranks"]
        if self.ranks_page_size is not None:
            batch = batch.where(F.col("id") > F.lit(last))
            page_ids = batch.select("id").distinct().orderBy("id").limit(self.ranks_page_size)
            batch = batch.join(page_ids, "id", "left_semi")
        stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
        if not stats["n"] and (cur.commit or self.ranks_page_size is not None):
            return "empty"
        result = staging.load_ranks(self.table("stg_ranks"), batch)
        if self.strict:
            self._refuse_bad_rows("stg_ranks", int(stats["n"]) - result.added.count())
        rejects, earlier = result.rejects, self.table("stg_ranks_rejects")
        if earlier is not None:
            ids = batch.select(F.col("id").alias("_id")).distinct()
            rejects = rejects.unionByName(earlier.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_anti"))
        nxt = Cursor("stg_ranks", cur.commit + 1, last_id=_later(stats["m"], last), rows=int(stats["n"]))
        self._commit("stg_ranks", nxt, {"stg_ranks": result.table, "stg_ranks_rejects": rejects})
        return "loaded"

    def _load_stg_bonus_users(self, sources: dict[str, DataFrame]) -> str:
        cur = self.cursor("stg_bonus_users")
        result = staging.load_bonus_users(sources["bonus_users"])
        nxt = Cursor("stg_bonus_users", cur.commit + 1)
        self._commit("stg_bonus_users", nxt, {"stg_bonus_users": result.table})
        return "loaded"

    def _load_stg_outbox_events(self, sources: dict[str, DataFrame]) -> str:
        cur = self.cursor("stg_outbox_events")
        last = cur.last_id if cur.commit else INITIAL_ID_CURSOR
        staged = None if self._events_behind_cursor else self.table("stg_outbox_events")
        if self.stream_mode:
            batch, overlap = sources["outbox"], staged
        else:
            batch = sources["outbox"].where(F.col("id") > F.lit(last))
            # Ids at or below the cursor cannot collide with the batch; only a rewound
            # cursor leaves staged rows above it, so only those are compared.
            overlap = None if staged is None else staged.where(F.col("id") > F.lit(last))
        stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
        if not stats["n"] and cur.commit:
            return "empty"
        added = insert_if_absent(
            overlap, batch.select("id", "event_ts", "event_type", "event_value"), ["id"], ["id"],
        )
        nxt = Cursor("stg_outbox_events", cur.commit + 1, last_id=_later(stats["m"], last), rows=int(stats["n"]))
        self._commit("stg_outbox_events", nxt, {"stg_outbox_events": added})
        # Later loads then need not look through all that is staged.
        self._events_behind_cursor = not self.stream_mode and not cur.commit or self._events_behind_cursor
        return "loaded"

    def _load_documents(self, workflow: str, exports: DataFrame) -> str:
        cur = self.cursor(workflow)
        if cur.commit:
            last_ts, last_key, last_seq = cur.last_ts, cur.last_key, cur.last_seq
        else:
            last_ts, last_key, last_seq = INITIAL_TS_CURSOR, INITIAL_KEY_CURSOR, INITIAL_ID_CURSOR
        # Past the composite (update_ts, object_id) cursor, plus rows exported after
        # the last read whose timestamp is older (late arrivals are not lost).
        if self.stream_mode or workflow in self._only_new:
            batch = exports
        else:
            batch = exports.where(after_composite_cursor(last_ts, last_key) | (F.col("seq") > F.lit(last_seq)))
        # Landing appends the batch's valid documents to the change log (the envelope
        # is merged on read) and its malformed ones to the quarantine: O(batch).
        # Parsed once into a file, as documents held in memory take many times their size on disk.
        checked = write_once(LANDED_FIELDS[workflow](batch, keep=("doc",)), "checked")
        stats = checked.agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.struct("update_ts", "object_id")).alias("pair"),
            F.max("seq").alias("seq"),
            F.count_if(~F.col("is_valid")).alias("bad"),
        ).first()
        if not stats["n"] and cur.commit:
            return "empty"
        self._refuse_bad_rows(workflow, int(stats["bad"]))
        pair = stats["pair"]
        if pair is None or (pair["update_ts"], pair["object_id"]) < (last_ts, last_key):
            pair = {"update_ts": last_ts, "object_id": last_key}
        nxt = Cursor(
            workflow, cur.commit + 1, last_ts=pair["update_ts"], last_key=pair["object_id"],
            last_seq=_later(stats["seq"], last_seq), rows=int(stats["n"]),
        )
        self._commit(workflow, nxt, {
            f"{workflow}_changes": checked.where("is_valid"),
            f"{workflow}_quarantine": checked.where(~F.col("is_valid")).select(
                "seq", "object_id", "update_ts", F.col("doc").alias("raw")
            ),
        })
        return "loaded"

    def _load_stg_users(self, sources: dict[str, DataFrame]) -> str:
        return self._load_documents("stg_users", sources["user_docs"])

    def _load_stg_restaurants(self, sources: dict[str, DataFrame]) -> str:
        return self._load_documents("stg_restaurants", sources["restaurant_docs"])

    def _load_stg_orders(self, sources: dict[str, DataFrame]) -> str:
        return self._load_documents("stg_orders", sources["order_docs"])

    # ------------------------------------------------------------ model loads
    def _changes(self, workflow: str, staging_workflow: str) -> tuple[DataFrame | None, int]:
        """Staged document changes the model load has not read yet."""
        upto = self.cursor(staging_workflow).commit
        df = self.store.appended(f"{staging_workflow}_changes", upto, after=self.cursor(workflow).source_commit)
        return (None if df is None else df.drop("batch")), upto

    def _model_cursor(self, workflow: str, batch: DataFrame, source_commit: int, id_col: str = "seq") -> Cursor | None:
        """The cursor after ``batch`` (None when empty)."""
        cur = self.cursor(workflow)
        stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max(id_col).alias("m")).first()
        if not stats["n"] and cur.commit:
            return None
        last = _later(stats["m"], cur.last_id if cur.commit else INITIAL_ID_CURSOR)
        return Cursor(workflow, cur.commit + 1, last_id=last, source_commit=source_commit, rows=int(stats["n"]))

    def _load_dm_users(self, sources: dict[str, DataFrame]) -> str:
        changes, upto = self._changes("dm_users", "stg_users")
        if changes is None or (nxt := self._model_cursor("dm_users", changes, upto)) is None:
            return "empty"
        result = model.load_dm_users(self.table("dm_users"), changes.drop("doc"))
        self._commit("dm_users", nxt, {"dm_users": result.added, "dm_users_rejects": result.rejects})
        return "loaded"

    def _load_dm_restaurants(self, sources: dict[str, DataFrame]) -> str:
        changes, upto = self._changes("dm_restaurants", "stg_restaurants")
        if changes is None or (nxt := self._model_cursor("dm_restaurants", changes, upto)) is None:
            return "empty"
        cache: list[DataFrame] = []
        result = model.load_dm_restaurants(self.table("dm_restaurants"), changes.drop("doc"), cache)
        self._commit("dm_restaurants", nxt, {"dm_restaurants": result.table, "dm_restaurants_rejects": result.rejects}, cache)
        return "loaded"

    def _load_dm_timestamps(self, sources: dict[str, DataFrame]) -> str:
        changes, upto = self._changes("dm_timestamps", "stg_orders")
        if changes is None or (nxt := self._model_cursor("dm_timestamps", changes, upto)) is None:
            return "empty"
        result = model.load_dm_timestamps(self.table("dm_timestamps"), changes.drop("doc"))
        self._commit("dm_timestamps", nxt, {"dm_timestamps": result.added, "dm_timestamps_rejects": result.rejects})
        return "loaded"

    def _load_dm_products(self, sources: dict[str, DataFrame]) -> str:
        changes, upto = self._changes("dm_products", "stg_restaurants")
        if changes is None:
            return "empty"
        cur = self.cursor("dm_products")
        items = feeds.menu_items(changes).persist()
        cache: list[DataFrame] = [items]
        stats = items.agg(
            F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")
        ).first()
        if not stats["n"] and cur.commit:
            items.unpersist()
            return "empty"
        # New versions are numbered after the id range reserved by earlier commits;
        # the batch's item count bounds how many ids this commit can use.
        start = cur.next_id or 0
        nxt = Cursor(
            "dm_products", cur.commit + 1, last_id=_later(stats["hi"], cur.last_id if cur.commit else INITIAL_ID_CURSOR),
            source_commit=upto, rows=int(stats["n"]), next_id=start + int(stats["n"]),
        )
        result = model.load_dm_products(
            self.table("dm_products"), items, self.table("dm_restaurants"),
            id_start=start, id_bounds=(int(stats["lo"] or 0), int(stats["hi"] or 0), int(stats["n"])), cache=cache,
        )
        self._commit("dm_products", nxt, {"dm_products": result.table, "dm_products_rejects": result.rejects}, cache)
        return "loaded"

    def _load_dm_orders(self, sources: dict[str, DataFrame]) -> str:
        changes, upto = self._changes("dm_orders", "stg_orders")
        candidates = None if changes is None else model.order_candidates(changes)
        retry = self.table("dm_orders_rejects")
        if retry is not None:
            retry = retry.select(*model.ORDER_CANDIDATE_COLUMNS)
            candidates = retry if candidates is None else candidates.unionByName(retry)
        if candidates is None or (nxt := self._model_cursor("dm_orders", candidates, upto)) is None:
            return "empty"
        cache: list[DataFrame] = []
        result = model.load_dm_orders(
            self.table("dm_orders"), candidates, self.table("dm_restaurants"), self.table("dm_users"),
            self.table("dm_timestamps"), cache,
        )
        self._commit("dm_orders", nxt, {"dm_orders": result.added, "dm_orders_rejects": result.rejects}, cache)
        return "loaded"

    def _load_fct_product_sales(self, sources: dict[str, DataFrame]) -> str:
        cur = self.cursor("fct_product_sales")
        upto = self.cursor("stg_outbox_events").commit
        new = self.store.appended("stg_outbox_events", upto, after=cur.source_commit)
        events = None if new is None else new.drop("batch")
        retry = self.table("fct_product_sales_retry")
        if retry is not None:
            events = retry if events is None else events.unionByName(retry)
        if events is None:
            return "empty"
        events = events.where(F.col("event_type") == "bonus_transaction")
        # Parsed once into a file, like documents: held in memory, payloads take many times their size.
        transactions = write_once(feeds.bonus_transactions(events), "transactions")
        if (nxt := self._model_cursor("fct_product_sales", transactions, upto, id_col="id")) is None:
            return "empty"
        heads = transactions.select("id", "event_ts", "is_valid", "order_key")
        cache: list[DataFrame] = []
        lines = feeds.transaction_lines(transactions)
        result = model.load_fct_product_sales(
            self.table("fct_product_sales"), heads, lines, self.table("dm_orders"), self.table("dm_products"),
            cache,
        )
        retry_rows = transactions.select("id", "event_ts", F.lit("bonus_transaction").alias("event_type"), "event_value").join(
            result.retry.select(F.col("event_id").alias("id")), "id", "left_semi"
        )
        # A row waiting for its order or product is judged again next time; any other
        # reject is final, and an event offered again must not report it twice.
        waiting = F.col("reason").isin(*model.RETRY_REASONS)
        final, reported = result.rejects.where(~waiting), self.table("fct_product_sales_rejects_final")
        if reported is not None:
            known = reported.select(F.col("event_id").alias("_e"), F.col("position").alias("_p"))
            final = final.join(
                known, (F.col("event_id") == F.col("_e")) & F.col("position").eqNullSafe(F.col("_p")), "left_anti"
            )
        self._commit("fct_product_sales", nxt, {
            "fct_product_sales": result.added,
            "fct_product_sales_rejects_final": final,
            "fct_product_sales_rejects_open": result.rejects.where(waiting),
            "fct_product_sales_retry": retry_rows,
        }, cache)
        return "loaded"

    # ------------------------------------------------------------ mart
    def _load_settlement_report(self, sources: dict[str, DataFrame]) -> str:
        cur = self.cursor("settlement_report")
        upto = self.cursor("fct_product_sales").commit
        new_facts = self.store.appended("fct_product_sales", upto, after=cur.source_commit)
        if new_facts is None:
            return "empty"
        orders = self.table("dm_orders")
        touched = new_facts.select("order_id").join(
            orders.select(F.col("id").alias("order_id"), F.to_date("ts").alias("settlement_date")), "order_id"
        ).select("settlement_date").distinct()
        report = mart.settlement_report(
            self.table("fct_product_sales"), orders, self.table("dm_restaurants"), self.table("dm_timestamps"),
            rate=self.fee_rate, dates=touched,
        )
        nxt = Cursor("settlement_report", cur.commit + 1, source_commit=upto)
        # Upsert on (restaurant, date): the touched days are recomputed whole and their
        # date partitions replaced; other days stay as they are.
        report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "settlement_date"
        ).parquet(self.store.path("settlement_report"))
        self._save("settlement_report", nxt)
        return "loaded"
