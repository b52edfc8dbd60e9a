"""Catalogue changes and replayed transactions compared with row-by-row restatements."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from row_model import as_object, money, oid, rows

from ledgerloom.plans import staging_jobs


def _snapshot(docs):
    latest = {}
    for r in docs:
        k = r["object_id"]
        if k not in latest or (r["update_ts"], r["seq"]) > (latest[k]["update_ts"], latest[k]["seq"]):
            latest[k] = r
    catalogue = {}
    for k in sorted(latest):
        for item in as_object(latest[k]["doc"]).get("menu") or []:
            if not isinstance(item, dict) or "_id" not in item:
                continue
            pid = oid(item["_id"])
            price = Decimal(0) if "price" not in item else money(item["price"])
            if not pid or price is None:
                continue
            name = item.get("name", "")
            catalogue.setdefault(pid, ("" if name is None else name, price))
    return catalogue


def _canonical(value):
    if isinstance(value, dict):
        return {k: _canonical(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_canonical(v) for v in value]
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    return str(Decimal(value).normalize())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_changed_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    valid = [r for r in rows(base, "restaurant_docs") if as_object(r["doc"]) is not None]
    old = _snapshot([r for r in valid if r["update_ts"] < dt.datetime(2025, 4, 1)])
    new = _snapshot(valid)
    want = {p: old[p] + new[p] for p in old if p in new and old[p] != new[p]}
    got = {r.product_id: (r.old_name, r.old_price, r.new_name, r.new_price) for r in staging_jobs.changed_rows(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replayed_transactions(spark, request, folder):
    base = request.getfixturevalue(folder)
    events = {}
    for r in rows(base, "outbox"):
        if r["event_type"] == "bonus_transaction":
            events.setdefault(r["id"], r)
    first, want = {}, {}
    for event_id in sorted(events):
        payload = as_object(events[event_id]["event_value"])
        if payload is None:
            continue
        key = json.dumps(_canonical(payload), sort_keys=True)
        if key in first:
            want[event_id] = (first[key], oid(payload.get("order_id")))
        else:
            first[key] = event_id
    got = {r.id: (r.first_id, r.order_id) for r in staging_jobs.replayed_transactions(spark, base).collect()}
    assert got == want
