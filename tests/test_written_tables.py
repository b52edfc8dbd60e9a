"""The tables that load jobs write, compared with row-by-row restatements of the exports."""

from __future__ import annotations

import json
import re

import pytest
from row_model import OPEN, Model, as_object, rows

from ledgerloom.plans import model_jobs, staging_jobs

DATE = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})")


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(base):
    return Model(base)


def unwrapped(value):
    """A document with ids and dates written as plain text."""
    if isinstance(value, dict):
        if set(value) == {"$oid"}:
            return value["$oid"]
        if set(value) == {"$date"} and DATE.match(value["$date"]):
            return " ".join(DATE.match(value["$date"]).groups())
        return {k: unwrapped(v) for k, v in value.items()}
    return [unwrapped(v) for v in value] if isinstance(value, list) else value


def landed(exports, newest):
    """object id -> (document, update time) of the winning row."""
    best = {}
    for r in exports:
        doc = as_object(r["doc"])
        if doc is not None and (r["object_id"] not in best or newest(r) > newest(best[r["object_id"]][0])):
            best[r["object_id"]] = (r, unwrapped(doc))
    return {k: (doc, r["update_ts"]) for k, (r, doc) in best.items()}


@pytest.mark.parametrize("job,source", [("stg_users", "user_docs"), ("stg_restaurants", "restaurant_docs"), ("stg_orders", "order_docs")])
def test_staged_documents(spark, base, job, source):
    got = getattr(staging_jobs, job)(spark, base).collect()
    want = landed(rows(base, source), lambda r: (r["update_ts"], r["seq"]))
    assert {r.object_id: (as_object(r.object_value), r.update_ts) for r in got} == want
    assert len({r.id for r in got}) == len(got) == len(want)
    for r in got[:50]:
        assert json.dumps(json.loads(r.object_value), sort_keys=True) == json.dumps(json.loads(r.object_value))


def test_documents_landed_in_arrival_order(spark, base):
    got = staging_jobs.land_documents_job(spark, base).collect()
    want = landed(rows(base, "restaurant_docs"), lambda r: r["seq"])
    assert {r.object_id: (as_object(r.object_value), r.update_ts) for r in got} == want


def test_user_history(spark, base):
    versions, newest = {}, {}
    for r in sorted(rows(base, "user_docs"), key=lambda r: r["seq"]):
        doc, key, ts = as_object(r["doc"]), r["object_id"], r["update_ts"]
        if doc is None or ts < newest.get(key, ts):
            continue
        newest[key] = ts
        own, value = versions.setdefault(key, []), (doc.get("login", ""), doc.get("name", ""))
        if not own or own[-1][:2] != value:
            if own:
                own[-1] = (*own[-1][:3], ts)
            own.append((*value, ts, OPEN))
    want = sorted((repr((k, *v)) for k, own in versions.items() for v in own))
    assert sorted(repr(tuple(r)) for r in staging_jobs.scd2_merge_job(spark, base).collect()) == want


def test_products_and_menu(spark, base, expected):
    def fields(p):
        return (p["restaurant_key"], p["product_id"], p["name"], p["price"], p["from"], p["to"])

    got = [tuple(r)[2:] for r in model_jobs.dm_products(spark, base).collect()]
    assert sorted(got) == sorted(map(fields, expected.dm_products))
    rejects = {(r.seq, r.position): r.reason for r in model_jobs.product_rejects(spark, base).collect()}
    assert rejects == expected.product_rejects
    menu = sorted(tuple(r) for r in model_jobs.current_menu(spark, base).collect())
    assert menu == sorted((p["product_id"], p["restaurant_key"], p["name"], p["price"], p["from"]) for p in expected.dm_products if p["to"] == OPEN)


def test_sales_facts(spark, base, expected):
    got = {(r.order_key, r.product_key): tuple(r)[4:] for r in model_jobs.fct_product_sales(spark, base).collect()}
    assert got == {
        k: (f["count"], f["price"], f["total_sum"], f["bonus_payment"], f["bonus_grant"]) for k, f in expected.facts.items()
    }
