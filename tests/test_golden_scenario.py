"""A small hand-computed scenario run through staging, model and mart in two batches.

All documents and events here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schemas import SOURCE_SCHEMAS


def ts(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2022, 10, day, hour, minute)


def oid(x: str) -> dict:
    return {"$oid": x}


def iso(t: dt.datetime) -> dict:
    return {"$date": t.strftime("%Y-%m-%dT%H:%M:%S.000Z")}


def user(seq, key, login, name=None, at=ts(1, 8)):
    doc = {"_id": oid(key), "login": login, "update_ts": iso(at)}
    if name is not None:
        doc["name"] = name
    return (seq, key, at, json.dumps(doc, ensure_ascii=False))


def restaurant(seq, key, name, menu, at):
    doc = {"_id": oid(key), "name": name, "update_ts": iso(at),
           "menu": [{"_id": oid(p), "name": n, "price": price, "category": "Mains"} for p, n, price in menu]}
    return (seq, key, at, json.dumps(doc))


def order(seq, key, user_key, status, when, at=None):
    at = at or when
    doc = {"_id": oid(key), "date": iso(when), "final_status": status, "restaurant": {"id": oid("r1")},
           "user": {"id": oid(user_key)}, "update_ts": iso(at)}
    return (seq, key, at, json.dumps(doc))


def event(eid, order_key, lines, event_type="bonus_transaction"):
    payload = {"user_id": 1, "order_id": order_key, "product_payments": [
        {"product_id": p, "quantity": q, "price": price, "product_cost": cost, "bonus_payment": paid, "bonus_grant": granted}
        for p, q, price, cost, paid, granted in lines
    ]}
    return (eid, ts(3, 0, eid), event_type, json.dumps(payload))


BATCH1 = {
    "user_docs": [user(1, "u1", "ann", "Анна"), user(2, "u2", "bo")],
    "restaurant_docs": [restaurant(1, "r1", "Blini", [("p1", "Pancake", 100), ("p2", "Tea", 50)], ts(1, 8))],
    "order_docs": [
        order(1, "o1", "u1", "CLOSED", ts(1, 12)),
        order(2, "o2", "u2", "CLOSED", ts(1, 12)),
        order(3, "o3", "u1", "CANCELLED", ts(1, 13)),
        order(4, "o4", "u1", "OPEN", ts(1, 14)),
        order(5, "o5", "u9", "CLOSED", ts(1, 15)),
        order(6, "o6", "u1", "CLOSED", ts(1, 16)),
    ],
    "outbox": [
        event(1, "o1", [("p1", 2, 100, 200, 20, 10), ("p2", 1, 50, 50, 0, 2.5)]),
        event(2, "o2", [("p1", 1, 100, 100, 5, 5), ("p1", 3, 100, 300, 0, 0), ("p9", 1, 10, 10, 0, 0)]),
        event(3, "o3", [("p2", 1, 50, 50, 0, 0)]),
        (4, ts(3, 0, 4), "user_balance_change", json.dumps({"user_id": 1, "balance_delta": 3})),
        event(5, "o4", [("p2", 2, 50, 100, 0, 5)]),
    ],
    "bonus_users": [(1, "u1"), (2, "u2")],
    "bonus_ranks": [(1, "Starter", Decimal("0"), Decimal("0"))],
}

BATCH2 = {
    "restaurant_docs": [restaurant(2, "r1", "Blini House", [("p1", "Pancake", 120), ("p2", "Tea", 50)], ts(2, 9))],
    "order_docs": [order(7, "o4", "u1", "CLOSED", ts(1, 14), at=ts(2, 9))],
}


def frames(spark, batches):
    out = {}
    for name, schema in SOURCE_SCHEMAS.items():
        rows = [r for b in batches for r in b.get(name, [])]
        out[name] = spark.createDataFrame(rows, schema)
    return out


def mart_rows(warehouse):
    return {
        (r.restaurant_id, r.settlement_date): (
            r.restaurant_name, r.orders_count, r.orders_total_sum, r.orders_bonus_payment_sum,
            r.orders_bonus_granted_sum, r.order_processing_fee, r.restaurant_reward_sum,
        )
        for r in warehouse.table("settlement_report").collect()
    }


def test_two_batches(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    report = warehouse.run(frames(spark, [BATCH1]))
    assert not report.failed, report.errors

    t = warehouse.table
    assert {r.user_id: r.user_name for r in t("dm_users").collect()} == {"u1": "Анна", "u2": ""}
    assert t("dm_restaurants").count() == 1
    assert t("dm_products").count() == 2
    assert sorted(r.ts for r in t("dm_timestamps").collect()) == [ts(1, 12), ts(1, 13), ts(1, 15), ts(1, 16)]
    assert sorted(r.order_key for r in t("dm_orders").collect()) == ["o1", "o2", "o3", "o6"]
    facts = {(r.order_key, r.product_key): r.total_sum for r in t("fct_product_sales").collect()}
    assert facts == {("o1", "p1"): 200, ("o1", "p2"): 50, ("o2", "p1"): 100, ("o3", "p2"): 50}
    assert {(r.object_id, r.reason) for r in t("dm_orders_rejects").collect()} == {("o5", "user")}
    sales_rejects = {(r.event_id, r.position, r.reason) for r in t("fct_product_sales_rejects").collect()}
    assert sales_rejects == {(2, 2, "product"), (5, None, "order")}
    assert mart_rows(warehouse) == {
        ("r1", dt.date(2022, 10, 1)): ("Blini", 2, Decimal("350"), Decimal("25"), Decimal("17.5"), Decimal("87.5"), Decimal("237.5")),
    }

    report = warehouse.run(frames(spark, [BATCH1, BATCH2]))
    assert not report.failed, report.errors
    assert t("dm_restaurants").count() == 2
    assert t("dm_products").count() == 3
    assert t("dm_timestamps").count() == 5
    assert t("dm_orders").count() == 5
    assert t("fct_product_sales").count() == 5
    p2 = t("dm_products").where(F.col("product_id") == "p2").collect()
    first_version = t("dm_restaurants").where(F.col("restaurant_name") == "Blini").first()
    assert [r.restaurant_id for r in p2] == [first_version.id]
    assert mart_rows(warehouse) == {
        ("r1", dt.date(2022, 10, 1)): (
            "Blini House", 3, Decimal("450"), Decimal("25"), Decimal("22.5"), Decimal("112.5"), Decimal("312.5"),
        ),
    }

    # A replay of everything changes nothing.
    before = {name: t(name).count() for name in ("dm_orders", "fct_product_sales", "dm_products", "dm_restaurants")}
    warehouse.run(frames(spark, [BATCH1, BATCH2]))
    assert {name: t(name).count() for name in before} == before
