"""Model, fact and mart tables compared with a row-by-row restatement of the rules."""

from __future__ import annotations

import pytest
from row_model import Model

from ledgerloom.plans.build import WarehouseBuild
from ledgerloom.plans import mart, model


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def built(request, spark):
    base = request.getfixturevalue(request.param)
    return WarehouseBuild(spark, base), Model(base)


def test_users(built):
    build, model = built
    got = {r.user_id: (r.user_login, r.user_name) for r in build.dm_users.collect()}
    assert got == model.dm_users


def test_restaurant_history(built):
    build, model = built
    got = sorted((r.restaurant_id, r.restaurant_name, r.active_from, r.active_to) for r in build.dm_restaurants.collect())
    assert got == sorted((v["key"], v["name"], v["from"], v["to"]) for v in model.dm_restaurants)


def test_restaurant_history_laws(built):
    build, _ = built
    versions = sorted((r.restaurant_id, r.active_from, r.active_to) for r in build.dm_restaurants.collect())
    open_per_key = {}
    for key, start, end in versions:
        assert start <= end
        if end.year == 2099:
            open_per_key[key] = open_per_key.get(key, 0) + 1
    assert all(n == 1 for n in open_per_key.values())
    assert set(open_per_key) == {k for k, _, _ in versions}
    ids = [r.id for r in build.dm_restaurants.collect()]
    assert len(ids) == len(set(ids))


def test_time_dimension(built):
    build, model = built
    assert {r.ts for r in build.dm_timestamps.collect()} == model.dm_timestamps


def test_product_history_and_rejects(built):
    build, model = built
    got = sorted(
        (r.product_id, r.product_name, r.product_price, r.restaurant_key, r.active_from, r.active_to)
        for r in build.dm_products.collect()
    )
    want = sorted((p["product_id"], p["name"], p["price"], p["restaurant_key"], p["from"], p["to"]) for p in model.dm_products)
    assert got == want
    rejects = {(r.seq, r.position): r.reason for r in build.dm_products_load.rejects.collect()}
    assert rejects == model.product_rejects


def test_products_link_to_version_valid_at_open(built):
    build, model = built
    versions = {r.id: (r.restaurant_id, r.active_from) for r in build.dm_restaurants.collect()}
    got = sorted((r.product_id, r.active_from, versions[r.restaurant_id]) for r in build.dm_products.collect())
    want = sorted((p["product_id"], p["from"], (p["restaurant_key"], p["restaurant_from"])) for p in model.dm_products)
    assert got == want


def test_orders_and_rejects(built):
    build, model = built
    got = {r.order_key: (r.order_status, r.restaurant_key, r.user_key, r.ts) for r in build.dm_orders.collect()}
    assert got == {k: (v["status"], v["restaurant_key"], v["user_key"], v["ts"]) for k, v in model.dm_orders.items()}
    rejects = {r.object_id: (r.reason, r.restaurant_key, r.user_key) for r in build.dm_orders_load.rejects.collect()}
    assert rejects == model.order_rejects


def test_sales_facts_and_rejects(built):
    build, model = built
    got = {
        (r.order_key, r.product_key): (r["count"], r.price, r.total_sum, r.bonus_payment, r.bonus_grant)
        for r in build.fct_product_sales.collect()
    }
    want = {k: (v["count"], v["price"], v["total_sum"], v["bonus_payment"], v["bonus_grant"]) for k, v in model.facts.items()}
    assert got == want
    rejects = {(r.event_id, r.position): r.reason for r in build.fct_load.rejects.collect()}
    assert rejects == model.sales_rejects


def test_settlement_report(built):
    build, model = built
    rows = build.settlement_report().collect()
    got = {(r.restaurant_id, r.settlement_date): tuple(r)[3:] for r in rows}
    want = {k: tuple(v.values())[1:] for k, v in model.mart.items()}
    assert got == want
    names = {(r.restaurant_id, r.settlement_date): r.restaurant_name for r in rows}
    assert names == {k: v["restaurant_name"] for k, v in model.mart.items()}
    for r in rows:
        assert r.order_processing_fee + r.restaurant_reward_sum + r.orders_bonus_payment_sum == r.orders_total_sum


def test_settlement_totals_agree_with_report(built):
    build, _ = built
    totals = {(r.restaurant_key, r.date): r.orders_count for r in mart.settlement_totals(build.snowflake()).collect()}
    report = {(r.restaurant_id, r.settlement_date): r.orders_count for r in build.settlement_report().collect()}
    assert totals == report


def test_order_status_summary_reconciles_with_the_mart(built):
    build, model = built
    summary = mart.order_status_summary(build.dm_orders, build.orders, build.fct_product_sales).collect()
    closed_billed = {(r.restaurant_key, r.order_date): r.closed - r.unbilled for r in summary if r.closed - r.unbilled}
    report = {(r.restaurant_id, r.settlement_date): r.orders_count for r in build.settlement_report().collect()}
    assert closed_billed == report
    assert sum(r.closed + r.cancelled for r in summary) == len(model.dm_orders)
    valid = build.orders.where("is_valid").select("object_id").distinct().count()
    assert sum(r.closed + r.cancelled + r.never_final + r.rejected for r in summary) == valid


def test_histories_cut_into_many_ranges(built, spark):
    build, expected = built
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        restaurants = model.load_dm_restaurants(None, build.restaurants).table.collect()
        products = model.load_dm_products(None, build.menu_items, build.dm_restaurants)
        rejects = {(r.seq, r.position): r.reason for r in products.rejects.collect()}
        products = products.table.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.restaurant_id, r.restaurant_name, r.active_from, r.active_to) for r in restaurants) == sorted(
        (v["key"], v["name"], v["from"], v["to"]) for v in expected.dm_restaurants
    )
    assert sorted((r.product_id, r.product_name, r.product_price, r.active_from, r.active_to) for r in products) == sorted(
        (p["product_id"], p["name"], p["price"], p["from"], p["to"]) for p in expected.dm_products
    )
    assert rejects == expected.product_rejects
