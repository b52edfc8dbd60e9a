"""Price checks and retention compared with row-by-row restatements."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from row_model import Model

from ledgerloom.plans import sales_reports


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model(base):
    return Model(base)


def test_charged_price_check(spark, base, model):
    versions = {}
    for v in model.dm_products:
        versions.setdefault(v["product_id"], []).append(v)
    want = {}
    for (order_key, product_key), fact in model.facts.items():
        order = model.dm_orders[order_key]
        menu = next((v["price"] for v in versions[product_key] if v["from"] <= order["ts"] < v["to"]), None)
        if menu != fact["price"]:
            over = None if menu is None else (fact["price"] - menu) * fact["count"]
            want[order_key, product_key] = (order["restaurant_key"], order["ts"], fact["price"], menu, over)
    got = sales_reports.charged_price_check(spark, base).collect()
    assert len(got) == len(want)
    assert {(r.order_key, r.product_key): tuple(r)[2:] for r in got} == want


def test_sales_at_another_price_than_the_menu(spark):
    """Made-up sales: at the menu price, above an old one, below the new one, and before the product was on the menu."""
    day = lambda d: dt.datetime(2022, 3, d)
    products = [("p", Decimal("10.00000"), day(2), day(5)), ("p", Decimal("11.00000"), day(5), day(5)), ("p", Decimal("12.50000"), day(5), dt.datetime(2099, 12, 31))]
    sales = [("same", day(2), "10"), ("above", day(4), "12.5"), ("below", day(5), "10"), ("before", day(1), "10")]
    facts = spark.createDataFrame([(k, "p", 3, Decimal(price)) for k, _, price in sales], "order_key string, product_key string, count int, price decimal(19,5)")
    orders = spark.createDataFrame([(k, "r", ts) for k, ts, _ in sales], "order_key string, restaurant_key string, ts timestamp_ntz")
    versions = spark.createDataFrame(products, "product_id string, product_price decimal(19,5), active_from timestamp_ntz, active_to timestamp_ntz")
    got = {r.order_key: (r.menu_price, r.overcharge) for r in sales_reports.mispriced_sales(facts, orders, versions).collect()}
    assert got == {"above": (10, Decimal("7.5")), "below": (Decimal("12.5"), Decimal("-7.5")), "before": (None, None)}


def expected_retention(orders):
    """(cohort month, months since): (users of the cohort, users active, orders) from (user, time) pairs."""
    number = lambda ts: ts.year * 12 + ts.month - 1
    first = {}
    for user, ts in orders:
        first[user] = min(first.get(user, number(ts)), number(ts))
    count = Counter((first[user], number(ts) - first[user]) for user, ts in orders)
    active = Counter((first[user], month - first[user]) for user, month in {(user, number(ts)) for user, ts in orders})
    last = max((number(ts) for _, ts in orders), default=0)
    return {
        (dt.date(c // 12, c % 12 + 1, 1), i): (active[c, 0], active[c, i], count[c, i])
        for c in set(first.values()) for i in range(last - c + 1)
    }


def test_user_retention(spark, base, model):
    closed = [(o["user_key"], o["ts"]) for o in model.dm_orders.values() if o["status"] == "CLOSED"]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in sales_reports.user_retention(spark, base).collect()}
    assert got == expected_retention(closed)


def test_retention_over_empty_months(spark):
    orders = [("a", dt.datetime(2021, 11, 30)), ("a", dt.datetime(2022, 2, 1)), ("b", dt.datetime(2022, 1, 5)), ("b", dt.datetime(2022, 1, 6))]
    df = spark.createDataFrame(orders, "user_key string, ts timestamp_ntz")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in sales_reports.retention(df).collect()} == expected_retention(orders)
    assert sales_reports.retention(df.limit(0)).count() == 0
