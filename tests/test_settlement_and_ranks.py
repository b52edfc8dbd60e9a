"""Late settlements, earned ranks and price histories compared with row-by-row restatements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from row_model import Model, as_object, rows

from ledgerloom.plans import loyalty, model_jobs


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model(base):
    return Model(base)


def test_settlement_adjustments(spark, base, model):
    days = {}
    for (order_key, _), fact in model.facts.items():
        order = model.dm_orders[order_key]
        if order["status"] == "CLOSED":
            known = max(order["update_ts"], fact["event_ts"])
            day = order["ts"].date()
            late = known >= dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            days.setdefault((order["restaurant_key"], day), []).append((late, order_key, known, fact))
    want = {}
    for key, facts in days.items():
        if any(f[0] for f in facts):
            total = {part: sum((f[3]["total_sum"] for f in facts if f[0] is part), Decimal(0)) for part in (False, True)}
            paid = {part: sum((f[3]["bonus_payment"] for f in facts if f[0] is part), Decimal(0)) for part in (False, True)}
            reward = {part: total[part] - paid[part] - total[part] * Decimal("0.25") for part in total}
            want[key] = (len({f[1] for f in facts if f[0]}), total[False], total[True], reward[False], reward[True], max(f[2] for f in facts))
    got = {(r.restaurant_id, r.settlement_date): tuple(r)[2:] for r in model_jobs.settlement_adjustments(spark, base).collect()}
    assert got == want
    assert want
    for key, (_, first, late, first_reward, late_reward, _) in got.items():
        assert first + late == model.mart[key]["orders_total_sum"]
        assert first_reward + late_reward == model.mart[key]["restaurant_reward_sum"]


def test_earned_ranks(spark, base, model):
    payments = {}
    for (order_key, _), fact in model.facts.items():
        order = model.dm_orders[order_key]
        if order["status"] == "CLOSED":
            payments[order["user_key"]] = payments.get(order["user_key"], 0) + fact["total_sum"] - fact["bonus_payment"]
    ranks = rows(base, "bonus_ranks")
    ids = [r["id"] for r in ranks]
    limits = [
        (r["min_payment_threshold"], r["id"]) for r in ranks
        if ids.count(r["id"]) == 1 and all(r[c] is not None and r[c] >= 0 for c in ("bonus_percent", "min_payment_threshold"))
    ]
    accounts, latest = {}, {}
    for r in rows(base, "bonus_users"):
        accounts.setdefault(r["order_user_id"], set()).add(r["id"])
    for e in model.events:
        event = as_object(e["event_value"]) if e["event_type"] == "user_rank" else None
        if event and event.get("user_id") is not None and event.get("rank_id") is not None:
            latest[event["user_id"]] = max(latest.get(event["user_id"], (dt.datetime.min,)), (e["event_ts"], e["id"], event["rank_id"]))
    want = {}
    for user, own in accounts.items():
        paid = Decimal(payments.get(user, 0))
        earned = max((limit for limit in limits if limit[0] <= paid), default=(None, None))[1]
        assigned = max((latest[a] for a in own if a in latest), default=(None,))[-1]
        want[user] = (paid, earned, assigned, earned == assigned)
    assert {r.user_key: tuple(r)[1:] for r in loyalty.earned_ranks(spark, base).collect()} == want


def test_product_price_history(spark, base, model):
    want = []
    for product in sorted({v["product_id"] for v in model.dm_products}):
        versions = sorted((v for v in model.dm_products if v["product_id"] == product and v["from"] < v["to"]), key=lambda v: v["from"])
        intervals = []
        for v in versions:
            if intervals and intervals[-1][3] == v["price"]:
                intervals[-1][2] = v["to"]
            else:
                intervals.append([product, v["from"], v["to"], v["price"], intervals[-1][3] if intervals else None, v["name"]])
        want += map(tuple, intervals)
    got = [tuple(r) for r in model_jobs.product_price_history(spark, base).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
