"""A row-by-row model of the warehouse, used only as a test oracle.

It reads the raw exports with pyarrow and applies the load rules one row at a time
with Python's ``json`` and ``Decimal``: a brute-force restatement that shares no
code with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

OPEN = dt.datetime(2099, 12, 31)
TIME_RE = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(?:Z|[+-]\d{2}:\d{2})?$")
ABSENT = object()


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def as_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def oid(value):
    if isinstance(value, dict):
        inner = value.get("$oid")
        return inner if isinstance(inner, str) else None
    if isinstance(value, str):
        return value
    if isinstance(value, bool) or value is None or isinstance(value, list):
        return None
    if isinstance(value, int):
        return str(value)
    if isinstance(value, Decimal) and value == value.to_integral_value():
        return str(int(value))
    return str(value)


def money(value):
    """Exact decimal of a number or numeric string; None for null or text."""
    if value is None or isinstance(value, (bool, dict, list)):
        return None
    try:
        d = Decimal(str(value).strip()) if isinstance(value, str) else Decimal(value)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.00001"))


def date_text(doc):
    value = doc.get("date", ABSENT)
    if value is ABSENT:
        return ABSENT
    if isinstance(value, dict):
        return value.get("$date")
    return value if isinstance(value, str) else None


def parse_ts(text):
    if not isinstance(text, str):
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    frac = (m.group(3) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S").replace(microsecond=int(frac))
    except ValueError:
        return None


class Model:
    def __init__(self, base: str):
        self.base = base
        self.users_rows = sorted(rows(base, "user_docs"), key=lambda r: r["seq"])
        self.rest_rows = sorted(rows(base, "restaurant_docs"), key=lambda r: r["seq"])
        self.order_rows = sorted(rows(base, "order_docs"), key=lambda r: r["seq"])
        outbox = {}
        for r in rows(base, "outbox"):
            outbox.setdefault(r["id"], r)
        self.events = [outbox[i] for i in sorted(outbox)]
        self._build()

    def _build(self):
        # users: first accepted row per user
        self.dm_users = {}
        for r in self.users_rows:
            doc = as_object(r["doc"])
            if doc is None:
                continue
            login, name = doc.get("login", ""), doc.get("name", "")
            if login is None or name is None:
                continue
            self.dm_users.setdefault(r["object_id"], (login, name))

        # restaurants: type-2 history of the name
        self.dm_restaurants = []  # dicts: key, name, from, to
        open_version, newest = {}, {}
        for r in self.rest_rows:
            doc = as_object(r["doc"])
            if doc is None:
                continue
            name = doc.get("name", "")
            if name is None:
                continue
            key, ts = r["object_id"], r["update_ts"]
            if key in newest and ts < newest[key]:
                continue
            newest[key] = max(ts, newest.get(key, ts))
            cur = open_version.get(key)
            if cur is None or cur["name"] != name:
                if cur is not None:
                    cur["to"] = ts
                new = {"key": key, "name": name, "from": ts, "to": OPEN}
                self.dm_restaurants.append(new)
                open_version[key] = new
        self.current_restaurant = open_version

        # time dimension
        self.finals = []
        for r in self.order_rows:
            doc = as_object(r["doc"])
            if doc is None:
                continue
            status = doc.get("final_status")
            text = date_text(doc)
            if status not in ("CLOSED", "CANCELLED") or text in (ABSENT, None, ""):
                continue
            self.finals.append((r, doc, text, parse_ts(text)))
        self.dm_timestamps = {ts for _, _, _, ts in self.finals if ts is not None}

        # products
        self.dm_products = []
        open_product, newest_product = {}, {}
        self.product_rejects = {}
        for r in self.rest_rows:
            doc = as_object(r["doc"])
            if doc is None:
                continue
            menu = doc.get("menu")
            if not isinstance(menu, list):
                continue
            ts = r["update_ts"]
            for pos, item in enumerate(menu):
                if not isinstance(item, dict):
                    item = {}
                pid = oid(item["_id"]) if "_id" in item else ""
                pid = "" if pid is None else pid
                name = item.get("name", "")
                name = "" if name is None else name
                price = Decimal(0) if "price" not in item else money(item["price"])
                if price is None:
                    self.product_rejects[(r["seq"], pos)] = "price"
                    continue
                version = next((v for v in self.dm_restaurants if v["key"] == r["object_id"] and v["from"] <= ts < v["to"]), None)
                if version is None:
                    self.product_rejects[(r["seq"], pos)] = "restaurant"
                    continue
                if pid in newest_product and ts < newest_product[pid]:
                    self.product_rejects[(r["seq"], pos)] = "late"
                    continue
                newest_product[pid] = max(ts, newest_product.get(pid, ts))
                cur = open_product.get(pid)
                if cur is None or (cur["name"], cur["price"]) != (name, price):
                    if cur is not None:
                        cur["to"] = ts
                    new = {"product_id": pid, "name": name, "price": price, "restaurant_key": r["object_id"],
                           "restaurant_from": version["from"], "from": ts, "to": OPEN}
                    self.dm_products.append(new)
                    open_product[pid] = new
        self.product_keys = {p["product_id"] for p in self.dm_products}

        # orders
        self.dm_orders, self.order_rejects = {}, {}
        seen = set()
        for r, doc, text, ts in self.finals:
            if ts is None or r["object_id"] in seen:
                continue
            seen.add(r["object_id"])
            rk = oid((doc.get("restaurant") or {}).get("id")) if isinstance(doc.get("restaurant"), dict) else None
            uk = oid((doc.get("user") or {}).get("id")) if isinstance(doc.get("user"), dict) else None
            if rk is None or rk not in self.current_restaurant:
                self.order_rejects[r["object_id"]] = ("restaurant", rk, uk)
            elif uk is None or uk not in self.dm_users:
                self.order_rejects[r["object_id"]] = ("user", rk, uk)
            elif ts not in self.dm_timestamps:
                self.order_rejects[r["object_id"]] = ("timestamp", rk, uk)
            else:
                self.dm_orders[r["object_id"]] = {"status": doc["final_status"], "restaurant_key": rk, "user_key": uk, "ts": ts,
                                                    "update_ts": r["update_ts"]}

        # facts
        self.facts, self.sales_rejects = {}, {}
        for e in self.events:
            if e["event_type"] != "bonus_transaction":
                continue
            payload = as_object(e["event_value"])
            if payload is None:
                self.sales_rejects[(e["id"], None)] = "malformed"
                continue
            ok = oid(payload.get("order_id"))
            if ok is None or ok not in self.dm_orders:
                self.sales_rejects[(e["id"], None)] = "order"
                continue
            lines = payload.get("product_payments")
            if not isinstance(lines, list):
                continue
            for pos, line in enumerate(lines):
                if not isinstance(line, dict):
                    line = {}
                pk = "" if "product_id" not in line else oid(line["product_id"])
                if pk is None or pk not in self.product_keys:
                    self.sales_rejects[(e["id"], pos)] = "product"
                    continue
                values = {}
                for f in ("quantity", "price", "product_cost", "bonus_payment", "bonus_grant"):
                    values[f] = Decimal(0) if f not in line else money(line[f])
                if any(v is None for v in values.values()):
                    self.sales_rejects[(e["id"], pos)] = "null_measure"
                    continue
                self.facts.setdefault((ok, pk), {
                    "count": int(values["quantity"]), "price": values["price"], "total_sum": values["product_cost"],
                    "bonus_payment": values["bonus_payment"], "bonus_grant": values["bonus_grant"],
                    "event_ts": e["event_ts"],
                })

        # mart
        groups = {}
        for (ok, pk), f in self.facts.items():
            order = self.dm_orders[ok]
            if order["status"] != "CLOSED":
                continue
            g = groups.setdefault((order["restaurant_key"], order["ts"].date()), {"orders": set(), "total": Decimal(0), "paid": Decimal(0), "granted": Decimal(0)})
            g["orders"].add(ok)
            g["total"] += f["total_sum"]
            g["paid"] += f["bonus_payment"]
            g["granted"] += f["bonus_grant"]
        self.mart = {}
        for (rk, day), g in groups.items():
            fee = g["total"] * Decimal("0.25")
            self.mart[(rk, day)] = {
                "restaurant_name": self.current_restaurant[rk]["name"],
                "orders_count": len(g["orders"]),
                "orders_total_sum": g["total"],
                "orders_bonus_payment_sum": g["paid"],
                "orders_bonus_granted_sum": g["granted"],
                "order_processing_fee": fee,
                "restaurant_reward_sum": g["total"] - g["paid"] - fee,
            }
