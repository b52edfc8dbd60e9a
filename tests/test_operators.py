"""Edge cases of the reusable operators, on small frames built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.json_docs import canonical_json, money_or_zero, money_value, object_id, parse_payload, quantity_or_zero, text_or_default
from ledgerloom.functions.timestamps import parse_order_timestamp
from ledgerloom.operators.constraints import check_constraints
from ledgerloom.operators.keys import assign_surrogate_keys, first_per_key
from ledgerloom.operators.lookups import lookup_as_of
from ledgerloom.operators.merge import insert_if_absent, land_documents, upsert
from ledgerloom.operators.scd2 import scd2_merge
from ledgerloom.plans.mart import settlement_amounts
from ledgerloom.plans.staging import envelope_from_changes
from ledgerloom.sources.scans import timestamp_cursor_page


def t(h: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, h)


def test_order_time_drops_offset_without_converting(spark):
    df = spark.createDataFrame(
        [("2025-03-01T23:30:00+03:00",), ("2025-03-01 12:00:00",), ("2025-03-01T12:00:00.123Z",), ("2025-03-01",),
         ("",), (None,), ("2025-02-30T10:00:00Z",)],
        "s string",
    )
    got = [r.ts for r in df.select(parse_order_timestamp(F.col("s")).alias("ts")).collect()]
    assert got == [dt.datetime(2025, 3, 1, 23, 30), dt.datetime(2025, 3, 1, 12), dt.datetime(2025, 3, 1, 12, 0, 0, 123000),
                   None, None, None, None]


def test_absent_null_and_malformed_fields(spark):
    df = spark.createDataFrame([("{}",), ('{"name":null}',), ("{bad",), ('{"name":" Ann "}',), ('{"a":1} junk',)], "doc string")
    v = parse_payload(F.col("doc"))
    rows = df.select(v.isNotNull().alias("ok"), text_or_default(v, "$.name").alias("name")).collect()
    assert [(r.ok, r.name) for r in rows] == [(True, ""), (True, None), (False, None), (True, " Ann "), (False, None)]


def test_measures_are_exact(spark):
    df = spark.createDataFrame([('{"q": 2.9, "p": "12.50", "c": 12345678901234.56789}',), ('{"q": null}',)], "doc string")
    v = parse_payload(F.col("doc"))
    rows = df.select(quantity_or_zero(v, "$.q").alias("q"), money_or_zero(v, "$.p").alias("p"),
                     money_or_zero(v, "$.c").alias("c"), money_or_zero(v, "$.missing").alias("m")).collect()
    assert tuple(rows[0]) == (2, Decimal("12.50000"), Decimal("12345678901234.56789"), Decimal("0"))
    assert rows[1].q is None


def test_canonical_json_is_order_free(spark):
    df = spark.createDataFrame(
        [('{"b": 1, "a": {"$oid": "x1"}, "d": {"$date": "2025-03-01T23:30:00.123+03:00"}, "n": null, "s": "Дия"}',),
         ('{"s": "Дия", "n": null, "d": {"$date": "2025-03-01T23:30:00.123+03:00"}, "a": {"$oid": "x1"}, "b": 1}',),
         ('{"t": "{\\"$oid\\":\\"keep\\"}"}',)],
        "doc string",
    )
    out = [r.j for r in df.select(canonical_json(parse_payload(F.col("doc"))).alias("j")).collect()]
    assert out[0] == out[1] == '{"a":"x1","b":1,"d":"2025-03-01 23:30:00","n":null,"s":"Дия"}'
    assert out[2] == '{"t":"{\\"$oid\\":\\"keep\\"}"}'


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("seq"))
    one = {r.seq: r.id for r in assign_surrogate_keys(df.coalesce(1), ["seq"]).collect()}
    many = {r.seq: r.id for r in assign_surrogate_keys(df.repartition(8), ["seq"]).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 5001))
    assert [one[s] for s in sorted(one)] == list(range(1, 5001))


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 5, "x")], "k string, seq int, v string")
    assert {r.k: r.v for r in first_per_key(df, ["k"], ["seq"]).collect()} == {"k": "a", "j": "x"}
    assert {r.k: r.v for r in first_per_key(df, ["k"], ["seq"], last=True).collect()} == {"k": "c", "j": "x"}


def test_upsert_and_insert_if_absent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "id int, v string")
    batch = spark.createDataFrame([(1, "new1", 1), (1, "new2", 2), (3, "add", 1)], "id int, v string, ord int")
    up = upsert(target.withColumn("ord", F.lit(0)), batch, ["id"], ["ord"])
    assert {r.id: r.v for r in up.collect()} == {1: "new2", 2: "keep", 3: "add"}
    ins = insert_if_absent(target.withColumn("ord", F.lit(0)), batch, ["id"], ["ord"])
    assert {r.id: r.v for r in ins.collect()} == {3: "add"}


def test_landing_keeps_id_and_newest_version(spark):
    first = spark.createDataFrame([(10, "a", t(5), "v1")], "seq long, object_id string, update_ts timestamp_ntz, object_value string")
    landed = land_documents(None, first, only_newer=True)
    late = spark.createDataFrame([(11, "a", t(4), "older"), (12, "b", t(1), "b1")], first.schema)
    newer = land_documents(landed, late, only_newer=True)
    got = {r.object_id: (r.id, r.object_value) for r in newer.collect()}
    assert got == {"a": (10, "v1"), "b": (12, "b1")}
    plain = land_documents(landed, late, only_newer=False)
    assert {r.object_id: (r.id, r.object_value) for r in plain.collect()}["a"] == (10, "older")


def _history(spark, rows, current=None):
    changes = spark.createDataFrame(rows, "k string, name string, ts timestamp_ntz, seq long")
    return scd2_merge(current, changes, ["k"], ["name"], "ts", ["seq"], id_col="id", id_from_order=lambda o: o["seq"])


def _versions(result):
    return sorted((r.k, r.name, r.valid_from, r.valid_to) for r in result.versions.collect())


def test_scd2_changes_late_rows_and_empty_intervals(spark):
    rows = [("k", "A", t(1), 1), ("k", "A", t(2), 2), ("k", "B", t(3), 3), ("k", "A", t(4), 4), ("k", "C", t(2), 5),
            ("j", "X", t(1), 6), ("j", "Y", t(1), 7)]
    result = _history(spark, rows)
    end = dt.datetime(2099, 12, 31)
    assert _versions(result) == sorted([
        ("k", "A", t(1), t(3)), ("k", "B", t(3), t(4)), ("k", "A", t(4), end),
        ("j", "X", t(1), t(1)), ("j", "Y", t(1), end),
    ])
    assert [r.seq for r in result.late.collect()] == [5]


def test_scd2_split_and_replay_give_the_same_history(spark):
    rows = [("k", n, t(h), s) for s, (n, h) in enumerate([("A", 1), ("B", 2), ("B", 3), ("A", 3), ("C", 1), ("D", 5)], 1)]
    whole = _versions(_history(spark, rows))
    state = None
    for part in (rows[:2], rows[2:4], rows[4:]):
        state = _history(spark, part, state).versions.checkpoint()
    assert sorted((r.k, r.name, r.valid_from, r.valid_to) for r in state.collect()) == whole
    replay = _history(spark, rows, state).versions
    assert sorted((r.k, r.name, r.valid_from, r.valid_to) for r in replay.collect()) == whole


def test_as_of_boundaries(spark):
    end = dt.datetime(2099, 12, 31)
    versions = spark.createDataFrame([("r", "v1", t(1), t(5)), ("r", "v2", t(5), end), ("r", "empty", t(5), t(5))],
                                     "key string, name string, vf timestamp_ntz, vt timestamp_ntz")
    probes = spark.createDataFrame([("a", "r", t(1)), ("b", "r", t(5)), ("c", "r", t(0)), ("d", "x", t(3))],
                                   "probe string, key string, ts timestamp_ntz")
    got = {r.probe: r.name for r in lookup_as_of(probes, versions, "key", "ts", "key", "vf", "vt", {"name": "name"}).collect()}
    assert got == {"a": "v1", "b": "v2", "c": None, "d": None}


def test_timestamp_pages_visit_every_row_once(spark):
    rows = [(i, f"o{i % 3}", t(1 + i // 4), "{}") for i in range(20)]
    rows += [(100, "o1", t(1), "{}")]  # a repeated export of one (update_ts, object_id) pair
    df = spark.createDataFrame(rows, "seq long, object_id string, update_ts timestamp_ntz, doc string")
    cursor, seen = (dt.datetime(2000, 1, 1), ""), []
    while True:
        page, nxt = timestamp_cursor_page(df, cursor[0], cursor[1], 2)
        if nxt is None:
            break
        seen += [r.seq for r in page.collect()]
        cursor = nxt
    assert sorted(seen) == sorted(r[0] for r in rows)


def test_constraints_report_each_broken_rule(spark):
    ranks = spark.createDataFrame(
        [(1, "ok", Decimal(0), Decimal(0)), (2, "neg", Decimal(-1), Decimal(0)), (3, "dup", Decimal(1), None),
         (3, "dup2", Decimal(1), Decimal(1))],
        "id long, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
    )
    rules = check_constraints(ranks, ["id"], ["bonus_percent", "min_payment_threshold"], ["bonus_percent", "min_payment_threshold"])
    assert sorted((r.name, r.rule) for r in rules.collect()) == sorted(
        [("neg", "negative"), ("dup", "null_value"), ("dup", "duplicate_key"), ("dup2", "duplicate_key")]
    )


def test_reward_can_be_negative(spark):
    report = spark.createDataFrame([(Decimal(100), Decimal(90))], "orders_total_sum decimal(29,5), orders_bonus_payment_sum decimal(29,5)")
    row = settlement_amounts(report).first()
    assert row.order_processing_fee == Decimal(25) and row.restaurant_reward_sum == Decimal(-15)


def test_scd2_history_in_many_ranges_and_two_batches(spark):
    rows = [("k", n, t(h), s) for s, (n, h) in enumerate(
        [("A", 1), ("B", 2), ("B", 3), ("A", 3), ("C", 1), ("D", 5), ("D", 6), ("E", 4), ("F", 7), ("F", 7), ("G", 7)], 1)]
    rows += [("j", "X", t(1), 20), ("j", "Y", t(1), 21), ("j", "Y", t(0), 22)]
    changes = spark.createDataFrame(rows, "k string, name string, ts timestamp_ntz, seq long")
    versions, newest, want_late = {}, {}, []
    for k, name, ts, seq in rows:
        if k in newest and ts < newest[k]:
            want_late.append(seq)
            continue
        newest[k] = ts
        own = versions.setdefault(k, [])
        if not own or own[-1][1] != name:
            if own:
                own[-1][3] = ts
            own.append([k, name, ts, dt.datetime(2099, 12, 31), seq])
    want = sorted(tuple(v) for own in versions.values() for v in own)

    def run(current, part):
        return scd2_merge(current, part, ["k"], ["name"], "ts", ["seq"], id_col="id", id_from_order=lambda o: o["seq"])

    def history(result):
        return sorted((r.k, r.name, r.valid_from, r.valid_to, r.id) for r in result.versions.collect())

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        once = run(None, changes)
        assert history(once) == want
        assert sorted(r.seq for r in once.late.collect()) == want_late
        state = run(None, changes.where("seq <= 4")).versions.checkpoint()
        assert history(run(state, changes)) == want
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_numbers_with_an_exponent_are_read_exactly(spark):
    texts = ['{"id": 1e2, "m": 1.2345e1, "s": "x,1e2,\\"y: 1e3"}', '{"id": 100, "m": 12.345, "s": "x,1e2,\\"y: 1e3"}']
    v = parse_payload(F.col("doc"))
    rows = spark.createDataFrame([(t,) for t in texts], "doc string").select(
        object_id(v, "$.id"), money_value(v, "$.m"), F.to_json(v)
    ).collect()
    assert rows[0] == rows[1]
    assert rows[0][:2] == ("100", Decimal("12.34500"))


@pytest.mark.parametrize("text", ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]', "[1]", "7", "", "{"])
def test_text_that_is_not_one_object_is_malformed(spark, text):
    row = spark.createDataFrame([(text, ' {"a": {"b": "~end~"}} ')], "bad string, good string")
    assert row.select(parse_payload(F.col("bad")).isNull(), F.to_json(parse_payload(F.col("good")))).first() == (True, '{"a":{"b":"~end~"}}')


def test_payloads_are_grouped_in_more_tasks_as_they_grow(spark, monkeypatch):
    changes = spark.range(2000).select(
        F.col("id").alias("seq"), (F.col("id") % 1000).cast("string").alias("object_id"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("update_ts"), F.format_string('{"n":%d}', F.col("id")).alias("doc"),
    )
    monkeypatch.setattr("ledgerloom.operators.keys.PAYLOADS_PER_TASK", 100)
    landed = envelope_from_changes(changes)
    assert landed.rdd.getNumPartitions() == 20
    rows = {r.object_id: (r.id, r.object_value) for r in landed.collect()}
    assert rows == {str(n): (n, f'{{"n":{n + 1000}}}') for n in range(1000)}
