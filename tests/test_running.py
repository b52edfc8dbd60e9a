"""Running values and lookups, cut into many ranges so that keys cross their borders."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.intervals import value_intervals
from ledgerloom.operators.lookups import lookup_in_force
from ledgerloom.operators.running import in_ranges, numbered, with_earlier_max


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Keep small partitions apart, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _rows():
    pick = random.Random(7)
    return [(pick.choice([None, 1, 1, 1, 1, 1, 2, 3]), i, pick.choice([None, pick.randrange(1000)])) for i in range(2000)]


def test_a_hot_key_is_spread_over_ranges(spark):
    df = spark.createDataFrame(_rows(), "k int, o int, v int")
    assert in_ranges(df, ["k", "o"]).where("k = 1").select("_range").distinct().count() > 2


@pytest.mark.parametrize("keys", [["k"], []])
def test_earlier_maximum(spark, keys):
    rows, best = _rows(), {}
    got = {r.o: r.m for r in with_earlier_max(spark.createDataFrame(rows, "k int, o int, v int"), keys, ["o"], F.col("v"), "m").collect()}
    for k, o, v in rows:
        key = k if keys else "all"
        assert got[o] == best.get(key), (k, o)
        if v is not None:
            best[key] = max(v, best.get(key, v))
    assert len(got) == len(rows)


def test_numbering_and_empty_tables(spark):
    df = spark.createDataFrame([(i * 7919 % 1000, str(i)) for i in range(1000)], "a int, b string")
    assert all(r.n == r.a + 1 for r in numbered(df, ["a", "b"], "n").collect())
    assert numbered(df.limit(0), ["a"], "n").count() == 0
    assert with_earlier_max(df.limit(0), ["a"], ["b"], F.col("a"), "m").count() == 0


def test_event_in_force_with_ties_hot_key_and_no_event(spark):
    pick = random.Random(3)
    events = [(pick.choice([1, 1, 1, 2]), pick.randrange(500), i, f"r{i}") for i in range(800)] + [(1, None, 900, "never")]
    asked = [(i, pick.choice([1, 1, 1, 2, 4, None]), pick.choice([None, pick.randrange(-5, 520)])) for i in range(1500)]
    got = lookup_in_force(
        spark.createDataFrame(asked, "row int, user int, at int"),
        spark.createDataFrame(events, "user int, since int, id int, name string"),
        ["user"], at="at", since="since", tie="id", columns={"name": "name"},
    ).collect()
    want = {}
    for row, user, at in asked:
        known = [(s, i, n) for u, s, i, n in events if u == user and s is not None and at is not None and s <= at]
        want[row] = max(known)[2] if known else None
    assert {r.row: r.name for r in got} == want


def test_value_intervals_join_equal_neighbours(spark):
    def day(n):
        return dt.datetime(2025, 1, n)

    versions = [
        ("a", 5, "x", day(1), day(2)), ("a", 5, "renamed", day(2), day(3)), ("a", 6, "x", day(3), day(3)),
        ("a", 5, "x", day(3), day(4)), ("a", 7, "x", day(4), day(5)), ("a", 5, "y", day(5), day(9)),
        ("b", None, "z", day(1), day(2)), ("b", None, "z", day(2), day(3)), ("b", 1, "z", day(3), day(4)),
    ]
    df = spark.createDataFrame(versions, "k string, v int, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {(r.k, r.valid_from.day): (r.valid_to.day, r.v, r.previous, r.name) for r in value_intervals(df, "k", "v", ["name"]).collect()}
    assert got == {
        ("a", 1): (4, 5, None, "x"), ("a", 4): (5, 7, 5, "x"), ("a", 5): (9, 5, 7, "y"),
        ("b", 1): (3, None, None, "z"), ("b", 3): (4, 1, None, "z"),
    }
