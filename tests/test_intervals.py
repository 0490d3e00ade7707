"""Joins on time against nested loops over small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from panelspark.operators.intervals import events_within, latest_before
from panelspark.plans import holdings


def day(n):
    return dt.date(2000, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_before_equals_a_search(spark, seed):
    rng = random.Random(seed)
    keys = ["hot"] * 20 + ["a", "b", "c", None]  # one key holds most rows
    draw = lambda n: [(rng.choice(keys), day(rng.randrange(4000)) if rng.random() < 0.97 else None, 1) for _ in range(n)]
    events, moments = draw(900) + [("z", day(5), 1)], draw(700) + [("y", day(9), 1), ("z", day(4), 1), ("z", day(5), 1)]
    schema = "key string, at date, value int"
    got = {tuple(r) for r in latest_before(spark.createDataFrame(moments, schema).repartition(5), spark.createDataFrame(events, schema),
                                           ["key"], "at").collect()}
    want = {(k, t, max((e for j, e, _ in events if j == k and e is not None and e <= t), default=None))
            for k, t, _ in moments if k is not None and t is not None}
    assert got == want


def test_events_within_equals_a_nested_loop(spark):
    rng = random.Random(3)
    events = [(rng.choice("aab"), day(rng.randrange(-400, 4000)), i) for i in range(500)] + [("a", None, -1), (None, day(3), -2)]
    intervals = []
    for i in range(120):
        begin = rng.randrange(-300, 4000)
        intervals.append((rng.choice("ab"), day(begin), day(begin + rng.choice([-5, 0, 1, 6, 30, 365, 3000])), i))
    intervals += [("a", None, day(3), 900), intervals[0]]
    got = events_within(spark.createDataFrame(events, "key string, at date, event int"),
                        spark.createDataFrame(intervals, "key string, start date, stop date, number int"), ["key"], "at", "start", "stop")
    want = [(e, n) for k, t, e in events for j, a, b, n in intervals if k == j and t and a and a <= t <= b]
    assert sorted((r.event, r.number) for r in got.collect()) == sorted(want)
    assert got.where("event < 0").count() == 0


def test_holdings_at_irregular_days(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["A", "B", "C"]), rng.choice(["A", "B", "C"]),
             dt.datetime.combine(day(rng.randrange(900)), dt.time(rng.randrange(24))) if i % 9 else None, float(i) if i % 5 else None)
            for i in range(200)]
    canonical = spark.createDataFrame(rows, "instrument string, isin string, holdings_date timestamp_ntz, shares_held double")
    universe = spark.createDataFrame([("A", 0), ("B", 1)], "isin string, first_row long")
    days = [day(n) for n in (-3, 0, 17, 400, 401, 5000)] + holdings.month_ends(2000, 2001)
    want = set()
    for isin in "ABC":
        own = [(t.date(), s) for i, j, t, s in rows if i != "C" and j == isin and t]
        for d in days:
            if last := max((t for t, _ in own if t <= d), default=None):
                held = [s for t, s in own if t == last]
                want.add((d, isin, last, sum(s or 0.0 for s in held), len(held)))
    assert {tuple(r) for r in holdings.holdings_at(canonical, universe, days).collect()} == want
