"""Interval sums equal adding up the events of each interval."""

import random

from tickscope.operators.totals import STRETCH_US, interval_sums


def test_interval_sums_equal_brute_force(spark):
    pick = random.Random(2)
    at = lambda: pick.choice([pick.randrange(-3 * STRETCH_US, 9 * STRETCH_US), pick.randrange(9) * STRETCH_US])
    events = [(pick.choice("ab"), at(), pick.choice([0.1, 1e9, 3.25, None, float("nan")])) for _ in range(800)]
    events += events[:50]  # repeated rows count each
    intervals = [(i, pick.choice("abc"), at(), at()) for i in range(200)] + [(900, "a", 0, 0), (901, None, 0, 5), (902, "a", None, 5), (903, "a", events[0][1], events[0][1] + 1)]
    sums = interval_sums(
        spark.createDataFrame(intervals, "order_id long, symbol string, since long, until long"),
        spark.createDataFrame(events, "symbol string, at long, volume double"), ["symbol"], ["volume"], "order_id",
    )
    got = {r.order_id: r.volume for r in sums.collect()}
    assert len(got) == len(intervals) and got[902] is None
    for i, symbol, since, until in intervals:
        if since is not None:
            want = sum(v for s, t, v in events if s == symbol and since <= t < until and v is not None and v == v)
            assert abs((got[i] or 0) - want) <= 1e-6, (i, got[i], want)


def test_no_events(spark):
    intervals = spark.createDataFrame([(1, "a", 0, 9)], "order_id long, symbol string, since long, until long")
    events = spark.createDataFrame([], "symbol string, at long, volume double")
    assert [tuple(r) for r in interval_sums(intervals, events, ["symbol"], ["volume"], "order_id").collect()] == [(1, 0.0)]
