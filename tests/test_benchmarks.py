"""Live quotes, trade impact, benchmark costs and volume schedules against pandas over the real tables, and by hand."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickscope import jobs
from tickscope.operators.benchmarks import multi_day_evaluation, vwap_schedule
from tickscope.operators.live_quotes import live_quotes
from tickscope.sources.ticks import read_table, with_series


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def quotes(spark, folder):
    """Two-sided quotes, the one that counts last."""
    q = with_series(read_table(spark, folder, "quote_ticks")).where("bid_price is not null and ask_price is not null").toPandas()
    q["mid"] = (q["bid_price"] + q["ask_price"]) / 2
    return q.sort_values(["timestamp", "local_timestamp", "bid_price", "ask_price"])


def as_of(rows, quotes, by, on):
    """``mid`` and ``quote_at`` of the latest quote not after ``on``; rows without a time are left out."""
    left = rows[rows[on].notna()].astype({on: "int64"}).sort_values(on, kind="stable")
    right = quotes.drop_duplicates([*by, "timestamp"], keep="last").rename(columns={"timestamp": "quote_at"})[[*by, "quote_at", "mid"]]
    return pd.merge_asof(left, right, left_on=on, right_on="quote_at", by=by)


def test_executions_meet_the_live_quote(spark, folder, quotes):
    got = jobs.execution_quality(spark, folder).toPandas().set_index("report_id").sort_index()
    reports = read_table(spark, folder, "execution_reports").toPandas().drop_duplicates("report_id")
    assert len(got) == len(reports)
    now = as_of(reports, quotes, ["exchange", "symbol"], "timestamp").set_index("report_id")
    then = as_of(reports, quotes, ["exchange", "symbol"], "sent_timestamp").set_index("report_id")
    np.testing.assert_allclose(got["slippage"], (now["price"] - now["mid"]).reindex(got.index), rtol=0, atol=1e-9)
    np.testing.assert_allclose(got["drift"], (now["mid"] - then["mid"]).reindex(got.index), rtol=0, atol=1e-9)


def test_trade_impact_matches_looking_up_each_trade(spark, folder, quotes):
    t = with_series(read_table(spark, folder, "trade_ticks").dropDuplicates()).where("side in ('buy', 'sell') and price is not null and amount > 0").toPandas()
    t["way"] = np.where(t["side"] == "buy", 1, -1)
    t["before"] = t["timestamp"] - 1
    t = as_of(t, quotes, ["exchange", "symbol"], "before").rename(columns={"mid": "mid_before"}).drop(columns="quote_at")
    t = t[t["mid_before"] > 0]
    t["after"] = t["timestamp"] + 30_000_000
    t = as_of(t, quotes, ["exchange", "symbol"], "after")
    t["impact"] = 1e4 * t["way"] * (t["mid"] - t["mid_before"]) / t["mid_before"]
    t["effective"] = 1e4 * t["way"] * (t["price"] - t["mid_before"]) / t["mid_before"]
    want = t.groupby(["symbol", "session"]).apply(lambda g: pd.Series({c: np.average(g[c], weights=g["amount"]) for c in ("impact", "effective")}), include_groups=False)
    got = jobs.trade_impact(spark, folder).where("horizon_s = 30").toPandas().set_index(["symbol", "session"]).reindex(want.index)
    np.testing.assert_allclose(got["impact_bps"], want["impact"], rtol=1e-7, atol=1e-7)
    np.testing.assert_allclose(got["effective_bps"], want["effective"], rtol=1e-7, atol=1e-7)


def test_order_costs_match_filtering_each_order(spark, folder, quotes):
    got = jobs.benchmark_costs(spark, folder).toPandas()
    orders = jobs.upsert_parent_orders(spark, folder).withColumn("at", F.unix_micros("start_ts")).toPandas().set_index("order_id")
    trades = with_series(read_table(spark, folder, "trade_ticks").dropDuplicates()).where("price is not null").toPandas()
    arrival = as_of(orders.reset_index(), quotes, ["symbol"], "at").set_index("order_id")["mid"]
    assert len(got) == jobs.execution_summary(spark, folder).count() > 0
    for r in got.itertuples():
        o = orders.loc[r.order_id]
        market = trades[(trades["symbol"] == o["symbol"]) & (trades["timestamp"] >= o["at"]) & (trades["timestamp"] < o["at"] + o["horizon"] * 1_000_000)]
        assert r.market_volume == pytest.approx(market["amount"].sum())
        if r.market_volume > 0:
            assert r.market_vwap == pytest.approx((market["price"] * market["amount"]).sum() / market["amount"].sum())
        assert r.arrival_mid == pytest.approx(arrival[r.order_id], nan_ok=True)


def test_old_quotes_stay_live_across_hours(spark):
    quote = "source_file string, exchange string, symbol string, timestamp long, local_timestamp long, ask_price double, bid_price double"
    q = spark.createDataFrame([("f", "v", "S", 10, 1, 3.0, 1.0), ("f", "v", "S", 10, 2, 5.0, 1.0), ("f", "v", "S", 20, 2, None, 1.0)], quote)
    moments = spark.createDataFrame([("v", "S", t) for t in (9, 10, 25, 90_000_000_000, None)] + [("w", "S", 50)], "exchange string, symbol string, at long")
    got = {(r.exchange, r.at): r.live and r.live.ask_price for r in live_quotes(moments, q).collect()}
    assert got == {("v", 9): None, ("v", 10): 5.0, ("v", 25): 5.0, ("v", 90_000_000_000): 5.0, ("v", None): None, ("w", 50): None}


def test_schedule_follows_earlier_days_only(spark):
    day, start = dt.date(2026, 3, 3), dt.datetime(2026, 3, 3, 0, 0, 58)
    orders = spark.createDataFrame([(1, "S", day, start, 8.0, 4), (2, "T", day, start, 8.0, 4)], "order_id long, symbol string, session date, start_ts timestamp, order_qty double, horizon int")
    bars = [("S", d, dt.datetime(2026, 3, d.day, 0, m), v) for d, m, v in ((dt.date(2026, 3, 2), 0, 1.0), (dt.date(2026, 3, 2), 1, 3.0), (day, 1, 99.0))]
    got = vwap_schedule(orders, spark.createDataFrame(bars, "symbol string, session date, ts timestamp, vol_1s double")).orderBy("order_id", "step").collect()
    assert [r.target_qty for r in got] == [1.0, 2.0, 5.0, 8.0, 2.0, 4.0, 6.0, 8.0]


def test_evaluation_over_days(spark):
    rows = [(1, "baseline", 1.0, 100.0), (1, "factor", 0.5, 100.0), (2, "baseline", 1.0, 100.0), (2, "factor", 2.5, 100.0), (3, "factor", 1.0, 100.0)]
    summary = spark.createDataFrame(rows, "order_id long, mode string, slippage_vs_mid double, vwap_mid double")
    orders = spark.createDataFrame([(i, dt.date(2026, 3, i)) for i in (1, 2, 3)], "order_id long, session date")
    got = {r.session: r for r in multi_day_evaluation(summary, orders).collect()}
    assert set(got) == {dt.date(2026, 3, 1), dt.date(2026, 3, 2), None}
    assert (got[None].n_orders, got[None].diff_bps, got[None].std_error, got[None].cheaper_share) == (2, 50.0, 100.0, 0.5)
    assert got[dt.date(2026, 3, 1)].std_error is None
