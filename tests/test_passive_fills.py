"""Queue fills by hand; learned fill probabilities by their held-out loss."""

import datetime as dt
import os

import numpy as np
import pytest

from test_operators import T0, TFILE, TRADE_SCHEMA
from tickscope import jobs
from tickscope.operators.passive_fills import predict_fills, queue_fills


def test_sells_at_the_bid_use_up_the_queue_first(spark):
    at = dt.datetime(2019, 11, 1, 0, 0, 58)
    rows = [(1, s, "S", at + dt.timedelta(seconds=s - 1), bid, size, 10.0, 2) for s, bid, size in ((1, 99.0, 4.0), (2, None, 4.0))]
    windows = spark.createDataFrame(rows, "order_id long, step int, symbol string, ts timestamp, best_bid double, best_bid_sz double, order_qty double, horizon int")
    sells = [(58, 99.0, 50.0, "sell"), (59, 99.0, 3.0, "sell"), (61, 98.0, 3.0, "sell"), (61, 100.0, 50.0, "sell"), (62, 99.0, 50.0, "buy"), (69, 99.0, 50.0, "sell")]
    trades = spark.createDataFrame([(TFILE, "v", "S", T0 + s * 1_000_000, 0, str(i), side, px, q) for i, (s, px, q, side) in enumerate(sells)], TRADE_SCHEMA)
    got = queue_fills(windows, trades, wait_seconds=10).orderBy("step").collect()
    assert [(r.slice_qty, r.sold_qty, r.fill_qty) for r in got] == [(5.0, 6.0, 2.0), (5.0, 0.0, None)]
    assert queue_fills(windows, trades, wait_seconds=11).orderBy("step").first().fill_qty == 5.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_learned_probabilities_are_no_worse_than_the_base_rate(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    got = jobs.fit_fill_model(spark, sf_dir).toPandas()
    known = jobs.load_fills(spark, sf_dir).where("action in ('passive_fill', 'passive_no_fill')").toPandas()
    rate = np.clip((known[known["fill_id"] % 5 != 0]["action"] == "passive_fill").mean(), 0.001, 0.999)
    assert set(got["fill_id"]) == set(known[known["fill_id"] % 5 == 0]["fill_id"]) and len(got) == got["fill_id"].nunique()
    loss = lambda p: -np.mean(np.where(got["filled"] == 1, np.log(p), np.log(1 - p)))
    assert loss(got["p_fill"]) <= loss(rate) + 1 / np.sqrt(len(got))


def test_nothing_learned_means_even_odds(spark):
    rows = spark.createDataFrame([(1, 1, "live", 0)], "fill_id long, order_id long, mode string, filled int")
    assert predict_fills(rows, None).first().p_fill == 0.5
