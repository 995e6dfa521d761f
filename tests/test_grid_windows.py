"""The aligned grid and order windows against a pandas brute force over real tables."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import assert_same, spark_rows
from test_plans import exchanges, plan
from tickscope.operators.align import GRID_COLUMNS, aligned_grid, attach_factor, unscored_states
from tickscope.operators.orders import current_orders, order_windows, uncovered_orders, valid_orders
from tickscope.plans import study
from tickscope.sources.datasets import run_dir
from tickscope.sources.ticks import read_table


@pytest.fixture(scope="module")
def market(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    work = run_dir(spark, "grid-test")
    m = study.prepare_market(read_table(spark, d, "quote_ticks"), read_table(spark, d, "trade_ticks"), work)
    return d, m


def _pdf(df):
    p = df.toPandas()
    p["ts"] = pd.to_datetime(p["ts"], utc=True)
    return p


def test_grid_equals_reindex_and_ffill(spark, market):
    _, m = market
    src = _pdf(attach_factor(m.features, m.factors))
    want = []
    for (sym, ses), g in src.groupby(["symbol", "session"]):
        g = g.set_index("ts").sort_index()
        full = g.reindex(pd.date_range(g.index[0], g.index[-1], freq="1s"))
        full[GRID_COLUMNS] = full[GRID_COLUMNS].ffill()
        full = full.dropna(subset=["urgency_pca1"])
        full["symbol"], full["session"] = sym, ses
        want.append(full.rename_axis("ts").reset_index())
    want = pd.concat(want)[["symbol", "session", "ts", *GRID_COLUMNS]]
    got = _pdf(aligned_grid(m.states))
    assert len(got) == len(want)
    key = ["symbol", "session", "ts"]
    merged = got.merge(want, on=key, suffixes=("", "_w"))
    assert len(merged) == len(want)
    for c in GRID_COLUMNS:
        a, b = merged[c].to_numpy(dtype=float), merged[f"{c}_w"].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=0, atol=0), c


def test_states_alone_move_bars_once(spark, market):
    d, m = market
    alone = study.prepare_states(read_table(spark, d, "quote_ticks"), read_table(spark, d, "trade_ticks"), run_dir(spark, "states-test"))
    assert_same(spark_rows(alone), spark_rows(m.states), ["symbol", "session", "ts"])
    assert exchanges(plan(unscored_states(m.features))) == [["symbol", "session"]]


def test_windows_and_uncovered_match_brute_force(spark, market):
    d, m = market
    orders = valid_orders(current_orders(read_table(spark, d, "parent_orders")))
    o = orders.toPandas()
    o["start_ts"] = pd.to_datetime(o["start_ts"], utc=True)
    grid = _pdf(aligned_grid(m.states))
    by_series = {k: g.sort_values("ts").reset_index(drop=True) for k, g in grid.groupby(["symbol", "session"])}
    want_rows, want_uncovered = {}, {}
    for r in o.itertuples():
        g = by_series.get((r.symbol, r.session))
        avail = g[g["ts"] >= r.start_ts] if g is not None else grid.iloc[0:0]
        if len(avail) < r.horizon:
            want_uncovered[r.order_id] = len(avail)
        else:
            want_rows[r.order_id] = list(avail["ts"].iloc[: r.horizon])
    got_unc = {x.order_id: x.n_available for x in uncovered_orders(orders, m.states).collect()}
    assert got_unc == want_uncovered
    w = _pdf(order_windows(orders, m.states).select("order_id", "step", "ts"))
    got_rows = {k: list(g.sort_values("step")["ts"]) for k, g in w.groupby("order_id")}
    assert got_rows == want_rows
    assert all(list(g.sort_values("step")["step"]) == list(range(1, len(g) + 1)) for _, g in w.groupby("order_id"))
