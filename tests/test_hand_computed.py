"""Orders, recorded fills, reports and audits on rows small enough to work out by hand."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from test_operators import T0, TFILE, TRADE_SCHEMA, quotes, trades
from tickscope.operators import costs, fills, quality
from tickscope.operators.align import gap_report
from tickscope.operators.bars import trade_bars
from tickscope.operators.factor import factor_report
from tickscope.operators.orders import current_orders, merge_order_revisions, order_rule_failures, with_passive_draws
from tickscope.operators.stats import first_rows

NOON = dt.datetime(2026, 3, 2, 12)
ORDER = "order_id long, revision int, symbol string, session date, side string, start_ts timestamp, order_qty double, horizon int, updated_at timestamp"


def order(i, revision=1, side="BUY", qty=10.0, horizon=2, minute=0):
    return (i, revision, "S", NOON.date(), side, NOON, qty, horizon, NOON + dt.timedelta(minutes=minute))


def log(spark, rows, qty=10.0, horizon=2):
    """rows: (order, seq, action, quantity, price); mid 100, bid 99, ask 101."""
    data = [(i * 10 + s, i, "live", min(s, horizon) if horizon else s, s, NOON + dt.timedelta(seconds=s), a, q, p, 100.0, 99.0, 101.0, 0.5, 0.5, qty, horizon) for i, s, a, q, p in rows]
    return spark.createDataFrame(
        data,
        "fill_id long, order_id long, mode string, step int, log_seq int, ts timestamp, action string, exec_qty double, exec_px double, "
        "mid double, best_bid double, best_ask double, urgency double, p_fill_passive double, order_qty double, horizon int",
    )


def test_latest_revision_wins_in_any_order(spark):
    revisions = [order(1), order(1, 2, qty=5.0), order(1, 2, qty=7.0, minute=9), order(2), order(2)]
    found = {(r.order_id, r.order_qty) for r in current_orders(spark.createDataFrame(revisions, ORDER)).collect()}
    assert found == {(1, 7.0), (2, 10.0)}
    first, rest = spark.createDataFrame(revisions[2:], ORDER), spark.createDataFrame(revisions[:2], ORDER)
    assert {(r.order_id, r.order_qty) for r in merge_order_revisions(current_orders(first), rest).collect()} == found


def test_orders_fail_by_rule(spark):
    rows = [order(1, side="\tbuy \n"), order(2, side="SELL", qty=None), order(3, horizon=0), order(4, qty=-1.0)]
    assert sorted(tuple(r) for r in order_rule_failures(spark.createDataFrame(rows, ORDER)).collect()) == [(2, "quantity"), (2, "side"), (3, "horizon"), (4, "quantity")]


def test_progress_against_a_straight_schedule(spark):
    rows = [(1, 1, "cross", 3.0, 101.0), (1, 2, "passive_no_fill", 0.0, None), (1, 3, "final_cross", 7.0, 101.0)]
    progress = costs.schedule_progress(log(spark, rows)).orderBy("log_seq").collect()
    assert [(r.cum_qty, r.target_qty, r.behind) for r in progress] == [(3.0, 5.0, 2.0), (3.0, 10.0, 7.0), (10.0, 10.0, 0.0)]
    assert [r.log_seq for r in costs.first_horizon(log(spark, rows)).orderBy("log_seq").collect()] == [1, 2]
    assert [r.log_seq for r in costs.aggressive_fills(log(spark, rows)).orderBy("log_seq").collect()] == [1, 3]
    assert [r.slippage for r in costs.fill_slippage(log(spark, rows)).orderBy("log_seq").collect()] == [1.0, None, 1.0]


def test_an_order_without_horizon_has_no_target(spark):
    assert costs.schedule_progress(log(spark, [(1, 1, "cross", 3.0, 101.0)], horizon=0)).first().target_qty is None


def test_short_logs_are_completed_at_the_last_ask(spark):
    rows = [(1, 1, "cross", 3.0, 101.0), (1, 2, "passive_fill", 3.0, 99.0), (2, 1, "cross", 10.0, 101.0)]
    r = costs.complete_residual(log(spark, rows)).collect()
    assert [(x.order_id, x.log_seq, x.exec_qty, x.exec_px) for x in r] == [(1, 3, 4.0, 101.0)]


def test_resent_fills_count_once_and_bad_ones_are_set_aside(spark):
    good = log(spark, [(1, 1, "cross", 3.0, 101.0), (1, 1, "cross", 3.0, 101.0), (9, 1, "cross", 1.0, 101.0)]).drop("order_qty", "horizon")
    checked = fills.check_fills(good, spark.createDataFrame([order(1)], ORDER))
    assert [r.order_id for r in fills.valid_fills(checked).collect()] == [1]
    assert [r.order_id for r in fills.quarantined_fills(checked).collect()] == [9]


def test_policies_are_compared_by_order_and_regime(spark):
    summary = spark.createDataFrame([(1, "baseline", 0.5, 3), (1, "factor", 0.2, 1), (2, "factor", 1.0, 1)], "order_id long, mode string, slippage_vs_mid double, cross_events long")
    r = costs.policy_comparison(summary).collect()
    assert [(x.order_id, round(x.slippage_diff, 9), x.cross_events_baseline, x.cross_events_factor) for x in r] == [(1, -0.3, 3, 1)]
    rows = log(spark, [(1, 1, "cross", 3.0, 101.0), (1, 2, "passive_fill", 1.0, 99.0), (1, 3, "passive_no_fill", 0.0, None)])
    by = {r.regime: r for r in costs.cost_by_regime(rows.withColumn("regime", F.when(F.col("log_seq") < 3, "high").otherwise("low"))).collect()}
    assert (by["high"].n_steps, by["high"].n_cross, by["high"].exec_qty_sum, by["high"].slippage) == (2, 1, 4.0, 0.5)
    assert (by["low"].exec_qty_sum, by["low"].slippage) == (0.0, None)


def test_draws_come_from_the_digest(spark):
    u = int(hashlib.md5(b"0:7:3").hexdigest()[:8], 16) / 2**32
    rows = [(7, 3, u), (7, 3, u + 1e-9), (7, 3, None)]
    got = with_passive_draws(spark.createDataFrame(rows, "order_id long, step int, p_fill_passive double")).collect()
    assert [(r.u, r.passive_ok) for r in got] == [(u, False), (u, True), (u, False)]


def test_gaps_and_first_rows(spark):
    rows = spark.createDataFrame([("S", NOON.date(), NOON + dt.timedelta(seconds=s)) for s in (0, 1, 5)], "symbol string, session date, ts timestamp")
    r = gap_report(rows).first()
    assert (r.n_feature_rows, r.n_grid_rows, r.n_gap_rows) == (3, 6, 3)
    assert [(x.bar_rank, x.ts.second) for x in first_rows(rows, 2, ["symbol", "session"]).orderBy("ts").collect()] == [(1, 0), (2, 1)]


def test_loadings_are_ranked_by_size_then_name(spark):
    rows = [("S", NOON.date(), f, x, 0.5) for f, x in (("b", -0.5), ("a", 0.5), ("c", 0.9))]
    model = spark.createDataFrame(rows, "symbol string, session date, feature string, loading double, explained_ratio double")
    assert {r.feature: r.loading_rank for r in factor_report(model, ["symbol", "session"]).collect()} == {"c": 1, "a": 2, "b": 3}


def test_audits_count_what_is_odd(spark):
    q = quotes(spark, [(0, 99, 101, 1, 1), (0, 99, 101, 1, 1), (1, 102, 101, 0, 1), (2, None, 101, None, 1)])
    t = trades(spark, [(0, "buy", 100, 1), (1, "BUY", 100, 0), (2, "unknown", 100, 1)])
    late = q.withColumn("local_timestamp", F.col("timestamp") + F.when(F.col("timestamp") == T0 + 2, 60_000_001).otherwise(60_000_000))
    assert [(r.feed, r.n_late) for r in quality.late_ticks(late, t).collect() if r.n_late] == [("quotes", 1)]
    report = {r.feed: r.asDict() for r in quality.tick_quality_report(q, t).collect()}
    assert (report["quotes"]["n_rows"], report["quotes"]["n_crossed"]) == (4, 1)
    audit = {r.asDict()["symbol"]: r.asDict() for r in quality.trade_side_audit(t).collect()}
    assert list(audit) == ["TEST-PERP"]


def test_resent_trades_count_once_in_bars_of_any_width(spark):
    row = (TFILE, "v", "S", T0, T0, "a", "buy", 10.0, 2.0)
    later = (TFILE, "v", "S", T0 + 3_000_000_000, T0, "b", "sell", 20.0, 2.0)
    ticks = spark.createDataFrame([row, row, later], TRADE_SCHEMA)
    bar = trade_bars(ticks, 3600).first()
    assert (bar.n_trades, bar.vol_1s, bar.signed_vol_1s, bar.vwap_1s) == (2, 4.0, 0.0, 15.0)
    plan = trade_bars(ticks, 3600)._jdf.queryExecution().executedPlan().toString()
    by_bar = plan.index("Exchange hashpartitioning(symbol")
    assert "partial_sum" in plan[by_bar:].split("Exchange", 2)[1]  # what moves by series and bar is summed up already


def test_hours_are_utc_in_any_session(spark):
    from tickscope.operators.features import spread_profile

    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("select 'S' symbol, date'2026-03-02' session, timestamp_seconds(9 * 3600) ts, 1d spread, 0d book_imbalance, 0d vol_1s")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spread_profile(rows).first().hour == 9
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
