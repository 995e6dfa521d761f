"""Runnable jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` holds the raw tables as Parquet (``quote_ticks``, ``trade_ticks``,
``parent_orders``, ``child_fills``, ``exec_policies``). Jobs that publish
tables write them under a fresh folder in the shared ``spark.checkpoint.dir``
and return a scan of what they wrote, so the caller's action reads a short,
already-computed lineage. Every job reads its whole input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.operators import benchmarks, costs, fills as fill_ops, live_quotes, orders as order_ops, passive_fills, quality, replay as replay_ops, walk_forward
from tickscope.operators.align import aligned_grid as aligned_grid_op
from tickscope.operators.align import gap_report as gap_report_op
from tickscope.operators.align import market_states
from tickscope.operators.bars import quote_bars as quote_bars_op
from tickscope.operators.bars import trade_bars as trade_bars_op
from tickscope.operators.factor import FACTOR_INPUTS, complete_rows, standardize
from tickscope.operators.factor import factor_report as factor_report_op
from tickscope.operators.factor import factor_stability as factor_stability_op
from tickscope.operators.features import spread_profile as spread_profile_op
from tickscope.operators.stats import approx_group_quantiles, first_rows, group_quantiles
from tickscope.plans import database as market_db
from tickscope.plans import incremental, ingest, market_tables, study
from tickscope.plans.market import build_features as build_features_plan
from tickscope.sources.datasets import run_dir, stage, write_dataset, write_report
from tickscope.sources.named import current, publish, publish_sessions
from tickscope.sources.ticks import read_table

KEYS = ["symbol", "session"]
# Session setting: the folder that update_market_tables keeps, for order jobs to read instead of ticks.
MARKET_TABLES = "tickscope.market.tables"
MODEL_COLUMNS = ["symbol", "session", "feature", "mean", "scale", "loading", "explained_ratio", "n_rows"]


def _ticks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "quote_ticks"), read_table(spark, data_dir, "trade_ticks")


def _features(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    q, t = _ticks(spark, data_dir)
    return stage(build_features_plan(q, t, 1), f"{work}/features", ["session"])


def _states(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    """The job's folder and the market states, from lasting market tables where the session names them."""
    work = run_dir(spark, job)
    tables = spark.conf.get(MARKET_TABLES, None)
    if tables:
        return work, stage(market_states(*market_tables.published(spark, tables)), f"{work}/states", ["session"])
    return work, study.prepare_states(*_ticks(spark, data_dir), work)


def _slices(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    work, states = _states(spark, data_dir, job)
    return work, study.prepare_slices(read_table(spark, data_dir, "parent_orders"), states, work)


def _replay(spark: SparkSession, data_dir: str, job: str, columns: list[str]) -> tuple[str, DataFrame]:
    """The job's folder and ``columns`` of the fill logs of every order and policy, for a single reader: they are not written."""
    work, slices = _slices(spark, data_dir, job)
    return work, replay_ops.replay_orders(slices, read_table(spark, data_dir, "exec_policies"), columns)


def _replay_summary(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    """The job's folder and the cost summary of every order and policy, written there."""
    work, fills = _replay(spark, data_dir, job, costs.SUMMARY_INPUTS)
    return work, stage(costs.execution_summary(fills), f"{work}/summary")


def _recorded_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct recorded fills with their current order's quantity and horizon."""
    parents = read_table(spark, data_dir, "parent_orders")
    checked = fill_ops.check_fills(read_table(spark, data_dir, "child_fills"), parents)
    return fill_ops.with_order_terms(fill_ops.valid_fills(checked), order_ops.current_orders(parents))


# ---------------------------------------------------------------- market data


def _published(rows: DataFrame, job: str, table: str | None) -> DataFrame:
    """``rows`` as the new contents of the named ``table``, or in a folder of the job's own without one."""
    return publish_sessions(rows, table) if table else stage(rows, f"{run_dir(rows.sparkSession, job)}/{job}", ["session"])


def quote_bars(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One-second quote bars per symbol and session; replaces the quote bars ``table`` (a name in the catalog)."""
    return _published(quote_bars_op(read_table(spark, data_dir, "quote_ticks"), 1), "quote_bars", table)


def trade_bars(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One-second trade bars per symbol and session; replaces the trade bars ``table`` (a name in the catalog)."""
    return _published(trade_bars_op(read_table(spark, data_dir, "trade_ticks"), 1), "trade_bars", table)


def build_features(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The one-second feature table, partitioned by session; replaces ``table`` (a name in the catalog)."""
    return _published(build_features_plan(*_ticks(spark, data_dir), 1), "features", table)


def features_60s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table on 60-second bars (column names unchanged)."""
    q, t = _ticks(spark, data_dir)
    return build_features_plan(q, t, 60)


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table on one-hour bars, each symbol one series across all days."""
    q, t = _ticks(spark, data_dir)
    return build_features_plan(q, t, 3600, keys=("symbol",))


def spread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and UTC hour of day: bars, median and mean spread, book imbalance and volume."""
    q, t = _ticks(spark, data_dir)
    return spread_profile_op(build_features_plan(q, t, 1))


def first_bars(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` one-second quote bars of every series, ranked from 1."""
    bars = quote_bars_op(read_table(spark, data_dir, "quote_ticks"), 1)
    top = first_rows(bars, n, KEYS)
    return top.select(*KEYS, "ts", "bar_rank", "mid", "spread", "best_bid", "best_ask", "best_bid_sz", "best_ask_sz")


def volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5th and 95th percentiles of trailing 60-row volume per series."""
    q, t = _ticks(spark, data_dir)
    return group_quantiles(build_features_plan(q, t, 1), "vol_60s", [0.05, 0.95], KEYS, ["p05", "p95"])


def approx_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 5th and 95th percentiles of trailing 60-row volume per series."""
    q, t = _ticks(spark, data_dir)
    return approx_group_quantiles(build_features_plan(q, t, 1), "vol_60s", [0.05, 0.95], KEYS, ["p05", "p95"])


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the empty seconds the aligned grid inserts between the first and last bar."""
    q, t = _ticks(spark, data_dir)
    return gap_report_op(build_features_plan(q, t, 1))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and raw file: repeats, missing symbols and prices, crossed books, bad prices, zero sizes."""
    q, t = _ticks(spark, data_dir)
    return quality.tick_quality_report(q, t)


def late_ticks(spark: SparkSession, data_dir: str, max_lag_us: int = 60_000_000) -> DataFrame:
    """Per feed and series, ticks that arrived more than ``max_lag_us`` after their exchange time."""
    q, t = _ticks(spark, data_dir)
    return quality.late_ticks(q, t, max_lag_us)


def trade_side_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, distinct trades by side label and how many are signed as sells."""
    return quality.trade_side_audit(read_table(spark, data_dir, "trade_ticks"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per series at each stage from raw ticks to factor inputs."""
    from tickscope.operators.features import features as features_op
    from tickscope.operators.ticks import distinct_trades
    from tickscope.sources.ticks import with_series

    work = run_dir(spark, "stage_counts")
    q, t = _ticks(spark, data_dir)
    qb = stage(quote_bars_op(q, 1), f"{work}/quote_bars", ["session"])
    tb = stage(trade_bars_op(t, 1), f"{work}/trade_bars", ["session"])
    feats = features_op(qb, tb)
    parts = [
        quality.series_counts(with_series(q), "quotes"),
        quality.series_counts(with_series(distinct_trades(t)), "trades"),
        quality.series_counts(qb, "quote_bars"),
        quality.series_counts(tb, "trade_bars"),
        quality.series_counts(feats, "features"),
        quality.series_counts(complete_rows(feats, FACTOR_INPUTS), "factor_inputs"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n_rows") > 0)


# ---------------------------------------------------------------- ingest and maintenance


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise raw quote ticks into the quotes table, partitioned by session."""
    return ingest.ingest_quotes(read_table(spark, data_dir, "quote_ticks"), f"{run_dir(spark, 'ingest_quotes')}/quotes")


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise distinct raw trade ticks into the trades table, partitioned by session."""
    return ingest.ingest_trades(read_table(spark, data_dir, "trade_ticks"), f"{run_dir(spark, 'ingest_trades')}/trades")


def _last_session_start_us(quote_ticks: DataFrame) -> int:
    """Start (UTC midnight, epoch µs) of the latest session in the quote ticks."""
    from tickscope.functions.columns import MICROS_PER_DAY

    latest = quote_ticks.agg(F.max("timestamp")).first()[0]
    return int(latest) - int(latest) % MICROS_PER_DAY


def merge_late_ticks(spark: SparkSession, data_dir: str, cutoff_us: int | None = None) -> DataFrame:
    """Build bars from ticks that arrived by ``cutoff_us`` and upsert the later ones.

    Without a cutoff, the start of the latest session is used: earlier days
    are built first and the last day, with every straggler of earlier days,
    arrives as late ticks.
    """
    q, t = _ticks(spark, data_dir)
    cutoff = _last_session_start_us(q) if cutoff_us is None else int(cutoff_us)
    return incremental.merge_late_ticks(q, t, cutoff, run_dir(spark, "merge_late_ticks"))


def rebuild_session(spark: SparkSession, data_dir: str, session_date=None, table: str | None = None) -> DataFrame:
    """Recompute one session's features from its ticks and replace only that session in the features ``table``.

    ``table`` is a name in the catalog, as ``build_features`` leaves it; without one, a table of this session
    alone is begun. Without a date, the latest session is rebuilt.
    """
    q, t = _ticks(spark, data_dir)
    if session_date is None:
        session_date = dt.date(1970, 1, 1) + dt.timedelta(microseconds=_last_session_start_us(q))
    features = incremental.session_features(q, t, session_date)
    if table is None:
        return stage(features, f"{run_dir(spark, 'rebuild_session')}/features", ["session"])
    return publish_sessions(features, table, only=str(session_date)).where(F.col("session") == F.to_date(F.lit(str(session_date))))


def update_market_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add every session's ticks to the lasting market tables below ``target``; returns the scored features."""
    rows = market_tables.update_all(*_ticks(spark, data_dir), target or run_dir(spark, "market_tables"))
    return rows.select(
        *KEYS, "ts", "mid", "best_bid", "best_ask", "best_bid_sz", "best_ask_sz", *FACTOR_INPUTS, "urgency_pca1"
    )


def market_database(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load all ticks and every derived table into one database, to be queried by name; returns what it holds."""
    name = market_db.load_market(*_ticks(spark, data_dir), database)
    return market_db.describe_market(spark.newSession(), name)


# ---------------------------------------------------------------- factor


def fit_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the first-principal-component model of the five factor inputs (model table)."""
    work = run_dir(spark, "fit_factor")
    wide = study.fit_model(_features(spark, data_dir, work), work)
    return stage(study.model_table(wide), f"{work}/model_table")


def build_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete feature row scored with its series' urgency factor (factors table)."""
    work = run_dir(spark, "build_factor")
    feats = _features(spark, data_dir, work)
    return study.score(feats, study.fit_model(feats, work), work)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series z-scores of the five factor inputs over complete feature rows."""
    q, t = _ticks(spark, data_dir)
    rows = complete_rows(build_features_plan(q, t, 1).select(*KEYS, "ts", *FACTOR_INPUTS))
    z = standardize(rows, KEYS)
    return z.select(*KEYS, "ts", *[f"z_{c}" for c in FACTOR_INPUTS])


def factor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, explained variance and loadings ranked by magnitude."""
    work = run_dir(spark, "factor_report")
    wide = study.fit_model(_features(spark, data_dir, work), work)
    return factor_report_op(study.model_table(wide), KEYS)


def factor_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """One urgency factor per symbol over all its sessions pooled."""
    work = run_dir(spark, "factor_by_symbol")
    wide = study.fit_model(_features(spark, data_dir, work), work, keys=["symbol"])
    return study.model_table(wide, ["symbol"])


def factor_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and session, the factor's change from the symbol's previous fitted session."""
    work = run_dir(spark, "factor_stability")
    return factor_stability_op(study.fit_model(_features(spark, data_dir, work), work))


def walk_forward_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and session, whether urgency by a factor of earlier sessions foretells volatility and spread."""
    work = run_dir(spark, "walk_forward_factor")
    rows = stage(walk_forward.rows_with_outlook(_features(spark, data_dir, work)), f"{work}/rows", ["session"])
    return walk_forward.urgency_outlook(rows, stage(walk_forward.earlier_factors(rows), f"{work}/factors"))


def factor_60s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The urgency factor fitted on 60-second feature bars."""
    work = run_dir(spark, "factor_60s")
    q, t = _ticks(spark, data_dir)
    feats = stage(build_features_plan(q, t, 60), f"{work}/features_60s", ["session"])
    return study.model_table(study.fit_model(feats, work))


# ---------------------------------------------------------------- orders


def upsert_parent_orders(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge order revisions into the current orders ``table`` (a name in the catalog); the highest revision wins.

    Without a name, a table of these revisions alone is begun.
    """
    revisions = read_table(spark, data_dir, "parent_orders").select(*order_ops.ORDER_COLUMNS)
    if table is None:
        return stage(order_ops.current_orders(revisions), f"{run_dir(spark, 'upsert_parent_orders')}/current_orders")
    return publish(order_ops.merge_order_revisions(current(spark, table, revisions.limit(0)), revisions), table)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current parent orders the study cannot take, one row per failed rule."""
    return order_ops.order_rule_failures(order_ops.current_orders(read_table(spark, data_dir, "parent_orders")))


def aligned_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the gap-free one-second grid of market state and urgency, carried forward."""
    work, states = _states(spark, data_dir, "aligned_grid")
    return stage(aligned_grid_op(states), f"{work}/grid", ["session"])


def order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each covered valid order's grid rows, one per step."""
    _, states = _states(spark, data_dir, "order_windows")
    w = order_ops.order_windows(study.study_orders(read_table(spark, data_dir, "parent_orders")), states)
    return w.select(
        "order_id", F.col("step").cast("int").alias("step"), "symbol", "session", "ts",
        "mid", "spread", "rv_60s", "ofi_60s", "vol_60s", "book_imbalance", "urgency_pca1",
        "best_bid", "best_ask", "best_bid_sz", "best_ask_sz",
    )


def uncovered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders whose horizon runs past the aligned grid; written to a quarantine table."""
    work, states = _states(spark, data_dir, "uncovered_orders")
    u = order_ops.uncovered_orders(study.study_orders(read_table(spark, data_dir, "parent_orders")), states)
    return stage(u.select("order_id", "symbol", "session", F.col("horizon").cast("int").alias("horizon"), "n_available"),
                 f"{work}/uncovered_orders")


def urgency_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order step labelled high, low or normal from the window's urgency quantiles."""
    _, s = _slices(spark, data_dir, "urgency_regimes")
    return s.select("order_id", "step", "urgency", "u_low", "u_high", "regime")


def fill_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order step, the passive fill probability from window-scaled trailing volume."""
    _, s = _slices(spark, data_dir, "fill_probability")
    return s.select("order_id", "step", "vol_60s", "p_fill_passive")


def passive_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order step, the shared draw and whether a resting order would be hit."""
    _, s = _slices(spark, data_dir, "passive_draws")
    return s.select("order_id", "step", "u", "passive_ok")


def order_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order and step: target, market state, regime, fill probability and draw."""
    _, s = _slices(spark, data_dir, "order_slices")
    return s.select(
        "order_id", "symbol", "session", "step", "ts", "order_qty", "horizon", "target_qty",
        "mid", "best_bid", "best_ask", "urgency", "regime", "p_fill_passive", "passive_ok",
    )


def regime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the urgency thresholds and the steps in each regime."""
    _, s = _slices(spark, data_dir, "regime_counts")
    r = F.col("regime")
    return s.groupBy(*order_ops.order_keys(s)).agg(
        F.first("u_low").alias("u_low"),
        F.first("u_high").alias("u_high"),
        F.count_if(r == "high").alias("n_high"),
        F.count_if(r == "low").alias("n_low"),
        F.count_if(r == "normal").alias("n_normal"),
    ).drop(*order_ops.LOT_KEYS)


# ---------------------------------------------------------------- replay


def replay_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-step fill log of every valid order under every policy (fills table)."""
    work, slices = _slices(spark, data_dir, "replay_orders")
    return study.replay(slices, read_table(spark, data_dir, "exec_policies"), work)


def replay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order and policy: filled quantity, VWAPs, slippage and event counts; CSV report."""
    work, summary = _replay_summary(spark, data_dir, "replay_summary")
    write_report(summary, f"{work}/summary_csv")
    return summary


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the urgency-aware policy's cost and crossing against the plain schedule's."""
    return costs.policy_comparison(_replay_summary(spark, data_dir, "policy_comparison")[1])


def replay_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crossing steps of every replayed order and policy with time and urgency."""
    columns = ["order_id", "mode", "log_seq", "ts", "action", "urgency", "exec_qty", "exec_px"]
    return costs.aggressive_fills(_replay(spark, data_dir, "replay_crosses", columns)[1])


def replay_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per replayed step within the horizon, execution price minus mid (NULL on misses)."""
    _, fills = _replay(spark, data_dir, "replay_slippage", ["order_id", "mode", "log_seq", "ts", "horizon", "exec_qty", "exec_px", "mid"])
    within = fills.where(F.col("log_seq") <= F.col("horizon"))
    return costs.fill_slippage(within).select("order_id", "mode", "log_seq", "ts", "slippage")


def replay_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per replayed step within the horizon: cumulative quantity against the linear target."""
    _, fills = _replay(spark, data_dir, "replay_progress", ["order_id", "mode", "log_seq", "ts", "horizon", "cum_qty", "target_qty", "behind"])
    within = fills.where(F.col("log_seq") <= F.col("horizon"))
    return within.select("order_id", "mode", "log_seq", "ts", "cum_qty", "target_qty", "behind")


def cost_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, policy and urgency regime: steps, crosses, quantity and fill-weighted slippage."""
    _, slices = _slices(spark, data_dir, "cost_by_regime")
    columns = ["order_id", "mode", "regime", "log_seq", "horizon", "action", "exec_qty", "exec_px", "mid"]
    fills = replay_ops.replay_orders(slices, read_table(spark, data_dir, "exec_policies"), columns)
    c = costs.cost_by_regime(fills.where(F.col("log_seq") <= F.col("horizon")))
    return c.select("order_id", "mode", "regime", "n_steps", "n_cross", "exec_qty_sum", "slippage")


def evaluate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end study: features, factor, market states, slices, replay under each policy and summary.

    Every intermediate table is written under the run folder; the summary is
    also written as a headed CSV report. Returns the summary.
    """
    work = run_dir(spark, "evaluate_orders")
    q, t = _ticks(spark, data_dir)
    m = study.prepare_market(q, t, work)
    stage(study.model_table(m.model), f"{work}/model_table")
    parents = read_table(spark, data_dir, "parent_orders")
    slices = study.prepare_slices(parents, m.states, work)
    write_dataset(slices.drop("lot"), f"{work}/slices")
    fills = study.replay(slices, read_table(spark, data_dir, "exec_policies"), work)
    summary = stage(costs.execution_summary(fills), f"{work}/summary")
    write_report(summary, f"{work}/summary_csv")
    return summary


# ---------------------------------------------------------------- recorded fills


def load_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid recorded fills (fills table); invalid rows go to a quarantine with a reason."""
    work = run_dir(spark, "load_fills")
    checked = fill_ops.check_fills(
        read_table(spark, data_dir, "child_fills"), read_table(spark, data_dir, "parent_orders")
    )
    checked = stage(checked, f"{work}/checked")
    write_dataset(fill_ops.quarantined_fills(checked), f"{work}/fills_quarantine")
    return stage(fill_ops.valid_fills(checked), f"{work}/fills")


def aggressive_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded crossing fills with their time and urgency."""
    f = costs.aggressive_fills(_recorded_fills(spark, data_dir))
    return f.select("fill_id", "order_id", "mode", "log_seq", "ts", "action", "exec_qty", "exec_px", "urgency")


def fill_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded fill, execution price minus mid (NULL on misses)."""
    f = costs.fill_slippage(_recorded_fills(spark, data_dir))
    return f.select("fill_id", "order_id", "mode", "log_seq", "ts", "slippage")


def trim_fill_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded log cut back to its order's horizon."""
    f = costs.first_horizon(_recorded_fills(spark, data_dir))
    return f.select("fill_id", "order_id", "mode", "step", "log_seq", "ts", "action", "exec_qty", "exec_px", "mid")


def complete_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """For recorded logs ending short, the completion row crossing the rest at the last ask."""
    return costs.complete_residual(_recorded_fills(spark, data_dir))


def schedule_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded fill: cumulative quantity, linear target and lag behind schedule."""
    p = costs.schedule_progress(_recorded_fills(spark, data_dir))
    return p.select("fill_id", "order_id", "mode", "log_seq", "ts", "cum_qty", "target_qty", "behind")


def fill_progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded order and mode: final quantity, worst lag and completion."""
    return costs.fill_progress_summary(costs.schedule_progress(_recorded_fills(spark, data_dir)))


def execution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded order and mode: filled quantity, VWAPs, slippage and event counts; CSV report."""
    work = run_dir(spark, "execution_summary")
    summary = stage(costs.execution_summary(_recorded_fills(spark, data_dir)), f"{work}/summary")
    write_report(summary, f"{work}/summary_csv")
    return summary


def passive_fill_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded passive fill rate against the predicted fill probability, per mode and bucket."""
    return costs.passive_fill_calibration(_recorded_fills(spark, data_dir))


def replay_vs_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with a recorded log: the recorded cost of each live mode next to the cost of
    replaying the same order under each policy.

    Only orders that have valid recorded fills are sliced and replayed; every
    per-order statistic depends on that order alone, so restricting the orders
    first changes no value.
    """
    work, states = _states(spark, data_dir, "replay_vs_recorded")
    recorded = _recorded_fills(spark, data_dir)
    logged = read_table(spark, data_dir, "parent_orders").join(recorded.select("order_id").distinct(), "order_id", "left_semi")
    slices = study.prepare_slices(logged, states, work)
    fills = replay_ops.replay_orders(slices, read_table(spark, data_dir, "exec_policies"), costs.SUMMARY_INPUTS)
    return costs.replay_vs_recorded(costs.execution_summary(recorded), costs.execution_summary(fills))


def regime_slippage_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded log and urgency regime (from the log's own urgency quantiles, within the
    order's horizon): steps, crosses, executed quantity and fill-weighted slippage."""
    logs = costs.with_log_regimes(costs.first_horizon(_recorded_fills(spark, data_dir)))
    return costs.cost_by_regime(logs).select("order_id", "mode", "regime", "n_steps", "n_cross", "exec_qty_sum", "slippage")


def policy_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid order replayed under each policy with its tolerances scaled by 0.5, 1 and 2;
    per policy and scale, orders, filled quantity, quantity-weighted slippage and event counts."""
    _, slices = _slices(spark, data_dir, "policy_tolerance_sweep")
    policies = replay_ops.scaled_policies(read_table(spark, data_dir, "exec_policies"))
    fills = replay_ops.replay_orders(slices, policies, costs.SUMMARY_INPUTS)
    return costs.policy_sweep_summary(costs.execution_summary(fills), policies)


def fill_fraction_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid order replayed under each policy with its passive fill fraction scaled
    by 0.5, 1 and 2 (capped at 1); per policy and scale, orders, filled quantity,
    quantity-weighted slippage and event counts, to see how much the costs depend on
    the fill model."""
    _, slices = _slices(spark, data_dir, "fill_fraction_sweep")
    policies = replay_ops.fill_fraction_policies(read_table(spark, data_dir, "exec_policies"))
    fills = replay_ops.replay_orders(slices, policies, costs.SUMMARY_INPUTS)
    return costs.policy_sweep_summary(costs.execution_summary(fills), policies, "fill_scale")


# ---------------------------------------------------------------- market benchmarks


def execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded execution against the quote live at that moment: slippage, latency, drift."""
    reports, fills = read_table(spark, data_dir, "execution_reports"), read_table(spark, data_dir, "child_fills")
    return live_quotes.execution_quality(reports, fills, read_table(spark, data_dir, "quote_ticks"))


def trade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and horizon: what trades pay beyond the mid, and how much of it lasts."""
    q, t = _ticks(spark, data_dir)
    return live_quotes.trade_impact(t, q)


def benchmark_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded order and mode: cost against arrival price and market VWAP, share of volume."""
    orders = order_ops.current_orders(read_table(spark, data_dir, "parent_orders"))
    return benchmarks.benchmark_costs(costs.execution_summary(_recorded_fills(spark, data_dir)), orders, *_ticks(spark, data_dir))


def vwap_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid order and step: the quantity due when following the usual volume of the day."""
    bars = trade_bars_op(read_table(spark, data_dir, "trade_ticks"), 1)
    return benchmarks.vwap_schedule(study.study_orders(read_table(spark, data_dir, "parent_orders")), bars)


def queue_fills(spark: SparkSession, data_dir: str, wait_seconds: int = 60) -> DataFrame:
    """Per order step: how much of a slice resting at the bid the trades that followed would have filled."""
    _, states = _states(spark, data_dir, "queue_fills")
    windows = order_ops.order_windows(study.study_orders(read_table(spark, data_dir, "parent_orders")), states)
    return passive_fills.queue_fills(windows, read_table(spark, data_dir, "trade_ticks"), wait_seconds)


def fit_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn passive fill probabilities from recorded logs, store the model, and predict the held-out fifth."""
    decisions = passive_fills.passive_decisions(_recorded_fills(spark, data_dir))
    held_out = F.col("fill_id") % 5 == 0
    model = passive_fills.fit_fill_model(decisions.where(~held_out))
    if model:
        model.write().save(f"{run_dir(spark, 'fit_fill_model')}/model")
    return passive_fills.predict_fills(decisions.where(held_out), model)


def multi_day_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and over all: is the urgency-aware policy cheaper than the plain schedule?"""
    _, summary = _replay_summary(spark, data_dir, "multi_day_evaluation")
    return benchmarks.multi_day_evaluation(summary, study.study_orders(read_table(spark, data_dir, "parent_orders")))
