"""Execution cost and schedule analysis over fill logs.

These operators take any table in the fills layout (``order_id``, ``mode``,
``step``, ``log_seq``, ``ts``, ``action``, ``exec_qty``, ``exec_px``, ``mid``,
``best_bid``, ``best_ask``, ``urgency`` and the order's ``order_qty`` and
``horizon``), so they serve replayed logs and recorded live fills alike.
Logs are ordered by ``log_seq`` (ties by ``fill_id`` where there is one),
never by ``ts``: a completion row repeats the last step's time.

Every grouping is per order and mode, so a group never exceeds one log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.columns import ratio

CROSS_ACTIONS = ["cross", "final_cross"]
RESIDUAL_EPS = 1e-8
LOG_KEYS = ["order_id", "mode"]


def _log_order(df: DataFrame) -> list:
    return [F.col("log_seq").asc()] + ([F.col("fill_id").asc()] if "fill_id" in df.columns else [])


# The columns of a fill log that its summary takes.
SUMMARY_INPUTS = ["order_id", "mode", "order_qty", "horizon", "action", "exec_qty", "exec_px", "mid"]


def execution_summary(fills: DataFrame) -> DataFrame:
    """Per order and mode: filled quantity, execution and mid VWAP, slippage and event counts.

    ``vwap_exec`` treats a NULL price as 0; both VWAPs are NULL when nothing
    filled. ``slippage_vs_mid`` > 0 is a cost to a buyer. A final cross counts
    in ``cross_events`` and in ``final_cross_used``.
    """
    q, px, action = F.col("exec_qty"), F.coalesce(F.col("exec_px"), F.lit(0.0)), F.col("action")
    filled = F.sum(q)
    vwap_exec = ratio(F.sum(q * px), filled)
    vwap_mid = ratio(F.sum(q * F.col("mid")), filled)
    g = fills.groupBy(*LOG_KEYS).agg(
        F.first("order_qty", ignorenulls=True).alias("order_qty"),
        F.first("horizon", ignorenulls=True).alias("horizon"),
        filled.alias("filled_qty"),
        vwap_exec.alias("vwap_exec"),
        vwap_mid.alias("vwap_mid"),
        F.count_if(action.isin(CROSS_ACTIONS)).alias("cross_events"),
        F.count_if(action == "passive_fill").alias("passive_fill_events"),
        F.count_if(action == "passive_no_fill").alias("passive_no_fill_events"),
        F.count_if(action == "final_cross").alias("final_cross_used"),
    )
    return g.select(
        *LOG_KEYS, "order_qty", F.col("horizon").cast("int").alias("horizon"), "filled_qty", "vwap_exec", "vwap_mid",
        (F.col("vwap_exec") - F.col("vwap_mid")).alias("slippage_vs_mid"),
        "cross_events", "passive_fill_events", "passive_no_fill_events", "final_cross_used",
    )


def schedule_progress(fills: DataFrame) -> DataFrame:
    """Per fill: running executed quantity, the linear target and how far behind it the order is.

    target = min(step, horizon) * (order_qty / horizon), except order_qty on a
    'final_cross' row; behind = target - cum_qty.
    """
    w = Window.partitionBy(*LOG_KEYS).orderBy(*_log_order(fills)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.least(F.col("step"), F.col("horizon")).cast("double")
    target = F.when(F.col("action") == "final_cross", F.col("order_qty")).otherwise(
        step * ratio("order_qty", F.col("horizon").cast("double"))
    )
    return fills.withColumn("cum_qty", F.sum("exec_qty").over(w)).withColumn("target_qty", target).withColumn(
        "behind", F.col("target_qty") - F.col("cum_qty")
    )


def aggressive_fills(fills: DataFrame) -> DataFrame:
    """Crossing fills (including a final cross) with their time and urgency."""
    return fills.where(F.col("action").isin(CROSS_ACTIONS))


def fill_slippage(fills: DataFrame) -> DataFrame:
    """Per fill: exec_px - mid when something executed, else NULL (a miss is missing, not 0)."""
    return fills.withColumn("slippage", F.when(F.col("exec_qty") > 0, F.col("exec_px") - F.col("mid")))


def first_horizon(fills: DataFrame, n_col: str = "horizon") -> DataFrame:
    """The first ``horizon`` rows of each log in log order (all rows when fewer)."""
    w = Window.partitionBy(*LOG_KEYS).orderBy(*_log_order(fills))
    return fills.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.col(n_col)).drop("_rn")


def complete_residual(fills: DataFrame) -> DataFrame:
    """For logs ending more than 1e-8 short of the order quantity, the completion row.

    It crosses the rest at the last row's ask, takes the next ``log_seq`` and
    copies the last row's ts, step, mid, bid, ask and urgency.
    """
    last_key = ["log_seq"] + (["fill_id"] if "fill_id" in fills.columns else [])
    carried = ["step", "ts", "mid", "best_bid", "best_ask", "urgency"]
    g = fills.groupBy(*LOG_KEYS).agg(
        F.sum("exec_qty").alias("_done"),
        F.first("order_qty", ignorenulls=True).alias("_qty"),
        F.max(F.struct(*last_key, *carried)).alias("_last"),
    )
    rest = F.col("_qty") - F.col("_done")
    return g.where(rest > RESIDUAL_EPS).select(
        *LOG_KEYS,
        F.col("_last.step").alias("step"),
        (F.col("_last.log_seq") + 1).cast("int").alias("log_seq"),
        F.col("_last.ts").alias("ts"),
        F.lit("final_cross").alias("action"),
        rest.alias("exec_qty"),
        F.col("_last.best_ask").alias("exec_px"),
        F.col("_last.mid").alias("mid"),
        F.col("_last.best_bid").alias("best_bid"),
        F.col("_last.best_ask").alias("best_ask"),
        F.col("_last.urgency").alias("urgency"),
    )


def fill_progress_summary(progress: DataFrame) -> DataFrame:
    """Per log: fill count, final cumulative quantity (last row in log order),
    worst lag behind schedule and whether the order completed (within 1e-8)."""
    last_key = ["log_seq"] + (["fill_id"] if "fill_id" in progress.columns else [])
    g = progress.groupBy(*LOG_KEYS).agg(
        F.count(F.lit(1)).alias("n_fills"),
        F.max(F.struct(*last_key, "cum_qty")).alias("_last"),
        F.max("behind").alias("max_behind"),
        F.first("order_qty", ignorenulls=True).alias("_qty"),
    )
    final = F.col("_last.cum_qty")
    complete = F.coalesce(F.abs(F.col("_qty") - final) <= RESIDUAL_EPS, F.lit(False))
    return g.select(*LOG_KEYS, "n_fills", final.alias("final_cum_qty"), "max_behind", complete.alias("complete"))


def policy_comparison(summary: DataFrame, base: str = "baseline", alt: str = "factor") -> DataFrame:
    """Per order having both policies: slippage and crossing of ``alt`` against ``base``."""
    b = summary.where(F.col("mode") == base).select(
        "order_id", F.col("slippage_vs_mid").alias("slippage_baseline"), F.col("cross_events").alias("cross_events_baseline")
    )
    f = summary.where(F.col("mode") == alt).select(
        "order_id", F.col("slippage_vs_mid").alias("slippage_factor"), F.col("cross_events").alias("cross_events_factor")
    )
    j = b.join(f, "order_id")
    return j.select(
        "order_id", "slippage_baseline", "slippage_factor",
        (F.col("slippage_factor") - F.col("slippage_baseline")).alias("slippage_diff"),
        "cross_events_baseline", "cross_events_factor",
    )


def cost_by_regime(fills_with_regime: DataFrame, keys: Sequence[str] = ("order_id", "mode", "regime")) -> DataFrame:
    """Per order, policy and regime: steps, crosses, executed quantity and fill-weighted slippage."""
    q = F.col("exec_qty")
    qty_sum = F.sum(q)
    slip = ratio(F.sum(F.when(q > 0, q * (F.col("exec_px") - F.col("mid")))), qty_sum)
    return fills_with_regime.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.count_if(F.col("action") == "cross").alias("n_cross"),
        qty_sum.alias("exec_qty_sum"),
        slip.alias("slippage"),
    )


# Urgency quantiles that split a log's steps into low / normal / high regimes.
LOG_REGIME_QUANTILES = (0.20, 0.80)


def with_log_regimes(fills: DataFrame, q_low: float = LOG_REGIME_QUANTILES[0], q_high: float = LOG_REGIME_QUANTILES[1]) -> DataFrame:
    """Fills with ``regime`` from their own log's urgency.

    u_low and u_high are the exact q_low and q_high quantiles (linear
    interpolation) of the log's non-NULL urgency. A step is 'high' at or above
    u_high, else 'low' at or below u_low, else 'normal'; 'unknown' where its
    urgency is NULL. One window per log, bounded by the log's length.
    """
    u = F.col("urgency")
    q = F.percentile(u, F.array(F.lit(float(q_low)), F.lit(float(q_high)))).over(Window.partitionBy(*LOG_KEYS))
    x = fills.withColumn("_uq", q)
    regime = (
        F.when(u.isNull(), F.lit("unknown"))
        .when(u >= F.col("_uq")[1], F.lit("high"))
        .when(u <= F.col("_uq")[0], F.lit("low"))
        .otherwise(F.lit("normal"))
    )
    return x.withColumn("regime", regime).drop("_uq")


# Width of the predicted passive-fill-probability buckets used for calibration.
CALIBRATION_BUCKET = 0.1


def passive_fill_calibration(fills: DataFrame, bucket_width: float = CALIBRATION_BUCKET) -> DataFrame:
    """Per mode and bucket of predicted passive fill probability: how often resting orders really filled.

    Only passive decisions count ('passive_fill' and 'passive_no_fill' rows
    with a prediction). ``bucket`` = floor(p_fill_passive / bucket_width);
    ``fill_rate`` = n_filled / n_passive; ``calibration_gap`` = fill_rate -
    mean_p_fill, positive when the model is too pessimistic. The groups are a
    handful of buckets, so the aggregate combines map-side almost entirely.
    """
    action, p = F.col("action"), F.col("p_fill_passive")
    passive = fills.where(action.isin("passive_fill", "passive_no_fill") & p.isNotNull())
    bucket = F.floor(p / F.lit(float(bucket_width))).cast("int")
    g = passive.groupBy("mode", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_passive"),
        F.count_if(action == "passive_fill").alias("n_filled"),
        F.avg(p).alias("mean_p_fill"),
    )
    rate = F.col("n_filled") / F.col("n_passive")
    return g.select(
        "mode", "bucket",
        (F.col("bucket") * F.lit(float(bucket_width))).alias("p_lo"),
        ((F.col("bucket") + 1) * F.lit(float(bucket_width))).alias("p_hi"),
        "n_passive", "n_filled", rate.alias("fill_rate"), "mean_p_fill",
        (rate - F.col("mean_p_fill")).alias("calibration_gap"),
    )


def replay_vs_recorded(recorded_summary: DataFrame, replay_summary: DataFrame) -> DataFrame:
    """Each recorded execution mode of an order next to each replayed policy of the same order.

    Both inputs are ``execution_summary`` tables. Only orders present in both
    appear. ``slippage_gap`` = replay_slippage - recorded_slippage: positive
    when the replayed policy would have paid more than the live execution did.
    The join is per order and pairs at most a few modes with a few policies.
    """
    rec = recorded_summary.select(
        "order_id", F.col("mode").alias("recorded_mode"),
        F.col("filled_qty").alias("recorded_filled_qty"),
        F.col("slippage_vs_mid").alias("recorded_slippage"),
        F.col("cross_events").alias("recorded_cross_events"),
    )
    rep = replay_summary.select(
        "order_id", F.col("mode").alias("replay_mode"),
        F.col("filled_qty").alias("replay_filled_qty"),
        F.col("slippage_vs_mid").alias("replay_slippage"),
        F.col("cross_events").alias("replay_cross_events"),
    )
    j = rec.join(rep, "order_id")
    return j.select(
        "order_id", "recorded_mode", "replay_mode", "recorded_filled_qty", "replay_filled_qty",
        "recorded_slippage", "replay_slippage",
        (F.col("replay_slippage") - F.col("recorded_slippage")).alias("slippage_gap"),
        "recorded_cross_events", "replay_cross_events",
    )


def policy_sweep_summary(summary: DataFrame, policies: DataFrame, scale: str = "tol_scale") -> DataFrame:
    """Per policy and scale, over every replayed order: orders, filled quantity,
    quantity-weighted slippage against mid and event counts.

    ``summary`` is an ``execution_summary`` of the replay; ``policies`` maps each
    replayed ``mode`` to its ``policy`` and its ``scale`` column (``tol_scale`` or
    ``fill_scale``). ``slippage`` = sum(filled_qty * slippage_vs_mid) / sum(filled_qty)
    over orders that filled. Groups are a handful of policies, so the aggregate
    combines map-side.
    """
    j = summary.join(policies.select("mode", "policy", scale), "mode")
    filled = F.col("filled_qty")
    has = F.col("slippage_vs_mid").isNotNull()
    return j.groupBy("policy", scale).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(filled).alias("filled_qty"),
        ratio(F.sum(F.when(has, filled * F.col("slippage_vs_mid"))), F.sum(F.when(has, filled))).alias("slippage"),
        F.sum("cross_events").alias("cross_events"),
        F.sum("passive_fill_events").alias("passive_fill_events"),
        F.sum("passive_no_fill_events").alias("passive_no_fill_events"),
        F.sum("final_cross_used").alias("final_cross_used"),
    )
