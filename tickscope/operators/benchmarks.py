"""Order costs against market benchmarks, and schedules that follow the market's usual volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.columns import MICROS_PER_SECOND, midpoint, ratio
from tickscope.operators.live_quotes import live_quotes
from tickscope.operators.ticks import distinct_trades
from tickscope.operators.totals import interval_sums
from tickscope.sources.ticks import with_series


def benchmark_costs(summary: DataFrame, orders: DataFrame, quote_ticks: DataFrame, trade_ticks: DataFrame) -> DataFrame:
    """Per recorded order and mode: cost against the arrival price and the market's VWAP, and the share of volume taken.

    ``summary`` has (order_id, mode, filled_qty, vwap_exec), ``orders`` the current orders.
    """
    terms = orders.join(summary.select("order_id").distinct(), "order_id", "left_semi").select("order_id", "symbol", "horizon", F.unix_micros("start_ts").alias("at"))
    arrival = live_quotes(terms, quote_ticks, keys=["symbol"]).select("order_id", midpoint("live.bid_price", "live.ask_price").alias("arrival_mid"))
    until = F.col("at") + F.col("horizon").cast("long") * MICROS_PER_SECOND
    trades = with_series(distinct_trades(trade_ticks)).where("price is not null").select("symbol", F.col("timestamp").alias("at"), F.col("amount").alias("market_volume"), (F.col("price") * F.col("amount")).alias("paid"))
    market = interval_sums(terms.select("order_id", "symbol", F.col("at").alias("since"), until.alias("until")), trades, ["symbol"], ["market_volume", "paid"], "order_id")
    volume = F.coalesce("market_volume", F.lit(0.0))
    vwap = ratio("paid", volume)
    return summary.join(terms.select("order_id", "symbol"), "order_id", "left").join(arrival, "order_id", "left").join(market, "order_id", "left").select(
        "order_id", "mode", "symbol", "filled_qty", "vwap_exec", "arrival_mid", volume.alias("market_volume"), vwap.alias("market_vwap"),
        (F.col("vwap_exec") - F.col("arrival_mid")).alias("cost_vs_arrival"), (F.col("vwap_exec") - vwap).alias("cost_vs_vwap"), ratio("filled_qty", volume).alias("participation"),
    )


def vwap_schedule(orders: DataFrame, bars: DataFrame) -> DataFrame:
    """Per order and step: the quantity due if the order follows its symbol's usual volume by minute of the day.

    Usual is the volume of ``bars`` (trade bars) over all sessions before the order's; without any
    for the whole order, the schedule is a straight line.
    """
    of_day = lambda ts: F.pmod(F.floor(F.unix_seconds(ts) / 60), F.lit(1440)).cast("int")
    traded = bars.groupBy("symbol", F.col("session").alias("day"), of_day(F.col("ts")).alias("minute")).agg(F.sum("vol_1s").alias("volume"))
    first = F.ceil(F.unix_micros("start_ts") / MICROS_PER_SECOND)
    steps = orders.select("order_id", "symbol", "session", "order_qty", "horizon", first.alias("first"), F.explode(F.sequence(F.lit(1), F.col("horizon"))).alias("step"))
    steps = steps.withColumn("ts", F.timestamp_seconds(F.col("first") + F.col("step") - 1)).withColumn("minute", of_day(F.col("ts")))
    # A running sum over the days; an order's day may have no trades of its own.
    asked = steps.select("symbol", F.col("session").alias("day"), "minute", F.lit(0.0).alias("volume")).distinct()
    days = traded.unionByName(asked).groupBy("symbol", "minute", "day").agg(F.sum("volume").alias("volume"))
    earlier = Window.partitionBy("symbol", "minute").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    usual = days.select("symbol", F.col("day").alias("session"), "minute", F.sum("volume").over(earlier).alias("weight"))
    w = Window.partitionBy("order_id")
    so_far = F.sum("weight").over(w.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    weighted = steps.join(usual, ["symbol", "session", "minute"], "left").fillna(0.0, ["weight"]).withColumns({"done": so_far, "left": F.sum("weight").over(w)})
    # The last step takes all, whatever the rounding of the sums.
    share = F.when(F.col("step") == F.col("horizon"), 1.0).otherwise(F.least(F.col("done") / F.col("left"), F.lit(1.0)))
    straight = F.col("step") * (F.col("order_qty") / F.col("horizon"))
    return weighted.select("order_id", "step", "ts", F.when(F.col("left") > 0, F.col("order_qty") * share).otherwise(straight).alias("target_qty"))


def multi_day_evaluation(summary: DataFrame, orders: DataFrame) -> DataFrame:
    """Per session, and over all with a NULL session: is the urgency-aware policy cheaper, and how sure is that?"""
    cost = lambda mode: F.max(F.when(F.col("mode") == mode, 10_000 * F.col("slippage_vs_mid") / F.col("vwap_mid")))
    both = summary.where("vwap_mid > 0").groupBy("order_id").agg(cost("baseline").alias("baseline"), cost("factor").alias("factor")).where("baseline is not null and factor is not null")
    diff = F.col("factor") - F.col("baseline")
    rows = both.join(orders.select("order_id", "session"), "order_id").withColumn("diff", F.when(F.abs(diff) <= 1e-9, 0.0).otherwise(diff))
    every = F.explode(F.array(F.struct("session"), F.struct(F.lit(None).cast("date").alias("session"))))
    n = F.count("*")
    return rows.select(every.alias("of"), "baseline", "factor", "diff").groupBy(F.col("of.session").alias("session")).agg(
        n.alias("n_orders"), F.avg("baseline").alias("baseline_bps"), F.avg("factor").alias("factor_bps"), F.avg("diff").alias("diff_bps"),
        F.when(n > 1, F.stddev_samp("diff") / F.sqrt(n)).alias("std_error"), F.avg((F.col("diff") < 0).cast("double")).alias("cheaper_share"),
    )
