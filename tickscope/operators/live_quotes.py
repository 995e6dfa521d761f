"""The quote live at any moment, and what executions and trades cost against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.columns import MICROS_PER_SECOND, midpoint, ratio, utc_session
from tickscope.operators.ticks import distinct_trades
from tickscope.sources.ticks import with_series

# Moments and quotes meet in stretches of a minute, so that a busy instrument is spread over many tasks.
STRETCH_US = 60 * MICROS_PER_SECOND
VENUE_KEYS = ("exchange", "symbol")


def live_quotes(moments: DataFrame, quote_ticks: DataFrame, keys: Sequence[str] = VENUE_KEYS) -> DataFrame:
    """``moments`` (``keys``, ``at`` in epoch microseconds) with ``live``: the latest two-sided quote not after ``at``.

    ``live`` has timestamp, local_timestamp, bid_price and ask_price, and is NULL where there is no
    such quote, or no moment. However old the quote, it is found: the last one of each stretch is
    handed on to the next stretches. Of several at one time the later arrival, then the larger bid
    and ask count.
    """
    keys = list(keys)
    quote = F.struct("timestamp", "local_timestamp", "bid_price", "ask_price")
    quotes = with_series(quote_ticks).where("bid_price is not null and ask_price is not null").select(
        *keys, F.floor(F.col("timestamp") / STRETCH_US).alias("stretch"), F.col("timestamp").alias("at"), quote.alias("quote")
    )
    asked = moments.select(*keys, F.floor(F.col("at") / STRETCH_US).alias("stretch"), "at", F.struct(*moments.columns).alias("moment"))

    last = quotes.groupBy(*keys, "stretch").agg(F.max("quote").alias("last"))
    stretches = last.unionByName(asked.select(*keys, "stretch").distinct(), allowMissingColumns=True).groupBy(*keys, "stretch").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row a minute
    handed_on = stretches.select(*keys, "stretch", F.last("last", ignorenulls=True).over(earlier).alias("handed_on"))

    both = quotes.unionByName(asked, allowMissingColumns=True)
    # Quotes come before the moments of the same time.
    so_far = Window.partitionBy(*keys, "stretch").orderBy("at", F.col("moment").isNotNull(), "quote").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("here", F.last("quote", ignorenulls=True).over(so_far)).where("moment is not null")
    # A moment without a key or a time is in no stretch.
    return found.join(handed_on, [*keys, "stretch"], "left").select("moment.*", F.when(F.col("at").isNotNull(), F.coalesce("here", "handed_on")).alias("live"))


def execution_quality(reports: DataFrame, fills: DataFrame, quote_ticks: DataFrame) -> DataFrame:
    """Per distinct execution report: the live quote, slippage, latency, and the drift of the mid while the order travelled."""
    once = reports.dropDuplicates(["report_id"])
    moments = once.select("report_id", "exchange", "symbol", F.posexplode(F.array("timestamp", "sent_timestamp")).alias("sent", "at"))
    at = live_quotes(moments, quote_ticks).groupBy("report_id").agg(
        F.max(F.when(F.col("sent") == 0, F.col("live"))).alias("live"), F.max(F.when(F.col("sent") == 1, F.col("live"))).alias("before")
    )
    owner = fills.groupBy("fill_id").agg(F.min(F.struct("order_id", "mode")).alias("fill"))
    mid = midpoint("live.bid_price", "live.ask_price")
    return once.join(at, "report_id", "left").join(owner, "fill_id", "left").select(
        "report_id", "fill_id", "fill.order_id", "fill.mode", "exchange", "symbol", "timestamp",
        (F.col("timestamp") - F.col("sent_timestamp")).alias("latency_us"),
        F.col("live.bid_price").alias("best_bid"), F.col("live.ask_price").alias("best_ask"),
        (F.col("timestamp") - F.col("live.timestamp")).alias("quote_age_us"),
        (F.col("price") - mid).alias("slippage"),
        (mid - midpoint("before.bid_price", "before.ask_price")).alias("drift"),
    )


def trade_impact(trade_ticks: DataFrame, quote_ticks: DataFrame, horizons: Sequence[int] = (1, 30, 60)) -> DataFrame:
    """Per series and horizon in seconds: what trades pay beyond the mid, and how much of it the market keeps.

    Amount-weighted basis points over trades of a known side, positive when the price moves with the trade.
    """
    side = F.when(F.col("side") == "buy", 1).when(F.col("side") == "sell", -1)
    # Every trade has a number of its own that a repeated task gives it again.
    t = with_series(distinct_trades(trade_ticks).withColumn("trade", F.xxhash64(*trade_ticks.columns))).where("price is not null and amount > 0")
    t = t.select(*VENUE_KEYS, utc_session("timestamp").alias("session"), side.alias("way"), "price", "amount", "timestamp", "trade").where("way is not null")
    # The quote strictly before a trade is the one live a microsecond earlier.
    when = F.array(F.col("timestamp") - 1, *[F.col("timestamp") + int(h) * MICROS_PER_SECOND for h in horizons])
    at = live_quotes(t.select("*", F.posexplode(when).alias("n", "at")), quote_ticks)
    mid = midpoint("live.bid_price", "live.ask_price")
    per_trade = at.groupBy("symbol", "session", "exchange", "timestamp", "way", "price", "amount", "trade").agg(
        F.max(F.when(F.col("n") == 0, mid)).alias("before"), *[F.max(F.when(F.col("n") == i + 1, mid)).alias(f"after_{h}") for i, h in enumerate(horizons)]
    ).where("before > 0")
    bps = lambda price: F.lit(10_000.0) * F.col("way") * (price - F.col("before")) / F.col("before")
    mean = lambda x: ratio(F.sum(F.col("amount") * x), F.sum(F.when(x.isNotNull(), F.col("amount"))))
    sums = per_trade.groupBy("symbol", "session").agg(
        F.count("*").alias("n_trades"), F.sum("amount").alias("volume"), mean(bps(F.col("price"))).alias("effective_bps"),
        F.array(*[F.struct(F.lit(int(h)).alias("horizon_s"), mean(bps(F.col(f"after_{h}"))).alias("impact_bps")) for h in horizons]).alias("h"),
    )
    return sums.select("*", F.explode("h").alias("x")).select(
        "symbol", "session", "x.horizon_s", "n_trades", "volume", "effective_bps", "x.impact_bps", (F.col("effective_bps") - F.col("x.impact_bps")).alias("realized_bps")
    )
