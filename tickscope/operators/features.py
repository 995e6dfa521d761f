"""Per-bar liquidity, volatility and order-flow features.

All windows are partitioned by the series keys and ordered by ``ts``, and
frames count *rows* of the sparse bar series, not seconds: "60s" means the
bar and the 59 bars before it, however far back they lie. One exchange and
one sort serve the lag and every rolling frame.

A series holds at most one row per bar (86,400 one-second bars per day), so
each window task is bounded no matter how many ticks a symbol has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.columns import joint_deviation, log_return, ratio
from tickscope.operators.bars import DEFAULT_KEYS, QUOTE_BAR_FIELDS, TRADE_BAR_FIELDS

FEATURE_COLUMNS = [
    "ts", *QUOTE_BAR_FIELDS, *TRADE_BAR_FIELDS,
    "r1", "book_imbalance",
    "vol_30s", "signed_vol_30s", "ofi_30s", "rv_30s",
    "vol_60s", "ofi_60s", "rv_60s",
]


def join_bars(quote_bars: DataFrame, trade_bars: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Quote bars with their trade bar, quotes as the backbone.

    Trades in a bar without a quote are dropped. Count and volumes default
    to 0 where the bar had no trade; ``vwap_1s`` stays NULL.
    """
    keys = list(keys)
    t = trade_bars.select(*keys, "ts", *TRADE_BAR_FIELDS)
    j = quote_bars.select(*keys, "ts", *QUOTE_BAR_FIELDS).join(t, [*keys, "ts"], "left")
    return j.select(
        *keys, "ts", *QUOTE_BAR_FIELDS,
        F.coalesce(F.col("n_trades"), F.lit(0).cast("long")).alias("n_trades"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["vol_1s", "buy_vol_1s", "sell_vol_1s", "signed_vol_1s"]],
        F.col("vwap_1s"),
    )


def book_imbalance(bid_sz: str = "best_bid_sz", ask_sz: str = "best_ask_sz") -> Column:
    """(bid size - ask size) / (bid size + ask size), NULL when the total is 0 or NULL."""
    b, a = F.col(bid_sz), F.col(ask_sz)
    return ratio(b - a, b + a)


def add_features(bars: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Log return, book imbalance and 30/60-row rolling volume, flow imbalance and volatility."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("ts")
    w30 = w.rowsBetween(-29, Window.currentRow)
    with_r1 = bars.withColumn("r1", log_return(F.col("mid"), F.lag("mid").over(w)))
    # Every frame is summed up row by row, so each sum is asked for once, and 60 rows are made of two frames of 30.
    # Nothing is subtracted, so 60 rows without trades have a volume of exactly 0.
    half = with_r1.select(
        "*",
        F.sum("vol_1s").over(w30).alias("vol_30s"),
        F.sum("signed_vol_1s").over(w30).alias("signed_vol_30s"),
        F.stddev_samp("r1").over(w30).alias("rv_30s"),
        F.avg("r1").over(w30).alias("_mean"),
        F.count("r1").over(w30).alias("_n"),
    )
    earlier = {c: F.lag(c, 30).over(w).alias(f"_{c}") for c in ("vol_30s", "signed_vol_30s", "rv_30s", "_mean", "_n")}
    both = half.select("*", *earlier.values())
    total = lambda c: F.coalesce(F.col(c) + F.col(f"_{c}"), c, f"_{c}")
    return both.withColumns({
        "vol_60s": total("vol_30s"),
        "signed_vol_60s": total("signed_vol_30s"),
        "rv_60s": joint_deviation(("_n", "_mean", "rv_30s"), ("__n", "__mean", "_rv_30s")),
    }).withColumns({
        "book_imbalance": book_imbalance(),
        "ofi_30s": ratio("signed_vol_30s", "vol_30s"),
        "ofi_60s": ratio("signed_vol_60s", "vol_60s"),
    }).select(*keys, *FEATURE_COLUMNS)


def features(quote_bars: DataFrame, trade_bars: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The feature table: joined bars plus the derived columns, one row per quote bar."""
    return add_features(join_bars(quote_bars, trade_bars, keys), keys)


def spread_profile(features: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Intraday liquidity profile: per series and UTC hour of day, the bars, the exact median and
    mean spread, the mean book imbalance and the traded volume.

    Grouping by series and hour bounds each exact median's buffer by one
    hour of bars (3,600 at one-second bars).
    """
    keys = list(keys)
    hour = F.expr("pmod(unix_seconds(ts) div 3600, 24)").cast("int").alias("hour")
    return features.groupBy(*keys, hour).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.percentile("spread", F.lit(0.5)).alias("median_spread"),
        F.avg("spread").alias("mean_spread"),
        F.avg("book_imbalance").alias("mean_book_imbalance"),
        F.sum("vol_1s").alias("volume"),
    )
