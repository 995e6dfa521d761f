"""Time bars from raw ticks.

A bar is ``[ts, ts + bar_seconds)``: ticks are floored to the bar start, so
bars are closed on the left. Rows are keyed by the series keys plus ``ts``;
only bars holding at least one tick exist (the series is sparse).

Both aggregates group on (series, bar), a fine-grained key, so a busy symbol
spreads over many reduce tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.columns import bar_start, latest_known, midpoint, ratio, spread
from tickscope.sources.ticks import with_series

DEFAULT_KEYS = ("symbol", "session")

QUOTE_BAR_FIELDS = ["mid", "spread", "best_bid", "best_ask", "best_bid_sz", "best_ask_sz"]
TRADE_BAR_FIELDS = ["n_trades", "vol_1s", "buy_vol_1s", "sell_vol_1s", "signed_vol_1s", "vwap_1s"]


def timed_quote_bars(quote_ticks: DataFrame, bar_seconds: int = 1, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """``quote_bars`` with ``times``: when each field's value was quoted, by exchange and by local time.

    Such bars can be stored and merged with those of other ticks by ``merged_quote_bars``.
    """
    ticks = with_series(quote_ticks).select(
        *keys,
        bar_start("timestamp", bar_seconds).alias("ts"),
        "timestamp",
        "local_timestamp",
        midpoint("bid_price", "ask_price").alias("mid"),
        spread("bid_price", "ask_price").alias("spread"),
        F.col("bid_price").alias("best_bid"),
        F.col("ask_price").alias("best_ask"),
        F.col("bid_amount").alias("best_bid_sz"),
        F.col("ask_amount").alias("best_ask_sz"),
    )
    return _latest_fields(ticks, lambda field: (F.col("timestamp"), F.col("local_timestamp")), keys)


def merged_quote_bars(bars: DataFrame, bar_seconds: int = 1, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One bar for each series and ``bar_seconds`` from timed ``bars``, as if built from all their ticks together.

    The bars may overlap, repeat and share ticks, in any order, and may be narrower than ``bar_seconds``. A
    value whose time is missing gives way to any other.
    """
    rows = bars.withColumn("ts", bar_start(F.unix_micros("ts"), bar_seconds))
    return _latest_fields(rows, lambda field: (F.col(f"times.{field}.timestamp"), F.col(f"times.{field}.local_timestamp")), keys)


def _latest_fields(rows: DataFrame, time_of: Callable[[str], tuple[Column, Column]], keys: Sequence[str]) -> DataFrame:
    """Per series and ``ts``, the latest value of each quote field, and ``times`` with when that was."""
    newest = [latest_known(c, *time_of(c)).alias(c) for c in QUOTE_BAR_FIELDS]
    when = [F.struct(F.col(f"{c}.k0").alias("timestamp"), F.col(f"{c}.k1").alias("local_timestamp")).alias(c) for c in QUOTE_BAR_FIELDS]
    bars = rows.groupBy(*keys, "ts").agg(*newest)
    return bars.select(*keys, "ts", *[F.col(f"{c}.v").alias(c) for c in QUOTE_BAR_FIELDS], F.struct(*when).alias("times"))


def quote_bars(quote_ticks: DataFrame, bar_seconds: int = 1, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per series and bar, the latest non-missing value of each quote field.

    Each field is taken separately from the latest tick in the bar where that
    field is non-NULL: latest by ``timestamp``, then ``local_timestamp``, then
    the larger value. A bar can therefore mix ticks, and a tick with a missing
    side of the book never blanks out an earlier value. Repeated rows do not
    change the result. Input is the raw quote tick layout.
    """
    return timed_quote_bars(quote_ticks, bar_seconds, keys).drop("times")


def trade_bar_aggregates() -> list:
    """Aggregate expressions of a trade bar over distinct trade rows."""
    amount = F.col("amount")
    side = F.col("side")
    vol = F.sum(amount)
    return [
        F.count(F.lit(1)).alias("n_trades"),
        vol.alias("vol_1s"),
        F.sum(F.when(side == "buy", amount).otherwise(F.lit(0.0))).alias("buy_vol_1s"),
        F.sum(F.when(side == "sell", amount).otherwise(F.lit(0.0))).alias("sell_vol_1s"),
        # Anything that is not exactly 'buy' (unknown, NULL, odd case) counts as a sell here.
        F.sum(F.when(side == "buy", amount).otherwise(-amount)).alias("signed_vol_1s"),
        ratio(F.sum(F.col("price") * amount), vol).alias("vwap_1s"),
    ]


def bars_of_trades(trades: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Trade bars of ``trades`` that are known to be distinct and have their series keys and bar (``ts``)."""
    return trades.groupBy(*keys, "ts").agg(*trade_bar_aggregates())


def trade_bars(trade_ticks: DataFrame, bar_seconds: int = 1, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per series and bar: trade count, total/buy/sell/signed volume and VWAP.

    Resent rows (identical in every column) count once. ``buy_vol_1s`` and
    ``sell_vol_1s`` take sides that are exactly 'buy' / 'sell';
    ``signed_vol_1s`` subtracts every non-'buy' row. ``vwap_1s`` is
    sum(price * amount) over priced rows divided by the bar volume, NULL at
    zero volume.

    Copies share their second, so trades are dealt out by series and second. That
    is all one-second bars need; wider bars are summed up before they move on, so
    a busy symbol's hour never meets in one task.
    """
    t = with_series(trade_ticks).withColumn("ts", bar_start("timestamp", bar_seconds))
    second = "ts"
    if bar_seconds != 1:
        second = "second"
        t = t.withColumn(second, bar_start("timestamp", 1))
    return bars_of_trades(t.repartition(*keys, second).dropDuplicates(), keys)
