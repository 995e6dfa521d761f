"""Normalise raw ticks into the quotes and trades tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.columns import midpoint, side_sign, spread
from tickscope.sources.ticks import with_series

QUOTES_COLUMNS = [
    "symbol", "session", "timestamp", "local_timestamp", "exchange", "source_file",
    "best_bid", "best_ask", "best_bid_sz", "best_ask_sz", "mid", "spread",
]
TRADES_COLUMNS = [
    "symbol", "session", "timestamp", "local_timestamp", "exchange", "source_file",
    "id", "side", "price", "qty", "side_sign",
]


def normalize_quotes(raw: DataFrame) -> DataFrame:
    """Quotes table: one row per raw quote, repeats included.

    Renames the book fields to ``best_*`` and adds ``mid`` and ``spread``
    (NULL when a price is missing). Crossed books, zero sizes and
    non-positive prices are kept as delivered.
    """
    q = with_series(raw)
    return q.select(
        "symbol", "session", "timestamp", "local_timestamp", "exchange", "source_file",
        F.col("bid_price").alias("best_bid"),
        F.col("ask_price").alias("best_ask"),
        F.col("bid_amount").alias("best_bid_sz"),
        F.col("ask_amount").alias("best_ask_sz"),
        midpoint("bid_price", "ask_price").alias("mid"),
        spread("bid_price", "ask_price").alias("spread"),
    )


def distinct_trades(raw: DataFrame) -> DataFrame:
    """Drop resent trades: rows identical in every column count once."""
    return raw.dropDuplicates()


def normalize_trades(raw: DataFrame) -> DataFrame:
    """Trades table: one row per distinct raw trade.

    ``qty`` is the traded amount; ``side_sign`` is +1 for exactly 'buy', -1 for
    exactly 'sell' and NULL for anything else (case and white space matter).
    """
    t = with_series(distinct_trades(raw))
    return t.select(
        "symbol", "session", "timestamp", "local_timestamp", "exchange", "source_file",
        "id", "side", "price",
        F.col("amount").cast("double").alias("qty"),
        side_sign("side").cast("int").alias("side_sign"),
    )
