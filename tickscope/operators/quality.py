"""Data-quality reports over raw ticks and pipeline stages.

Counts over repeated rows group on every column first (a fine-grained key
that spreads any hot file or symbol over many tasks), then roll the group
counts up per file or series, so no single task sees a whole hot file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.sources.ticks import with_series


def _repeat_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def tick_quality_report(quote_ticks: DataFrame, trade_ticks: DataFrame) -> DataFrame:
    """Per feed and source file: rows, repeated rows beyond the first copy, missing symbols and
    prices, crossed books, non-positive prices and zero sizes. Every count includes repeats."""
    n = F.col("_n")

    def tally(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    q = _repeat_counts(quote_ticks)
    bid, ask = F.col("bid_price"), F.col("ask_price")
    qr = q.groupBy("source_file").agg(
        F.sum(n).cast("long").alias("n_rows"),
        F.sum(n - 1).cast("long").alias("n_repeated"),
        tally(F.col("symbol").isNull()).alias("n_null_symbol"),
        tally(bid.isNull() | ask.isNull()).alias("n_null_price"),
        tally(bid.isNotNull() & ask.isNotNull() & (ask < bid)).alias("n_crossed"),
        tally((bid <= 0) | (ask <= 0)).alias("n_non_positive"),
        tally((F.col("bid_amount") + F.col("ask_amount")) == 0).alias("n_zero_size"),
    ).withColumn("feed", F.lit("quotes"))
    t = _repeat_counts(trade_ticks)
    price = F.col("price")
    tr = t.groupBy("source_file").agg(
        F.sum(n).cast("long").alias("n_rows"),
        F.sum(n - 1).cast("long").alias("n_repeated"),
        tally(F.col("symbol").isNull()).alias("n_null_symbol"),
        tally(price.isNull()).alias("n_null_price"),
        F.lit(0).cast("long").alias("n_crossed"),
        tally(price <= 0).alias("n_non_positive"),
        tally(F.col("amount") == 0).alias("n_zero_size"),
    ).withColumn("feed", F.lit("trades"))
    cols = ["feed", "source_file", "n_rows", "n_repeated", "n_null_symbol", "n_null_price", "n_crossed", "n_non_positive", "n_zero_size"]
    return qr.select(*cols).unionByName(tr.select(*cols))


def late_ticks(quote_ticks: DataFrame, trade_ticks: DataFrame, max_lag_us: int = 60_000_000) -> DataFrame:
    """Per feed, symbol and session: rows, rows arriving more than ``max_lag_us`` after their
    exchange timestamp, and the largest lag seen. Repeated rows count."""

    def per_series(df: DataFrame, feed: str) -> DataFrame:
        lag = F.col("local_timestamp") - F.col("timestamp")
        return with_series(df).groupBy("symbol", "session").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(lag > F.lit(int(max_lag_us))).alias("n_late"),
            F.max(lag).alias("max_lag_us_seen"),
        ).select(F.lit(feed).alias("feed"), "symbol", "session", "n_rows", "n_late", "max_lag_us_seen")

    return per_series(quote_ticks, "quotes").unionByName(per_series(trade_ticks, "trades"))


def trade_side_audit(trade_ticks: DataFrame) -> DataFrame:
    """Per series, distinct trades by side label; everything not exactly 'buy' is signed as a sell."""
    side = F.col("side")
    d = with_series(trade_ticks.dropDuplicates())
    g = d.groupBy("symbol", "session").agg(
        F.count_if(side == "buy").alias("n_buy"),
        F.count_if(side == "sell").alias("n_sell"),
        F.count_if(side.isNull()).alias("n_null_side"),
        F.count_if(side.isNotNull() & ~side.isin("buy", "sell")).alias("n_other"),
    )
    return g.withColumn("n_signed_as_sell", F.col("n_sell") + F.col("n_null_side") + F.col("n_other"))


def series_counts(df: DataFrame, stage: str, keys=("symbol", "session")) -> DataFrame:
    """Rows per series at one pipeline stage."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).select(*keys, F.lit(stage).alias("stage"), "n_rows")
