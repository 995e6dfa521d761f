"""Lasting market tables that grow by one session at a time.

Quotes, trades, quote bars, trade bars, features and factors keep their names below one folder,
one partition a session. Sessions are series of their own, so updating one never touches the
others, and updating it again, after a stop or with late ticks, replaces just its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.columns import utc_session
from tickscope.operators.bars import DEFAULT_KEYS, quote_bars, trade_bars
from tickscope.operators.factor import FACTOR_INPUTS, complete_rows, fit_factor_wide, score_factor
from tickscope.operators.features import features
from tickscope.operators.ticks import normalize_quotes, normalize_trades
from tickscope.plans.incremental import session_bounds_us
from tickscope.plans.study import FACTOR_COLUMNS
from tickscope.sources.datasets import write_dataset


def market_table(like: DataFrame, target: str, name: str) -> DataFrame:
    """The lasting table ``name`` with the columns and types of ``like``."""
    return like.sparkSession.read.schema(like.schema).parquet(f"{target}/{name}").select(*like.columns)


def update_session(quote_ticks: DataFrame, trade_ticks: DataFrame, session, target: str) -> dict[str, DataFrame]:
    """Bring all six tables below ``target`` up to date for one session (a UTC date); returns them by name.

    A session without a complete feature row has no factors.
    """
    first, end = session_bounds_us(session)
    of_day = (F.col("timestamp") >= first) & (F.col("timestamp") < end)
    q, t = quote_ticks.where(of_day), trade_ticks.where(of_day)
    tables = {}

    def put(name: str, rows: DataFrame) -> DataFrame:
        write_dataset(rows.drop("session"), f"{target}/{name}/session={session}")
        tables[name] = market_table(rows, target, name)
        return tables[name].where(F.col("session") == F.to_date(F.lit(str(session))))

    put("quotes", normalize_quotes(q))
    put("trades", normalize_trades(t))
    built = put("features", features(put("quote_bars", quote_bars(q)), put("trade_bars", trade_bars(t))))
    rows = complete_rows(built.select("symbol", "session", "ts", "mid", *FACTOR_INPUTS))
    put("factors", score_factor(rows, fit_factor_wide(rows, DEFAULT_KEYS), DEFAULT_KEYS).select(*FACTOR_COLUMNS))
    return tables


def published(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """The features and factors below ``target``, as earlier updates left them."""
    features, factors = (spark.read.parquet(f"{target}/{name}") for name in ("features", "factors"))
    return features.withColumn("session", F.col("session").cast("date")), factors.withColumn("session", F.col("session").cast("date"))


def sessions(quote_ticks: DataFrame, trade_ticks: DataFrame) -> list:
    """The UTC dates that have ticks, in order."""
    days = quote_ticks.select("timestamp").union(trade_ticks.select("timestamp")).select(utc_session("timestamp").alias("day")).distinct()
    return [r.day for r in days.orderBy("day").collect()]


def scored_features(tables: dict[str, DataFrame]) -> DataFrame:
    """Every feature row with its urgency factor, NULL where it has none."""
    urgency = tables["factors"].select("symbol", "session", "ts", "urgency_pca1")
    return tables["features"].join(urgency, ["symbol", "session", "ts"], "left")


def update_all(quote_ticks: DataFrame, trade_ticks: DataFrame, target: str) -> DataFrame:
    """Update one session after the other and return the scored features as stored."""
    tables: dict[str, DataFrame] = {}
    for day in sessions(quote_ticks, trade_ticks):
        tables = update_session(quote_ticks, trade_ticks, day, target)
    if not tables:
        raise ValueError("there are no ticks to build market tables from")
    return scored_features(tables)
