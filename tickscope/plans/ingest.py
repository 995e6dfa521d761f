"""Ingest raw ticks into the normalised quotes and trades tables.

The tables are written partitioned by session. Ingest refuses to overwrite a
committed table; a folder left by a stopped run is
rewritten with dynamic partition overwrite, so a rerun leaves every session
written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.operators.ticks import QUOTES_COLUMNS, TRADES_COLUMNS, normalize_quotes, normalize_trades
from tickscope.sources.datasets import is_committed, write_dataset
from tickscope.sources.ticks import read_tick_csv


def ingest_quotes(raw_quotes: DataFrame, path: str) -> DataFrame:
    """Write the quotes table at ``path`` (fails if it already exists) and return a scan of it."""
    write_dataset(normalize_quotes(raw_quotes), path, ["session"], if_exists="fail", sort_within=["symbol", "timestamp"])
    return raw_quotes.sparkSession.read.parquet(path).select(*QUOTES_COLUMNS)


def ingest_trades(raw_trades: DataFrame, path: str) -> DataFrame:
    """Write the trades table at ``path`` (fails if it already exists) and return a scan of it."""
    write_dataset(normalize_trades(raw_trades), path, ["session"], if_exists="fail", sort_within=["symbol", "timestamp"])
    return raw_trades.sparkSession.read.parquet(path).select(*TRADES_COLUMNS)


def ingest_tick_files(spark: SparkSession, archive: str, target: str) -> DataFrame:
    """Load the raw CSV files below ``archive`` into ``<target>/quotes`` and ``<target>/trades``.

    Returns the rows of both, told apart by ``feed``. Fails and changes nothing if either table was
    there before; after a stop, a rerun finishes the load with every file once.
    """
    loading = f"{target}/loading"
    tables = {"quotes": ingest_quotes, "trades": ingest_trades}
    if not is_committed(spark, loading):
        for name in tables:
            if is_committed(spark, f"{target}/{name}"):
                raise FileExistsError(f"dataset already exists: {target}/{name}")
        write_dataset(spark.range(0), loading)  # from here on, tables that are there are this load's own
    elif all(is_committed(spark, f"{target}/{name}") for name in tables):
        raise FileExistsError(f"datasets already exist: {target}")
    loaded = []
    for name, ingest in tables.items():
        path = f"{target}/{name}"
        rows = spark.read.parquet(path) if is_committed(spark, path) else ingest(read_tick_csv(spark, archive, name), path)
        loaded.append(rows.withColumn("feed", F.lit(name)))
    return loaded[0].unionByName(loaded[1], allowMissingColumns=True).select("feed", *dict.fromkeys([*QUOTES_COLUMNS, *TRADES_COLUMNS]))
