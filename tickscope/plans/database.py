"""One database of market tables that every session finds by name.

``quotes`` and ``trades`` are loaded once. The bars, features and factors are rebuilt from them. These
derived tables are bucketed by series, one file a bucket: windows over a series read them without a
shuffle, and so do joins by series and time once
``spark.sql.requireAllClusterKeysForCoPartition`` is false.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.columns import bar_start
from tickscope.operators.bars import DEFAULT_KEYS, bars_of_trades, quote_bars
from tickscope.operators.factor import FACTOR_INPUTS, complete_rows, fit_factor_wide, score_factor
from tickscope.operators.features import features
from tickscope.plans.ingest import ingest_quotes, ingest_trades
from tickscope.plans.study import FACTOR_COLUMNS
from tickscope.sources.datasets import run_dir

LOADED = ("quotes", "trades")
DERIVED = ("quotes_1s", "trades_1s", "features_1s", "factors_1s")
#: What the quotes table calls the columns of raw quotes.
RAW_QUOTE_NAMES = {"best_bid": "bid_price", "best_ask": "ask_price", "best_bid_sz": "bid_amount", "best_ask_sz": "ask_amount"}


def load_market(quote_ticks: DataFrame, trade_ticks: DataFrame, database: str | None = None) -> str:
    """Load raw ticks into ``database`` (a new one without a name), derive all other tables, and return its name.

    Fails and changes nothing if the database already has quotes or trades. Both get their names once both are
    written, so a load that stopped before can simply be repeated.
    """
    spark = quote_ticks.sparkSession
    database = database or f"market_{uuid.uuid4().hex}"
    there = [t for t in LOADED if spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{t}")]
    if there:
        raise FileExistsError(f"database {database} already has {' and '.join(there)}")
    folder = run_dir(spark, "market_database")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/derived'")
    ingest_quotes(quote_ticks, f"{folder}/quotes")
    ingest_trades(trade_ticks, f"{folder}/trades")
    for t in LOADED:
        spark.catalog.createTable(f"{database}.{t}", f"{folder}/{t}", "parquet")
        spark.catalog.recoverPartitions(f"{database}.{t}")
    rebuild_derived(spark, database)
    return database


def rebuild_derived(spark: SparkSession, database: str, buckets: int | None = None) -> None:
    """Replace bars, features and factors by those of the stored quotes and trades.

    ``buckets`` defaults to the session's number of shuffle partitions. Without a complete feature row, there are no factors.
    """
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def put(table: str, rows: DataFrame) -> DataFrame:
        writer = rows.repartition(count, *DEFAULT_KEYS).write.bucketBy(count, *DEFAULT_KEYS).sortBy(*DEFAULT_KEYS, "ts")
        writer.mode("overwrite").format("parquet").saveAsTable(f"{database}.{table}")
        return spark.table(f"{database}.{table}")

    quotes, trades = (spark.table(f"{database}.{t}") for t in LOADED)
    quote_1s = put("quotes_1s", quote_bars(quotes.drop("mid", "spread").withColumnsRenamed(RAW_QUOTE_NAMES)))
    trade_1s = put("trades_1s", bars_of_trades(trades.withColumnRenamed("qty", "amount").withColumn("ts", bar_start("timestamp", 1))))
    built = put("features_1s", features(quote_1s, trade_1s))
    rows = complete_rows(built.select(*DEFAULT_KEYS, "ts", "mid", *FACTOR_INPUTS))
    put("factors_1s", score_factor(rows, fit_factor_wide(rows, DEFAULT_KEYS), DEFAULT_KEYS).select(*FACTOR_COLUMNS))


def describe_market(spark: SparkSession, database: str) -> DataFrame:
    """What the database holds: a row for each table and column, with its type, the table's rows and the column's missing values."""
    parts = []
    for t in (*LOADED, *DERIVED):
        rows = spark.table(f"{database}.{t}")
        facts = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.count_if(F.col(f.name).isNull()).alias("n_null"))
            for f in rows.schema
        ]
        counted = rows.agg(F.count("*").alias("n_rows"), F.array(*facts).alias("facts")).select("n_rows", F.explode("facts").alias("fact"))
        parts.append(counted.select(F.lit(t).alias("table_name"), "fact.column_name", "fact.data_type", "n_rows", "fact.n_null"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found
