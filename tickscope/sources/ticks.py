"""Tick sources: vendor CSV files and tables already loaded row for row.

Raw ticks arrive as one CSV per venue, feed, day and symbol. Columns are bound
by *name*, never by position, through the header of each file. Files delivered without a
``symbol`` column take the symbol from the file name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.columns import resolved_symbol, utc_session

# Raw columns of each feed and their types (vendor CSV layout).
QUOTE_COLUMNS = {
    "exchange": "string",
    "symbol": "string",
    "timestamp": "bigint",
    "local_timestamp": "bigint",
    "ask_amount": "double",
    "ask_price": "double",
    "bid_price": "double",
    "bid_amount": "double",
}
TRADE_COLUMNS = {
    "exchange": "string",
    "symbol": "string",
    "timestamp": "bigint",
    "local_timestamp": "bigint",
    "id": "string",
    "side": "string",
    "price": "double",
    "amount": "double",
}
FEED_COLUMNS = {"quotes": QUOTE_COLUMNS, "trades": TRADE_COLUMNS}
# Columns a file may lack: the symbol then comes from the file name.
OPTIONAL_COLUMNS = {"symbol"}
# The widest file that is read; columns beyond are passed over.
MOST_COLUMNS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tick_csv(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    """All vendor CSV files of one feed below the folder ``archive``, each bound by its own header.

    The order of the columns may differ from file to file, and columns that the feed does not have
    are passed over. ``source_file`` is the file's path within the archive. An empty field is NULL.
    The job fails at a file whose header lacks a column other than ``symbol``.
    """
    if feed not in FEED_COLUMNS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(FEED_COLUMNS)}")
    wanted = FEED_COLUMNS[feed]
    fields = [f"_c{i}" for i in range(MOST_COLUMNS)]
    lines = (
        spark.read.schema(", ".join(f"{c} string" for c in fields))
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*_{feed}_*.csv*")
        .csv(archive)
        .select(F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B"))).alias("file"), F.array(*fields).alias("fields"))
    )
    is_header = F.array_contains("fields", "local_timestamp")
    headers = lines.where(is_header).groupBy("file").agg(F.first("fields").alias("header"))  # one row a file
    place = lambda name: F.array_position("header", name)
    lacking = F.filter(F.array(*map(F.lit, set(wanted) - OPTIONAL_COLUMNS)), lambda name: ~F.coalesce(F.array_contains("header", name), F.lit(False)))
    stop = F.raise_error(F.concat(F.lit("columns missing in "), "file", F.lit(": "), F.array_join(lacking, ", "))).cast("string")
    # Each file is named below the archive; its scheme and the folders above are the reader's business.
    name = F.regexp_extract("file", rf"/{re.escape(archive.rstrip('/').rpartition('/')[2])}/(.*)$", 1)
    bound = lines.where(~F.coalesce(is_header, F.lit(False))).join(headers, "file", "left")
    value = lambda c: F.when(F.coalesce(place(c), F.lit(0)) > 0, F.get("fields", (place(c) - 1).cast("int")))
    return bound.select(
        F.when(F.size(lacking) > 0, stop).otherwise(name).alias("source_file"), *[value(c).cast(kind).alias(c) for c, kind in wanted.items()]
    )


def with_series(ticks: DataFrame) -> DataFrame:
    """Add the series keys: ``symbol`` (column, else file name) and UTC ``session``."""
    return ticks.withColumns(
        {
            "symbol": resolved_symbol("symbol", "source_file"),
            "session": utc_session("timestamp"),
        }
    )
