"""The feature table maintained while quote and trade ticks stream in.

Features look back over up to 60 bars of their series, and a late tick can change a bar that later
rows have already used. So each micro-batch first brings the bars up to date, then computes every
touched series (at most 86,400 bars) anew and replaces it in the feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickscope.operators.bars import QUOTE_BAR_FIELDS, TRADE_BAR_FIELDS
from tickscope.operators.features import features
from tickscope.plans.incremental import BAR_PARTITIONS, with_series_folder
from tickscope.sources.datasets import is_committed, matching, write_dataset
from tickscope.sources.ticks import QUOTE_COLUMNS, TRADE_COLUMNS, with_series
from tickscope.streaming.bars import update_quote_bars, update_trade_bars

_KEYS = "symbol string, session date, ts timestamp, "
QUOTE_BARS = _KEYS + ", ".join(f"{c} double" for c in QUOTE_BAR_FIELDS)
TRADE_BARS = _KEYS + ", ".join(f"{c} {'long' if c == 'n_trades' else 'double'}" for c in TRADE_BAR_FIELDS)


def tagged_ticks(quote_ticks: DataFrame, trade_ticks: DataFrame) -> DataFrame:
    """One stream of both feeds, tagged with ``feed``."""
    q = quote_ticks.select("source_file", *QUOTE_COLUMNS).withColumn("feed", F.lit("quotes"))
    t = trade_ticks.select("source_file", *TRADE_COLUMNS).withColumn("feed", F.lit("trades"))
    return q.unionByName(t, allowMissingColumns=True)


def feature_sink(work: str):
    """The ``foreachBatch`` function that keeps ``<work>/features`` current."""
    quotes, trades = f"{work}/quote_bars", f"{work}/trade_bars"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = [
            update_quote_bars(batch.where("feed = 'quotes'"), batch_id, quotes),
            update_trade_bars(batch.where("feed = 'trades'"), batch_id, trades),
        ]
        if not is_committed(spark, quotes):
            return
        series = with_series(new[0].select("source_file", "symbol", "timestamp").union(new[1].select("source_file", "symbol", "timestamp")))
        series = series.select("symbol", "session").distinct()
        days = [r.session for r in series.select("session").distinct().collect()]

        def bars(path: str, schema: str) -> DataFrame:
            stored = spark.read.schema(schema).parquet(path) if is_committed(spark, path) else spark.createDataFrame([], schema)
            return matching(stored.where(F.col("session").isin(days)), series, ["symbol", "session"])

        write_dataset(with_series_folder(features(bars(quotes, QUOTE_BARS), bars(trades, TRADE_BARS))), f"{work}/features", BAR_PARTITIONS, if_exists="partitions")

    return sink


def start_features(quote_ticks: DataFrame, trade_ticks: DataFrame, work: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep ``<work>/features`` current while both tick streams arrive."""
    w = tagged_ticks(quote_ticks, trade_ticks).writeStream.option("checkpointLocation", checkpoint).foreachBatch(feature_sink(work))
    return w.trigger(**(trigger or {"availableNow": True})).start()
