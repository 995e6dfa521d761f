"""Quote and trade bars maintained continuously while ticks stream in.

A tick may come as late or as often as it likes, and a repeated batch changes nothing. Stored quote
bars keep the time of each field, so a batch's quotes are merged into them and never read again. Trades
count once however often they are sent, which bars alone cannot tell: they are stored, and the bars that
a batch touches are computed anew from all their trades.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickscope.operators.bars import TRADE_BAR_FIELDS, timed_quote_bars, trade_bars
from tickscope.plans.incremental import BAR_KEYS, merge_quote_bars, ticks_of, touched_bars, upsert_bars
from tickscope.sources.datasets import batch_dir
from tickscope.sources.ticks import TRADE_COLUMNS
from tickscope.streaming.store import keep

MICROS_PER_HOUR = 3_600_000_000


def update_quote_bars(ticks: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Merge a micro-batch into the quote bars in ``table``; returns its ticks."""
    if not ticks.isEmpty():
        merge_quote_bars(table, timed_quote_bars(ticks), batch_dir(ticks.sparkSession, f"{table}_staging", batch_id))
    return ticks


def update_trade_bars(ticks: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Store a micro-batch beside ``table`` and bring its trade bars up to date; returns its ticks as stored."""
    rows = ticks.select("source_file", *TRADE_COLUMNS).withColumn("hour", F.floor(F.col("timestamp") / MICROS_PER_HOUR))
    new, stored = keep(rows, f"{table}_ticks", "hour", batch_id)
    if not new.isEmpty():
        bars = trade_bars(ticks_of(stored.drop("hour"), touched_bars(new)))
        upsert_bars(table, bars, BAR_KEYS + TRADE_BAR_FIELDS, batch_dir(ticks.sparkSession, f"{table}_staging", batch_id))
    return new


def _start(ticks: DataFrame, update: Callable, table_path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        update(batch, batch_id, table_path)

    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_quote_bars(quote_ticks: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the quote bar table at ``table_path`` current while ``quote_ticks`` (a stream) arrives."""
    return _start(quote_ticks, update_quote_bars, table_path, checkpoint, trigger)


def start_trade_bars(trade_ticks: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the trade bar table at ``table_path`` current while ``trade_ticks`` (a stream) arrives."""
    return _start(trade_ticks, update_trade_bars, table_path, checkpoint, trigger)
