"""Fill progress tracked while recorded child fills stream in.

Fills arrive out of log order and some are resent. Each micro-batch is stored, and the logs it
touches are summed up anew from all their stored fills, by the operators that serve whole tables.
Stored fills and summaries lie in folders by the day of their order, so a batch reads and
rewrites the days it touches and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickscope.operators.costs import LOG_KEYS, fill_progress_summary, schedule_progress
from tickscope.operators.fills import FILL_COLUMNS, check_fills, valid_fills, with_order_terms
from tickscope.plans.incremental import upsert
from tickscope.sources.datasets import batch_dir
from tickscope.streaming.store import keep


def fill_sink(current_orders: DataFrame, table_path: str):
    """The ``foreachBatch`` function that keeps the summaries in ``table_path`` current.

    Fills that break a rule of the fills table, or whose order is unknown, are passed over. The
    day of an order must stay the same in all its revisions.
    """
    days = current_orders.select("order_id", F.col("session").alias("order_session"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        valid = valid_fills(check_fills(batch, current_orders)).join(days, "order_id")
        new, stored = keep(valid, f"{table_path}_fills", "order_session", batch_id)
        if new.isEmpty():
            return
        logs = stored.join(new.select(*LOG_KEYS).distinct(), LOG_KEYS, "left_semi").select(*FILL_COLUMNS).distinct()
        summary = fill_progress_summary(schedule_progress(with_order_terms(logs, current_orders))).join(days, "order_id")
        upsert(table_path, summary, LOG_KEYS, ["order_session"], batch_dir(batch.sparkSession, f"{table_path}_staging", batch_id))

    return sink


def start_fill_progress(child_fills: DataFrame, current_orders: DataFrame, table_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table_path`` equal to the fill progress summary of every fill seen so far.

    ``current_orders`` is a table, not a stream: one row for each order, with its ``session``.
    """
    writer = child_fills.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fill_sink(current_orders, table_path))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
