"""Recorded child fills: de-duplicate, validate and attach the current parent order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILL_ACTIONS = ["cross", "passive_fill", "passive_no_fill", "final_cross", "done"]
FILL_COLUMNS = [
    "fill_id", "order_id", "mode", "step", "log_seq", "ts", "action", "exec_qty", "exec_px",
    "mid", "best_bid", "best_ask", "urgency", "p_fill_passive",
]


def _first_failed_rule() -> F.Column:
    """Name of the first fills-schema rule a row breaks, NULL when it passes all of them."""
    q, px = F.col("exec_qty"), F.col("exec_px")
    return (
        F.when(~F.coalesce(F.col("action").isin(FILL_ACTIONS), F.lit(False)), F.lit("action"))
        .when(q.isNull() | (q < 0), F.lit("exec_qty"))
        .when((q > 0) & px.isNull(), F.lit("exec_px"))
        .when(~F.col("_known_order"), F.lit("order_id"))
    )


def check_fills(child_fills: DataFrame, parent_orders: DataFrame) -> DataFrame:
    """Distinct fill rows with a ``reason`` column: NULL for valid rows, else the first failed rule
    ('action', 'exec_qty', 'exec_px', 'order_id' in that order)."""
    known = parent_orders.select("order_id").distinct().withColumn("_known_order", F.lit(True))
    d = child_fills.select(*FILL_COLUMNS).dropDuplicates()
    j = d.join(known, "order_id", "left").withColumn("_known_order", F.coalesce("_known_order", F.lit(False)))
    return j.select(*FILL_COLUMNS, _first_failed_rule().alias("reason"))


def valid_fills(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*FILL_COLUMNS)


def quarantined_fills(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def with_order_terms(fills: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Fills with ``order_qty`` and ``horizon`` of their current parent order."""
    return fills.join(current_orders.select("order_id", "order_qty", "horizon"), "order_id", "left")
