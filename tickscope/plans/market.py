"""Ticks to features: the market-data half of the study as one lazy plan.

``quote_ticks``/``trade_ticks`` (raw layout) → bars → joined bars → features.
Rows cross executors at the two bar aggregates and at the window's
repartition by series; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickscope.operators.bars import DEFAULT_KEYS, quote_bars, trade_bars
from tickscope.operators.features import features

FACTOR_INPUTS = ["spread", "rv_60s", "ofi_60s", "vol_60s", "book_imbalance"]


def build_features(
    quote_ticks: DataFrame,
    trade_ticks: DataFrame,
    bar_seconds: int = 1,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Features per series and bar from raw quote and trade ticks.

    With ``keys=("symbol",)`` each symbol is one continuous series across days
    (use coarse bars then: a series is one window task).
    """
    qb = quote_bars(quote_ticks, bar_seconds, keys)
    tb = trade_bars(trade_ticks, bar_seconds, keys)
    return features(qb, tb, keys)
