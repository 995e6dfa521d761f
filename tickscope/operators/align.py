"""Gap-free one-second market grid per series, each column carried forward.

The grid spans every whole second from the series' first to last feature
bar. Each market column and the urgency factor take, separately, their latest
non-NULL value at or before the second (no age limit, so NULLs in existing
rows are overwritten too). Seconds before the first scored row are dropped.

The per-series span is bounded by a day (86,400 seconds), which bounds both
the generated sequence and the forward-fill window.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickscope.functions.columns import MICROS_PER_SECOND
from tickscope.operators.factor import FACTOR_INPUTS, score_factor

KEYS = ["symbol", "session"]
GRID_COLUMNS = [
    "mid", "spread", "rv_60s", "ofi_60s", "vol_60s", "book_imbalance", "urgency_pca1",
    "best_bid", "best_ask", "best_bid_sz", "best_ask_sz",
]


def attach_factor(features: DataFrame, factors: DataFrame) -> DataFrame:
    """Feature rows with ``urgency_pca1`` from the factors table (NULL where unscored)."""
    f = features.select(*KEYS, "ts", *[c for c in GRID_COLUMNS if c != "urgency_pca1"])
    fa = factors.select(*KEYS, "ts", "urgency_pca1")
    return f.join(fa, [*KEYS, "ts"], "left")


def series_span(features: DataFrame) -> DataFrame:
    """Per series: first and last feature ts and the feature row count."""
    return features.groupBy(*KEYS).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_feature_rows")
    )


def gap_report(features: DataFrame) -> DataFrame:
    """Per series: how many empty seconds the grid inserts between the first and last bar."""
    s = series_span(features)
    n_grid = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(MICROS_PER_SECOND)).cast("long") + 1
    return s.select(
        *KEYS, "first_ts", "last_ts", "n_feature_rows",
        n_grid.alias("n_grid_rows"),
        (n_grid - F.col("n_feature_rows")).alias("n_gap_rows"),
    )


def _until(series: WindowSpec) -> Column:
    """The last second before the next bar, or the bar's own where there is none."""
    return F.coalesce(F.lead("ts").over(series) - F.expr("INTERVAL 1 SECOND"), F.col("ts")).alias("until")


def market_states(features: DataFrame, factors: DataFrame) -> DataFrame:
    """What is known of each series from one bar to the next, from the first scored bar on.

    One row a bar: every column holds its latest known value, from second ``ts`` to second
    ``until``. Written out second by second these are the aligned grid, which has many times the rows.
    """
    w = Window.partitionBy(*KEYS).orderBy("ts")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = attach_factor(features, factors).select(
        *KEYS, "ts",
        _until(w),
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in GRID_COLUMNS],
    )
    return known.where(F.col("urgency_pca1").isNotNull())


def unscored_states(features: DataFrame) -> DataFrame:
    """``market_states`` before any factor is fitted, so that features need not meet their factors later.

    Instead of its urgency a row has what that is made of: ``scored_<input>``, the factor inputs of the latest
    bar that has them all. ``complete`` tells whether this is the row's own bar.
    """
    w = Window.partitionBy(*KEYS).orderBy("ts")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    complete = reduce(and_, [F.col(c).isNotNull() & ~F.isnan(c) for c in FACTOR_INPUTS])
    known = features.withColumn("complete", complete).select(
        *KEYS, "ts", _until(w), "complete",
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in GRID_COLUMNS if c != "urgency_pca1"],
        *[F.last(F.when(F.col("complete"), F.col(c)), ignorenulls=True).over(upto).alias(f"scored_{c}") for c in FACTOR_INPUTS],
    )
    return known.where(F.col(f"scored_{FACTOR_INPUTS[0]}").isNotNull())


def scored_states(unscored: DataFrame, wide_model: DataFrame) -> DataFrame:
    """The market states, given the factor of each series."""
    apart = {c: f"latest_{c}" for c in FACTOR_INPUTS}
    rows = unscored.withColumnsRenamed(apart).withColumnsRenamed({f"scored_{c}": c for c in FACTOR_INPUTS})
    scored = score_factor(rows, wide_model, KEYS)
    return scored.select(*KEYS, "ts", "until", *[F.col(apart.get(c, c)).alias(c) for c in GRID_COLUMNS])


def aligned_grid(states: DataFrame) -> DataFrame:
    """The gap-free grid: a row for every second that each state lasts. Nothing is shuffled."""
    seconds = F.explode(F.sequence("ts", "until", F.expr("INTERVAL 1 SECOND")))
    return states.select(*KEYS, seconds.alias("ts"), *GRID_COLUMNS)
