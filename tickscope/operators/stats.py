"""Grouped quantiles and previews.

Exact quantiles use Spark's ``percentile`` (linear interpolation at position
q * (n - 1)); it buffers one group's values, which is bounded here by a
series' bar count. ``percentile_approx`` gives a bounded-memory sketch with a
rank error of 1 / accuracy for unbounded groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 10_000


def group_quantiles(df: DataFrame, col: str, probs: Sequence[float], keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Exact quantiles of the non-NULL values of ``col`` per group, plus ``n_values``."""
    q = F.percentile(F.col(col), F.array(*[F.lit(float(p)) for p in probs]))
    g = df.groupBy(*keys).agg(q.alias("_q"), F.count(col).alias("n_values"))
    return g.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "n_values")


def approx_group_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], keys: Sequence[str], names: Sequence[str], accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Approximate quantiles (rank error about 1 / accuracy of the group size) and exact ``n_values``."""
    q = F.percentile_approx(F.col(col).cast("double"), [float(p) for p in probs], accuracy)
    g = df.groupBy(*keys).agg(q.alias("_q"), F.count(col).alias("n_values"))
    return g.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "n_values")


def first_rows(df: DataFrame, n: int, keys: Sequence[str], order: str = "ts", rank_name: str = "bar_rank") -> DataFrame:
    """The ``n`` earliest rows of each group, ranked from 1. Spark applies the limit per group
    before the shuffle, so a long series never moves more than ``n`` rows per task."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)
