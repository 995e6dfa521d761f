"""Sums over any interval of time as the difference of two running totals.

However long the interval and however many of them there are, each event is read once: events and
moments meet in short stretches of time, and whole stretches are summed up apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.columns import MICROS_PER_SECOND

STRETCH_US = 60 * MICROS_PER_SECOND
#: Totals are exact to this many digits, so that differences of large totals lose none.
EXACT = "decimal(28,10)"


def totals_before(moments: DataFrame, events: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``moments`` (``keys``, ``at`` in epoch microseconds, …) with the sums of ``values`` over all ``events`` before ``at``.

    ``events`` has the same keys and its own ``at``. Missing values, NaN and infinity add nothing. Moments
    without a key or a time have no totals.
    """
    keys, values = list(keys), list(values)
    stretch = F.floor(F.col("at") / STRETCH_US).alias("stretch")
    exact = events.select(*keys, stretch, "at", *[F.col(v).try_cast(EXACT).alias(v) for v in values])
    sums = exact.groupBy(*keys, "stretch", "at").agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("decimal(38,10)").alias(v) for v in values])
    asked = moments.select(*keys, stretch, "at", F.struct(*moments.columns).alias("moment"))

    whole = sums.groupBy(*keys, "stretch").agg(*[F.sum(v).alias(v) for v in values])
    stretches = whole.unionByName(asked.select(*keys, "stretch").distinct(), allowMissingColumns=True).groupBy(*keys, "stretch").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row a minute
    before = stretches.select(*keys, "stretch", *[F.sum(v).over(earlier).alias(f"_{v}") for v in values])

    # A moment comes before the events of its own time.
    so_far = Window.partitionBy(*keys, "stretch").orderBy("at", F.col("moment").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = sums.unionByName(asked, allowMissingColumns=True).withColumns({v: F.sum(v).over(so_far) for v in values})
    total = lambda v: F.when(F.col("at").isNotNull(), F.coalesce(v, F.lit(0)) + F.coalesce(f"_{v}", F.lit(0))).alias(v)
    return both.where("moment is not null").join(before, [*keys, "stretch"], "left").select("moment.*", *map(total, values))


def interval_sums(intervals: DataFrame, events: DataFrame, keys: Sequence[str], values: Sequence[str], id: str) -> DataFrame:
    """(``id``, ``values``): the sums over the events from ``since``, included, to ``until``, excluded, of each interval.

    ``intervals`` has ``id``, which is unique, ``keys``, ``since`` and ``until`` in epoch microseconds. One that ends
    before it begins sums up nothing, and one without a beginning or an end has no sums.
    """
    known = F.col("since").isNotNull() & F.col("until").isNotNull()
    end = lambda sign, at: F.struct(F.lit(sign).alias("sign"), F.when(known, at).alias("at"))
    ends = F.explode(F.array(end(-1, F.col("since")), end(1, F.greatest("since", "until"))))
    moments = intervals.select(id, *keys, ends.alias("end")).select(id, *keys, "end.sign", "end.at")
    difference = lambda v: F.sum(F.when(F.col("sign") > 0, F.col(v)).otherwise(-F.col(v))).cast("double").alias(v)
    return totals_before(moments, events, keys, values).groupBy(id).agg(*map(difference, values))
