"""Parent orders and their execution windows over the aligned market grid.

Orders are one row per revision; the current order is the highest revision.
A covered order's window is its first ``horizon`` grid seconds at or after
``start_ts``. Orders that begin in the same hour meet the market states of that
time together, in an equi-join.

Everything per order is bounded by its horizon, so order-level windows and
grouped functions never hold more than one order's steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.columns import MICROS_PER_SECOND, normalized_side, passive_draw

ORDER_COLUMNS = ["order_id", "revision", "symbol", "session", "side", "start_ts", "order_qty", "horizon", "updated_at"]

# Urgency quantiles that split an order's window into low / normal / high regimes.
URGENCY_QUANTILES = (0.20, 0.80)
# Percentiles of trailing volume that scale the passive fill probability.
VOLUME_PERCENTILES = (0.05, 0.95)
# Passive fill probability range: p = 0.05 + 0.9 * scaled volume, within [0.05, 0.95].
P_FILL_MIN, P_FILL_MAX = 0.05, 0.95
P_FILL_SPAN = 0.9
P_FILL_FALLBACK = 0.5

# Orders meet the market states of their lot: those of a series that begin in one hour, up to so many steps.
SECONDS_PER_HOUR = 3600
STEPS_PER_LOT = 250_000
LOT_KEYS = ["symbol", "session", "lot"]


def current_orders(parent_orders: DataFrame) -> DataFrame:
    """One row per order_id: the highest revision, then the latest ``updated_at``.

    Repeated identical rows count once; the choice is deterministic even on
    full ties because the remaining fields break them.
    """
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "revision", "updated_at")]
    latest = F.max(F.struct("revision", "updated_at", *rest)).alias("r")
    g = parent_orders.groupBy("order_id").agg(latest)
    return g.select("order_id", *[F.col(f"r.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"]).select(*ORDER_COLUMNS)


def merge_order_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert ``revisions`` into a current-orders table by order_id.

    An older revision never replaces a newer one, and applying the same
    revisions again (or in another order) gives the same table.
    """
    return current_orders(current.select(*ORDER_COLUMNS).unionByName(revisions.select(*ORDER_COLUMNS)))


def order_rule_failures(current: DataFrame) -> DataFrame:
    """One row per current order and failed rule: 'side' (not BUY after trim/upper-case),
    'quantity' (NULL or <= 0), 'horizon' (NULL or <= 0)."""
    reasons = F.array(
        F.when(normalized_side("side").isNull() | (normalized_side("side") != "BUY"), F.lit("side")),
        F.when(F.col("order_qty").isNull() | (F.col("order_qty") <= 0), F.lit("quantity")),
        F.when(F.col("horizon").isNull() | (F.col("horizon") <= 0), F.lit("horizon")),
    )
    return current.select("order_id", F.explode(reasons).alias("reason")).where(F.col("reason").isNotNull())


def valid_orders(current: DataFrame) -> DataFrame:
    """Current orders the execution study can take: BUY, positive quantity and horizon."""
    ok = (
        (normalized_side("side") == "BUY")
        & F.col("order_qty").isNotNull() & (F.col("order_qty") > 0)
        & F.col("horizon").isNotNull() & (F.col("horizon") > 0)
    )
    return current.where(ok)


def order_coverage(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Orders with ``window_start`` (first known second at or after start_ts) and ``n_available``
    (seconds known from there on; 0 when the series is absent)."""
    b = states.groupBy("symbol", "session").agg(F.min("ts").alias("grid_first"), F.max("until").alias("grid_last"))
    o = orders.join(b, ["symbol", "session"], "left")
    start_us = F.unix_micros("start_ts")
    ceil_us = start_us + F.pmod(-start_us, F.lit(MICROS_PER_SECOND))
    first_us = F.greatest(F.unix_micros("grid_first"), ceil_us)
    avail = F.floor((F.unix_micros("grid_last") - first_us) / F.lit(MICROS_PER_SECOND)) + 1
    return o.withColumns(
        {
            "window_start": F.timestamp_micros(first_us),
            "n_available": F.coalesce(F.greatest(avail, F.lit(0)), F.lit(0)).cast("long"),
        }
    )


def uncovered_orders(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Orders whose horizon runs past the known market: set aside instead of executed."""
    c = order_coverage(orders, states)
    return c.where(F.col("n_available") < F.col("horizon")).select("order_id", "symbol", "session", "horizon", "n_available")


def order_lots(work: DataFrame) -> DataFrame:
    """Per series and hour: the steps of the orders that begin in it come in so many ``pieces``, and end by ``lot_until``."""
    sizes = work.groupBy("symbol", "session", "hour").agg(F.sum(F.col("horizon").cast("long")).alias("steps"), F.max("window_end").alias("lot_until"))
    return sizes.withColumn("pieces", F.ceil(F.col("steps") / STEPS_PER_LOT)).drop("steps")


def order_spells(orders: DataFrame, states: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each covered order with the market states of its horizon, one row for each state that it meets.

    A state holds from step ``step`` on for ``seconds`` steps. Orders of a series that begin in the same hour
    form a ``lot`` (several, if they are many), and each lot gets the states of its time. So orders and
    states move to where they meet, and what comes of them, many times larger, need not move at all.
    ``tasks`` is the number of partitions; by default Spark chooses.
    """
    hour = lambda at: F.floor(F.unix_seconds(at) / SECONDS_PER_HOUR)
    covered = order_coverage(orders, states).where(F.col("n_available") >= F.col("horizon"))
    ends = F.timestamp_micros(F.unix_micros("window_start") + (F.col("horizon") - 1).cast("long") * MICROS_PER_SECOND)
    work = covered.select("order_id", "symbol", "session", "order_qty", "horizon", "window_start", ends.alias("window_end"), hour("window_start").alias("hour"))
    lots, series_hour = order_lots(work), ["symbol", "session", "hour"]
    lot = lambda piece: F.struct("hour", piece.cast("long").alias("piece")).alias("lot")
    work = work.join(lots.drop("lot_until"), series_hour).select(*LOT_KEYS[:2], lot(F.pmod(F.xxhash64("order_id"), "pieces")), "order_id", "order_qty", "horizon", "window_start", "window_end")

    # Lots and states meet in the first hour that they share.
    asked = lots.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
    asked = asked.select("symbol", "session", lot(F.col("piece")), F.explode(F.sequence("hour", hour("lot_until"))).alias("hour"), "lot_until")
    known = states.withColumnsRenamed({"ts": "state_from", "until": "state_until"}).withColumn("hour", F.explode(F.sequence(hour("state_from"), hour("state_until"))))
    first_shared = F.col("hour") == F.greatest(hour("state_from"), F.col("lot.hour"))
    known = known.join(asked, series_hour).where(first_shared & (F.col("state_from") <= F.col("lot_until"))).drop("hour", "lot_until")

    if tasks:
        work, known = work.repartition(tasks, *LOT_KEYS), known.repartition(tasks, *LOT_KEYS)
    from_, until = F.greatest("window_start", "state_from"), F.least("window_end", "state_until")
    spells = work.join(known, LOT_KEYS).where((F.col("state_from") <= F.col("window_end")) & (F.col("state_until") >= F.col("window_start"))).withColumns({
        "step": (F.unix_seconds(from_) - F.unix_seconds("window_start") + 1).cast("int"),
        "seconds": (F.unix_seconds(until) - F.unix_seconds(from_) + 1).cast("int"),
    })
    return spells.drop("state_from", "state_until", "window_end")


def spell_steps(spells: DataFrame) -> DataFrame:
    """One row for every step of the spells, with its second ``ts``. Nothing is shuffled."""
    each = F.explode(F.sequence("step", F.col("step") + F.col("seconds") - 1))
    steps = spells.select(*[c for c in spells.columns if c not in ("step", "seconds")], each.alias("step"))
    ts = F.timestamp_micros(F.unix_micros("window_start") + (F.col("step") - 1).cast("long") * MICROS_PER_SECOND)
    return steps.withColumn("ts", ts).drop("window_start")


def order_windows(orders: DataFrame, states: DataFrame) -> DataFrame:
    """One row per covered order and step (1..horizon) with the market state of that second."""
    return spell_steps(order_spells(orders, states)).drop("lot")


def order_keys(rows: DataFrame) -> list[str]:
    """What tells orders apart. Rows that were dealt out by lots stay where they are when grouped by these."""
    return ["order_id", *LOT_KEYS] if "lot" in rows.columns else ["order_id"]


def _weight(windows: DataFrame) -> Column:
    """How many steps a row stands for: its ``seconds`` if it is a spell, else one."""
    return F.col("seconds") if "seconds" in windows.columns else F.lit(1)


def with_regimes(windows: DataFrame, q_low: float = URGENCY_QUANTILES[0], q_high: float = URGENCY_QUANTILES[1]) -> DataFrame:
    """Adds u_low, u_high (exact quantiles of the window's urgency, linear interpolation) and regime.

    Takes steps or spells.
    """
    w = Window.partitionBy(*order_keys(windows))
    u = F.col("urgency_pca1")
    q = F.percentile(u, F.array(F.lit(q_low), F.lit(q_high)), _weight(windows)).over(w)
    x = windows.withColumn("_uq", q).withColumns({"u_low": F.col("_uq")[0], "u_high": F.col("_uq")[1]}).drop("_uq")
    regime = F.when(u >= F.col("u_high"), "high").when(u <= F.col("u_low"), "low").otherwise("normal")
    return x.withColumn("regime", regime)


def with_fill_probability(windows: DataFrame, lo: float = VOLUME_PERCENTILES[0], hi: float = VOLUME_PERCENTILES[1]) -> DataFrame:
    """Adds p_fill_passive: vol_60s scaled between the window's 5th and 95th percentiles,
    clipped to [0, 1] and mapped to [0.05, 0.95]. 0.5 on every step when a percentile is
    missing or the range is empty; NULL where vol_60s is NULL. Takes steps or spells."""
    w = Window.partitionBy(*order_keys(windows))
    v = F.col("vol_60s")
    q = F.percentile(v, F.array(F.lit(lo), F.lit(hi)), _weight(windows)).over(w)
    x = windows.withColumn("_vq", q).withColumns({"_v_lo": F.col("_vq")[0], "_v_hi": F.col("_vq")[1]})
    v_lo, v_hi = F.col("_v_lo"), F.col("_v_hi")
    degenerate = v_lo.isNull() | v_hi.isNull() | F.isnan(v_lo) | F.isnan(v_hi) | (v_hi <= v_lo)
    scaled = (v - v_lo) / (v_hi - v_lo)
    clipped = F.when(scaled.isNotNull(), F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)))
    p = F.lit(P_FILL_MIN) + F.lit(P_FILL_SPAN) * clipped
    p = F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(P_FILL_MIN)), F.lit(P_FILL_MAX)))
    return x.withColumn("p_fill_passive", F.when(degenerate, F.lit(P_FILL_FALLBACK)).otherwise(p)).drop("_vq", "_v_lo", "_v_hi")


def with_passive_draws(df: DataFrame, seed: int = 0) -> DataFrame:
    """Adds the shared draw ``u`` and ``passive_ok`` = u < p_fill_passive (false when p is NULL)."""
    u = passive_draw("order_id", "step", seed)
    return df.withColumn("u", u).withColumn(
        "passive_ok", F.coalesce(F.col("u") < F.col("p_fill_passive"), F.lit(False))
    )


def order_slices(spells: DataFrame, seed: int = 0) -> DataFrame:
    """One row per order and step: schedule target, market state, regime, fill probability and draw.

    Spells that come in lots stay where they are, others are dealt out by order once. The order's statistics,
    its steps and a replay of them all follow in that partitioning, so steps are never shuffled.
    """
    x = with_passive_draws(spell_steps(with_fill_probability(with_regimes(spells))), seed)
    target = F.col("step").cast("double") * (F.col("order_qty") / F.col("horizon").cast("double"))
    return x.select(
        "order_id", "symbol", "session", F.col("step").cast("int").alias("step"), "ts",
        "order_qty", F.col("horizon").cast("int").alias("horizon"),
        target.alias("target_qty"),
        "mid", "best_bid", "best_ask",
        F.col("urgency_pca1").alias("urgency"),
        "regime", "p_fill_passive", "passive_ok",
        "u_low", "u_high", "vol_60s", "u", *[c for c in ("lot",) if c in x.columns],
    )
