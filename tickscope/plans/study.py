"""The execution study as staged Spark plans.

    ticks ─► features ─► factor model ─► factors ─► market states ─► order slices ─► fills ─► summaries

Tables with several readers (features, factors, states) are
written once to the run's folder in shared storage and scanned back, which
cuts the lineage: later stages never recompute the tick aggregation, and a
lost executor only costs the stage it was running.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.operators.align import market_states, scored_states, unscored_states
from tickscope.operators.bars import DEFAULT_KEYS
from tickscope.operators.factor import (
    FACTOR_INPUTS,
    complete_rows,
    fit_factor_wide,
    model_long,
    score_factor,
)
from tickscope.operators.orders import current_orders, order_slices, order_spells, uncovered_orders, valid_orders
from tickscope.operators.replay import replay_orders
from tickscope.plans.market import build_features
from tickscope.sources.datasets import stage, write_dataset

FACTOR_COLUMNS = ["symbol", "session", "ts", "mid", *FACTOR_INPUTS, "urgency_pca1"]

# Order steps that one task works through.
STEPS_PER_TASK = 500_000


class EmptyFitError(RuntimeError):
    """Raised when no feature row has all factor inputs."""


def fit_model(features: DataFrame, work: str, keys: Sequence[str] = DEFAULT_KEYS, name: str = "model") -> DataFrame:
    """Fit one factor per series from complete feature rows and publish the (wide) model table.

    Fails when no series has a complete row.
    """
    keys = list(keys)
    rows = complete_rows(features.select(*keys, "ts", "mid", *FACTOR_INPUTS))
    wide = stage(fit_factor_wide(rows, keys), f"{work}/{name}")
    if wide.limit(1).count() == 0:
        raise EmptyFitError("no feature row has all factor inputs; the factor cannot be fitted")
    return wide


def model_table(wide: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    return model_long(wide, keys).select(
        *keys, "feature", "mean", "scale", "loading", "explained_ratio", F.col("n_rows").cast("long").alias("n_rows")
    )


def score(features: DataFrame, wide: DataFrame, work: str) -> DataFrame:
    """The factors table: every complete feature row with its ``urgency_pca1``, written by session."""
    rows = complete_rows(features.select("symbol", "session", "ts", "mid", *FACTOR_INPUTS))
    return stage(score_factor(rows, wide, DEFAULT_KEYS).select(*FACTOR_COLUMNS), f"{work}/factors", ["session"])


@dataclass
class Market:
    features: DataFrame
    model: DataFrame
    factors: DataFrame
    states: DataFrame


def prepare_market(quote_ticks: DataFrame, trade_ticks: DataFrame, work: str) -> Market:
    """Features, factor model, factors and market states, each written under ``work``."""
    feats = stage(build_features(quote_ticks, trade_ticks, 1), f"{work}/features", ["session"])
    wide = fit_model(feats, work)
    factors = score(feats, wide, work)
    states = stage(market_states(feats, factors), f"{work}/states", ["session"])
    return Market(feats, wide, factors, states)


def prepare_states(quote_ticks: DataFrame, trade_ticks: DataFrame, work: str) -> DataFrame:
    """The market states alone. One table is written on the way, and bars move to their series only once."""
    unscored = stage(unscored_states(build_features(quote_ticks, trade_ticks, 1)), f"{work}/states", ["session"])
    return scored_states(unscored, fit_model(unscored.where("complete"), work))


def study_orders(parent_orders: DataFrame) -> DataFrame:
    """Current parent orders that pass validation."""
    return valid_orders(current_orders(parent_orders))


def prepare_slices(parent_orders: DataFrame, states: DataFrame, work: str, seed: int = 0) -> DataFrame:
    """Order slices of every covered valid order; the uncovered orders are written under ``work``.

    The slices are many times larger than what they are made of, so they are left to be computed where they are used.
    """
    orders = study_orders(parent_orders)
    write_dataset(uncovered_orders(orders, states), f"{work}/uncovered_orders")
    steps = orders.agg(F.sum(F.col("horizon").cast("long"))).first()[0] or 0
    # Orders say little about the number of their steps, so Spark cannot choose the number of tasks by their size.
    tasks = max(orders.sparkSession.sparkContext.defaultParallelism, steps // STEPS_PER_TASK)
    return order_slices(order_spells(orders, states, int(tasks)), seed)


def replay(slices: DataFrame, policies: DataFrame, work: str) -> DataFrame:
    """The fills table of every order under every policy, written under ``work``."""
    return stage(replay_orders(slices, policies), f"{work}/fills")
