"""Order steps are made where they are used: they are neither shuffled nor kept on the way."""

import datetime as dt
import json
import os
import re

import pyarrow as pa
import pytest
from tickscope import jobs
from tickscope.operators.orders import order_slices, spell_steps, with_fill_probability, with_regimes

POLICIES = "mode string, tol_normal double, tol_low double, tol_high double, cross_on_high boolean, fill_fraction double"


@pytest.fixture
def spells(spark):
    """Made-up states of one order of 10 steps."""
    start = dt.datetime(2026, 3, 2, 12)
    rows = [(1, "S", start.date(), 10.0, 10, start, step, seconds, 100.0, 99.0, 101.0, urgency, volume)
            for step, seconds, urgency, volume in [(1, 6, 0.0, 5.0), (7, 1, 3.0, None), (8, 3, 1.0, 9.0)]]
    return spark.createDataFrame(rows, "order_id long, symbol string, session date, order_qty double, horizon int, window_start timestamp, step int, seconds int, "
                                       "mid double, best_bid double, best_ask double, urgency_pca1 double, vol_60s double")


def test_spells_weigh_as_much_as_their_steps(spells):
    columns = ["step", "ts", "u_low", "u_high", "regime", "p_fill_passive"]
    late = spell_steps(with_fill_probability(with_regimes(spells))).select(*columns).orderBy("step").collect()
    assert late == with_fill_probability(with_regimes(spell_steps(spells))).select(*columns).orderBy("step").collect()
    assert [r.step for r in late] == list(range(1, 11)) and {r.u_high for r in late} == {1.0}


def written(spark, job: str) -> set[str]:
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/tickscope/{job}"
    return {table for run in os.listdir(folder) for table in os.listdir(f"{folder}/{run}")}


def test_only_named_tables_are_written(spark, sf):
    for job in ("policy_tolerance_sweep", "fill_fraction_sweep", "replay_slippage", "replay_orders"):
        assert getattr(jobs, job)(spark, sf).count() > 0
        tables = written(spark, job)
        assert "uncovered_orders" in tables and "slices" not in tables
        assert ("fills" in tables) == (job == "replay_orders")
