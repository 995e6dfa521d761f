"""The two policy sweeps agree where neither changes the policy."""

from helpers import assert_same, spark_rows
from tickscope import jobs

COLS = ["policy", "n_orders", "filled_qty", "slippage", "cross_events", "passive_fill_events",
        "passive_no_fill_events", "final_cross_used"]


def test_unscaled_rows_of_both_sweeps_match(spark, sf):
    sf_dir = sf
    fill = jobs.fill_fraction_sweep(spark, sf_dir)
    tol = jobs.policy_tolerance_sweep(spark, sf_dir)
    assert fill.columns == ["policy", "fill_scale", *COLS[1:]]
    assert fill.count() > 0 and fill.select("policy").distinct().count() * 3 == fill.count()
    got = spark_rows(fill.where("fill_scale = 1.0").select(*COLS))
    want = spark_rows(tol.where("tol_scale = 1.0").select(*COLS))
    assert len(got) > 0
    assert_same(got, want, ["policy"], rel=1e-9, abs_=1e-12)
