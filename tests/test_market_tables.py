"""Lasting market tables equal those built in one go, whatever the order of the sessions."""

import os

import pytest

from helpers import assert_same, spark_rows
from tickscope import jobs
from tickscope.plans.market_tables import scored_features, sessions, update_session
from tickscope.sources.ticks import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions_in_any_order_and_again_give_the_same_tables(spark, data_root, tmp_path, folder):
    sf_dir, key = os.path.join(data_root, folder), ["symbol", "session", "ts"]
    stored = spark_rows(jobs.update_market_tables(spark, sf_dir, str(tmp_path / "in_order")))
    features, factors = spark_rows(jobs.build_features(spark, sf_dir)), spark_rows(jobs.build_factor(spark, sf_dir))
    shared = [c for c in stored.columns if c in features.columns]
    assert_same(stored[shared], features[shared], key)
    assert stored["urgency_pca1"].notna().sum() == len(factors)

    q, t = read_table(spark, sf_dir, "quote_ticks"), read_table(spark, sf_dir, "trade_ticks")
    days = sessions(q, t)
    for day in [*reversed(days), days[0]]:
        tables = update_session(q, t, day, str(tmp_path / "reversed"))
    assert_same(spark_rows(scored_features(tables).select(*stored.columns)), stored, key)
    assert tables["quotes"].count() == q.count()


def test_order_jobs_read_the_tables_instead_of_ticks(spark, data_root, tmp_path):
    sf_dir = os.path.join(data_root, "sf0.01")  # the smallest tables with orders that the market covers
    want = spark_rows(jobs.order_slices(spark, sf_dir))
    jobs.update_market_tables(spark, sf_dir, str(tmp_path / "market"))
    (tmp_path / "orders").mkdir()
    os.symlink(os.path.join(sf_dir, "parent_orders.parquet"), tmp_path / "orders" / "parent_orders.parquet")
    spark.conf.set(jobs.MARKET_TABLES, str(tmp_path / "market"))
    try:
        got = spark_rows(jobs.order_slices(spark, str(tmp_path / "orders")))  # there are no ticks in this folder
    finally:
        spark.conf.unset(jobs.MARKET_TABLES)
    assert len(want)
    assert_same(got, want, ["order_id", "step"])
