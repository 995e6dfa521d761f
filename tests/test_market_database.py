"""Market tables that any session finds by name."""

import os

import pytest

from helpers import assert_same, spark_rows
from test_operators import quotes, trades
from test_plans import plan
from tickscope import jobs
from tickscope.operators.align import attach_factor, market_states
from tickscope.plans.database import describe_market, load_market, rebuild_derived

KEY = ["symbol", "session", "ts"]
TABLES = {
    "quotes": jobs.ingest_quotes, "trades": jobs.ingest_trades, "quotes_1s": jobs.quote_bars,
    "trades_1s": jobs.trade_bars, "features_1s": jobs.build_features, "factors_1s": jobs.build_factor,
}


@pytest.fixture(scope="module")
def market(spark, data_root):
    jobs.market_database(spark, os.path.join(data_root, "odd"), "tick_market").collect()
    return "tick_market"


def test_a_new_session_finds_every_table(spark, data_root, market):
    other = spark.newSession()
    told = {(r.table_name, r.column_name): r for r in describe_market(other, "tick_market").collect()}
    for name, job in TABLES.items():
        want = spark_rows(job(spark, os.path.join(data_root, "odd")))
        got = spark_rows(other.table(f"{market}.{name}").select(*want.columns))
        keys = KEY if name.endswith("_1s") else [c for c in want.columns if c != "session"]
        assert_same(got, want, keys)
        assert {c for t, c in told if t == name} == set(want.columns)
        assert all(told[name, c].n_rows == len(want) and told[name, c].n_null == want[c].isna().sum() for c in want.columns)
    assert told["quotes_1s", "ts"].data_type == "timestamp" and told["trades_1s", "n_trades"].data_type == "bigint"


def test_a_second_load_fails_and_changes_nothing(spark, market):
    before = describe_market(spark, "tick_market").collect()
    with pytest.raises(FileExistsError):
        load_market(quotes(spark, [(0, 99, 101, 1, 1)]), trades(spark, [(0, "buy", 100, 1)]), "tick_market")
    rebuild_derived(spark, "tick_market")
    assert describe_market(spark, "tick_market").collect() == before


def test_series_are_joined_where_they_lie(spark, market):
    other = spark.newSession()
    other.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    other.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    features, factors = (other.table(f"{market}.{t}") for t in ("features_1s", "factors_1s"))
    assert "SortMergeJoin" in plan(attach_factor(features, factors)) and "Exchange" not in plan(attach_factor(features, factors))
    assert "Window" in plan(market_states(features, factors)) and "Exchange" not in plan(market_states(features, factors))


def test_a_market_too_short_for_factors_has_none(spark):
    name = load_market(quotes(spark, [(0, 99, 101, 1, 1)]), trades(spark, [(0, "buy", 100, 1)]))
    rows = {r.table_name: r.n_rows for r in describe_market(spark, name).collect()}
    assert rows == {"quotes": 1, "trades": 1, "quotes_1s": 1, "trades_1s": 1, "features_1s": 1, "factors_1s": 0}
