"""Physical plan shape: partitioned windows, pruned scans, Python only where it is needed."""

import os
import re

from tickscope.operators.bars import trade_bars
from tickscope.plans.market import build_features
from tickscope.sources.ticks import read_table

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|MapInArrow|PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> list[list[str]]:
    """Hash-partitioning keys of every exchange, without expression ids."""
    out = []
    for keys in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text):
        out.append([re.sub(r"#\d+L?", "", k.strip()) for k in keys.split(",")[:-1]])
    return out


def features(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    return build_features(read_table(spark, sf, "quote_ticks"), read_table(spark, sf, "trade_ticks"), 1)


def test_feature_plan_has_no_single_partition_and_one_window_exchange(spark, data_root):
    text = plan(features(spark, data_root))
    assert "SinglePartition" not in text
    series = [k for k in exchanges(text) if k == ["symbol", "session"]]
    assert len(series) == 1, exchanges(text)


def test_feature_plan_reads_only_needed_columns(spark, data_root):
    text = plan(features(spark, data_root))
    scans = [re.sub(r"#\d+L?", "", cols).split(",") for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", text)]
    quote = [cols for cols in scans if "bid_price" in cols]
    assert quote
    # Quote bars need neither the venue nor any trade column.
    for cols in quote:
        assert "exchange" not in cols and "side" not in cols and "timestamp" in cols


def test_raw_trades_move_once_for_one_second_bars(spark, data_root):
    trades = read_table(spark, os.path.join(data_root, "sf0.001"), "trade_ticks")
    assert len(re.findall("Exchange", plan(trade_bars(trades)))) == 1
    assert len(exchanges(plan(trade_bars(trades, 60)))) == 2  # the second one moves sums


def test_feature_plan_runs_no_python(spark, data_root):
    assert not PYTHON_NODES.search(plan(features(spark, data_root)))
