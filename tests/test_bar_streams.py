"""Bar streams: ticks count however late they come, and stopped or new streams lose none."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, spark_rows
from test_operators import QUOTE_SCHEMA, T0, TFILE, TRADE_SCHEMA
from tickscope.operators.bars import merged_quote_bars, quote_bars, timed_quote_bars
from tickscope.sources.ticks import read_table
from tickscope.streaming.bars import start_quote_bars, start_trade_bars, update_trade_bars

HOUR = 3_600_000_000


def trade(hour, number, symbol="0700"):
    return (TFILE, "v", symbol, T0 + hour * HOUR, 0, f"{hour}-{number}", "buy", 10.0, 1.0)


def counts(spark, path):
    schema = "symbol string, session date, ts timestamp, n_trades long"
    return sorted((r.symbol, r.hour, r.n_trades) for r in spark.read.schema(schema).parquet(str(path)).selectExpr("*", "hour(ts) as hour").collect())


def test_very_late_and_resent_trades_count_once(spark, tmp_path):
    drops = [[trade(0, 1), trade(0, 1)], [trade(20, 1)], [trade(0, 1), trade(0, 2), trade(20, 1)]]

    def run(checkpoint):
        stream = spark.readStream.schema(TRADE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True)
        query = start_trade_bars(stream.parquet(str(tmp_path / "drops")), str(tmp_path / "bars"), str(tmp_path / checkpoint))
        query.awaitTermination()
        return query

    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, TRADE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "drops" / f"d={i}"))
    query = run("checkpoint")
    assert counts(spark, tmp_path / "bars") == [("0700", 0, 2), ("0700", 20, 1)]
    assert all(not p["stateOperators"] for p in query.recentProgress)
    spark.createDataFrame([trade(0, 3)], TRADE_SCHEMA).write.parquet(str(tmp_path / "drops" / "d=3"))
    run("another")  # a new stream reads everything again, and its batches do not replace those of the first
    assert counts(spark, tmp_path / "bars") == [("0700", 0, 3), ("0700", 20, 1)]


def test_a_stop_while_publishing_loses_no_bar(spark, tmp_path):
    table = tmp_path / "bars"
    put = lambda batch_id, *rows: update_trade_bars(spark.createDataFrame(list(rows), TRADE_SCHEMA), batch_id, str(table))
    put(0, trade(0, 1), trade(1, 1), trade(0, 1, "B"))
    put(1, trade(1, 2))
    shutil.rmtree(table / "session=2019-11-01" / "series=symbol 0700")  # as a run leaves it that stops while publishing
    put(1, trade(1, 2))
    assert counts(spark, table) == [("0700", 0, 1), ("0700", 1, 2), ("B", 0, 1)]


def test_a_late_quote_updates_its_bar(spark, tmp_path):
    row = lambda at, local, bid: ("f", "v", "S", T0 + at, local, 1.0, bid and bid + 2, bid, 1.0)
    for i, rows in enumerate([[row(500, 1, 99.0)], [row(HOUR, 2, 50.0)], [row(400, 3, 98.0), row(600, 3, None), row(550, 3, 97.0)]]):
        spark.createDataFrame(rows, QUOTE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "drops" / f"d={i}"))
    stream = spark.readStream.schema(QUOTE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(str(tmp_path / "drops"))
    start_quote_bars(stream, str(tmp_path / "bars"), str(tmp_path / "checkpoint")).awaitTermination()
    assert [r.best_bid for r in spark.read.parquet(str(tmp_path / "bars")).orderBy("ts").collect()] == [97.0, 50.0]
    assert {p.name for p in tmp_path.iterdir()} == {"drops", "bars", "bars_staging", "checkpoint"}  # no old quotes are kept


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_quote_bars_equal_those_of_all_ticks(spark, data_root, folder):
    ticks = read_table(spark, os.path.join(data_root, folder), "quote_ticks")
    part = F.abs(F.hash("timestamp", "local_timestamp")) % 3
    pieces = [timed_quote_bars(ticks.where(part.isin(*some))) for some in ([0], [1, 2], [2, 0])]  # some ticks are in two pieces
    bars = pieces[2].unionByName(pieces[0]).unionByName(pieces[1])
    for seconds in (1, 60):
        got = spark_rows(merged_quote_bars(bars, seconds).drop("times"))
        assert_same(got, spark_rows(quote_bars(ticks, seconds)), ["symbol", "session", "ts"], rel=0, abs_=0)


def test_bars_without_times_give_way(spark):
    tick = spark.createDataFrame([("f", "v", "S", T0, 0, 1.0, 101.0, None, 1.0)], QUOTE_SCHEMA)
    timed = timed_quote_bars(tick)
    old = timed.withColumns({"best_bid": F.lit(98.0), "best_ask": F.lit(500.0), "times": F.lit(None).cast(timed.schema["times"].dataType)})
    bar = merged_quote_bars(old.union(timed)).first()
    assert (bar.best_bid, bar.best_ask, bar.times.best_ask.timestamp) == (98.0, 101.0, T0)
