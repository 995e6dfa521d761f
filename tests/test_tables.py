"""Tables that are written, replaced and merged: nothing is lost, doubled or retyped when a run stops."""

import datetime as dt
import gzip
import shutil

import pytest
from pyspark.sql import functions as F

from test_operators import FILE, QUOTE_SCHEMA, quotes, trades
from tickscope.operators.bars import QUOTE_BAR_FIELDS, quote_bars, trade_bars
from tickscope.plans.incremental import BAR_KEYS, BAR_PARTITIONS, merge_late_ticks, rebuild_session, upsert_bars, with_series_folder
from tickscope.plans.ingest import ingest_quotes, ingest_tick_files
from tickscope.plans.market import build_features
from tickscope.sources.datasets import is_committed, read_as, write_dataset
from tickscope.sources.ticks import read_tick_csv, with_series
from tickscope.streaming.bars import update_quote_bars
from tickscope.streaming.features import feature_sink, tagged_ticks

COLUMNS = BAR_KEYS + QUOTE_BAR_FIELDS


def bars(spark, rows):
    """rows: (symbol, day of March 2026, second, mid)."""
    data = [(s, dt.date(2026, 3, d), dt.datetime(2026, 3, d, 0, 0, sec), float(m), *[1.0] * 5) for s, d, sec, m in rows]
    return with_series_folder(spark.createDataFrame(data, "symbol string, session date, ts timestamp, " + ", ".join(f"{c} double" for c in QUOTE_BAR_FIELDS)))


def mids(df):
    return sorted((r.symbol, r.session.day, r.ts.second, r.mid) for r in df.collect())


def test_second_ingest_fails_and_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "quotes")
    q = quotes(spark, [(0, 99, 101, 1, 1), (5, 98, 101, 1, 1)])
    ingest_quotes(q, path)
    with pytest.raises(FileExistsError):
        ingest_quotes(q.limit(1), path)
    assert spark.read.parquet(path).count() == 2


def test_stopped_ingest_can_be_rerun(spark, tmp_path):
    path = str(tmp_path / "quotes")
    q = quotes(spark, [(0, 99, 101, 1, 1), (86_400_000_000, 98, 101, 1, 1)])
    q.withColumn("session", F.lit("2019-11-01")).write.partitionBy("session").parquet(path)  # what a stopped run left
    assert not is_committed(spark, path)
    assert ingest_quotes(q, path).count() == 2


def test_replace_removes_old_partitions_whatever_the_session_says(spark, tmp_path):
    path = str(tmp_path / "bars")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_dataset(bars(spark, [("A", 2, 0, 1)]), path, BAR_PARTITIONS)
        write_dataset(bars(spark, [("B", 3, 0, 2)]), path, BAR_PARTITIONS)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.symbol for r in spark.read.parquet(path).collect()] == ["B"]


def test_files_are_sorted_within_a_session(spark, tmp_path):
    rows = bars(spark, [(s, 2, sec, 0) for sec in range(9, 0, -1) for s in "BA"]).coalesce(1)
    write_dataset(rows, str(tmp_path / "t"), ["session"], sort_within=["symbol", "ts"])
    found = [(r.symbol, r.ts) for r in spark.read.parquet(str(tmp_path / "t")).coalesce(1).collect()]
    assert found == sorted(found)


def test_repeated_merge_publishes_what_was_merged_before_the_stop(spark, tmp_path):
    table, staging = str(tmp_path / "bars"), str(tmp_path / "staging")
    write_dataset(bars(spark, [("0700", 2, 0, 1), ("0700", 2, 1, 1), ("B", 3, 0, 1)]), table, BAR_PARTITIONS)
    late = bars(spark, [("0700", 2, 1, 5), ("0700", 2, 2, 5)])
    want = [("0700", 2, 0, 1.0), ("0700", 2, 1, 5.0), ("0700", 2, 2, 5.0), ("B", 3, 0, 1.0)]
    upsert_bars(table, late, COLUMNS, staging)
    assert mids(read_as(late, table)) == want
    shutil.rmtree(tmp_path / "bars" / "session=2026-03-02")  # as a run leaves it that stops while publishing
    upsert_bars(table, late, COLUMNS, staging)
    assert mids(read_as(late, table)) == want


def test_merged_rows_go_to_their_folders_only_once(spark, tmp_path):
    upsert_bars(str(tmp_path / "bars"), bars(spark, [("A", 2, 0, 1), ("B", 3, 0, 1)]), COLUMNS, str(tmp_path / "staging"))
    assert len(list((tmp_path / "bars").glob("session=*/series=*"))) == 2
    assert not list((tmp_path / "staging" / "merged").glob("session=*"))


def test_late_ticks_merge_to_the_bars_of_all_ticks(spark, tmp_path):
    q = quotes(spark, [(i * 300_000, 90 + i, 110, 1, 1) for i in range(12)]).withColumn("symbol", F.lit("0700"))
    t = trades(spark, [(i * 400_000, "buy", 100 + i, 1) for i in range(6)])
    cutoff = q.agg(F.percentile("local_timestamp", 0.5)).first()[0]
    merged = merge_late_ticks(q, t, int(cutoff), str(tmp_path))
    assert merged.schema["symbol"].dataType.simpleString() == "string"
    # The last quote of seconds 0 to 3 is number 3, 6, 9 and 11.
    assert [(r.symbol, r.best_bid) for r in merged.orderBy("ts").collect()] == [("0700", b) for b in (93.0, 96.0, 99.0, 101.0)]


def test_late_ticks_without_a_symbol_lose_no_bar(spark, tmp_path):
    """Files named without a symbol give bars of a missing symbol; an empty symbol is another one."""
    unnamed = quotes(spark, [(i * 400_000, 90 + i, 110, 1, 1) for i in range(12)]).withColumns({"symbol": F.lit(None).cast("string"), "source_file": F.lit("x")})
    q = unnamed.union(unnamed.withColumn("symbol", F.lit(""))).union(unnamed.withColumn("symbol", F.lit("A B%")))
    t = trades(spark, [(i * 400_000, "buy", 100 + i, 1) for i in range(12)]).withColumns({"symbol": F.lit(None).cast("string"), "source_file": F.lit("x")})
    cutoff = int(q.agg(F.percentile("local_timestamp", 0.5)).first()[0])
    row = lambda df: sorted(((r.symbol is None, r.symbol or "", *map(str, r[1:])) for r in df.collect()))
    assert row(merge_late_ticks(q, t, cutoff, str(tmp_path))) == row(quote_bars(q).select(*COLUMNS))
    want = trade_bars(t)
    assert row(read_as(want, str(tmp_path / "trade_bars"))) == row(want)
    for batch, late in enumerate([False, True]):  # the same by a stream
        update_quote_bars(q.where((F.col("local_timestamp") > cutoff) == late), batch, str(tmp_path / "stream"))
        feature_sink(str(tmp_path / "work"))(tagged_ticks(q, t).where((F.col("local_timestamp") > cutoff) == late), batch)
    assert row(spark.read.parquet(str(tmp_path / "stream")).select(*COLUMNS)) == row(quote_bars(q).select(*COLUMNS))
    assert spark.read.parquet(str(tmp_path / "work" / "features")).count() == quote_bars(q).count()


def test_rebuilding_a_session_leaves_the_others(spark, tmp_path):
    day = 86_400_000_000
    q, t = quotes(spark, [(0, 99, 101, 1, 1), (day, 199, 201, 1, 1)]), trades(spark, [(0, "buy", 100, 1)])
    path = str(tmp_path / "features")
    write_dataset(build_features(q, t).withColumn("mid", F.lit(-1.0)), path, ["session"])
    assert [r.mid for r in rebuild_session(q, t, "2019-11-02", path).collect()] == [200.0]
    assert [r.mid for r in spark.read.parquet(path).orderBy("session").collect()] == [-1.0, 200.0]


HEADER = "exchange,symbol,timestamp,local_timestamp,ask_amount,ask_price,bid_price,bid_amount"


def archive(tmp_path, files):
    for name, text in files.items():
        (tmp_path / "archive" / "x").mkdir(parents=True, exist_ok=True)
        (tmp_path / "archive" / "x" / name).write_bytes(gzip.compress(text.encode()))
    return str(tmp_path / "archive")


def test_file_names_are_kept_as_written(spark, tmp_path):
    name = "v_quotes_2026-03-02_BTC USD+50%.csv.gz"
    rows = read_tick_csv(spark, archive(tmp_path, {name: HEADER.replace("symbol,", "") + "\nv,1,2,1,101,99,1\n"}), "quotes")
    assert [r.source_file for r in rows.collect()] == [f"x/{name}"]
    assert [r.symbol for r in with_series(rows).collect()] == ["BTC USD+50%"]


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    path = archive(tmp_path, {
        "v_quotes_2026-03-02_A-PERP.000.csv.gz": f"{HEADER}\nv,A-PERP,1,2,10,101,99,20\n",
        "v_quotes_2026-03-02_B-PERP.csv.gz": "bid_price,extra,ask_price,timestamp,local_timestamp,exchange,bid_amount,ask_amount\n99,?,101,1,2,v,,10\n",
        "v_trades_2026-03-02_B-PERP.csv.gz": "id,side,price,amount,timestamp,local_timestamp,exchange\nt1, sell,5,1,1,2,v\nt1, sell,5,1,1,2,v\n",
    })
    rows = {r.source_file: r for r in read_tick_csv(spark, path, "quotes").collect()}
    assert set(rows) == {"x/v_quotes_2026-03-02_A-PERP.000.csv.gz", "x/v_quotes_2026-03-02_B-PERP.csv.gz"}
    assert {(r.bid_price, r.ask_price, r.ask_amount) for r in rows.values()} == {(99.0, 101.0, 10.0)}
    target = str(tmp_path / "tables")
    loaded = ingest_tick_files(spark, path, target)
    assert sorted((r.feed, r.symbol, r.side) for r in loaded.collect()) == [("quotes", "A-PERP", None), ("quotes", "B-PERP", None), ("trades", "B-PERP", " sell")]
    with pytest.raises(FileExistsError):
        ingest_tick_files(spark, path, target)


def test_a_file_without_a_required_column_fails(spark, tmp_path):
    path = archive(tmp_path, {"v_quotes_2026-03-02_A.csv.gz": HEADER.replace(",bid_price", "") + "\nv,A,1,2,10,101,20\n"})
    with pytest.raises(Exception, match="bid_price"):
        read_tick_csv(spark, path, "quotes").collect()


def test_latest_quote_wins_in_its_second(spark):
    rows = [(FILE, "v", None, 1572566400000000 + o, o, 1.0, a, b, 1.0) for o, b, a in ((0, 99.0, 101.0), (900_000, 98.0, None), (900_000, 97.0, None))]
    bar = quote_bars(spark.createDataFrame(rows, QUOTE_SCHEMA)).first()
    assert (bar.best_bid, bar.best_ask, bar.mid) == (98.0, 101.0, 100.0)


def test_tables_are_stored_in_little_space(spark, tmp_path):
    write_dataset(spark.range(10), str(tmp_path / "table"))
    parts = [f.name for f in (tmp_path / "table").glob("*.parquet")]
    assert parts and all(name.endswith(".zstd.parquet") for name in parts)
