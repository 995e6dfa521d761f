"""Tables replaced, merged and rebuilt in part under a lasting name."""

import datetime as dt
import os

import pytest

from helpers import assert_same, spark_rows
from test_operators import quotes, trades
from tickscope import jobs

KEY = ["symbol", "session", "ts"]
DAY = 86_400_000_000


def tick_folder(tmp_path, name, q, t):
    q.write.parquet(str(tmp_path / name / "quote_ticks.parquet"))
    t.write.parquet(str(tmp_path / name / "trade_ticks.parquet"))
    return str(tmp_path / name)


@pytest.mark.parametrize("job", [jobs.quote_bars, jobs.trade_bars, jobs.build_features])
def test_a_table_is_replaced_under_its_name(spark, data_root, tmp_path, job):
    name = f"named_{job.__name__}"
    few = tick_folder(tmp_path, "few", quotes(spark, [(0, 99, 101, 1, 1)]), trades(spark, [(0, "buy", 100, 1)]))
    for folder in (few, os.path.join(data_root, "odd"), os.path.join(data_root, "odd"), few):
        want = spark_rows(job(spark, folder))
        assert_same(spark_rows(job(spark, folder, name)), want, KEY)
        assert_same(spark_rows(spark.newSession().table(name).select(*want.columns)), want, KEY)


def test_readers_of_replaced_contents_can_finish(spark, tmp_path):
    first = tick_folder(tmp_path, "first", quotes(spark, [(0, 99, 101, 1, 1)]), trades(spark, [(0, "buy", 100, 1)]))
    second = tick_folder(tmp_path, "second", quotes(spark, [(0, 9, 11, 1, 1)]), trades(spark, [(0, "buy", 10, 1)]))
    files = jobs.quote_bars(spark, first, "named_readers").inputFiles()
    assert [r.mid for r in jobs.quote_bars(spark, second, "named_readers").collect()] == [10.0]
    assert [r.mid for r in spark.read.parquet(*files).collect()] == [100.0]


def test_only_one_session_is_rebuilt(spark, tmp_path):
    t = trades(spark, [(0, "buy", 100, 1)])
    old = tick_folder(tmp_path, "old", quotes(spark, [(0, 99, 101, 1, 1), (DAY, 99, 101, 1, 1)]), t)
    new = tick_folder(tmp_path, "new", quotes(spark, [(0, 9, 11, 1, 1), (DAY, 199, 201, 1, 1)]), t)
    jobs.build_features(spark, old, "named_features")
    for _ in range(2):
        assert [r.mid for r in jobs.rebuild_session(spark, new, dt.date(2019, 11, 2), "named_features").collect()] == [200.0]
        assert [r.mid for r in spark.table("named_features").orderBy("session").collect()] == [100.0, 200.0]
    none = tick_folder(tmp_path, "none", quotes(spark, [(0, 9, 11, 1, 1)]), t)
    assert jobs.rebuild_session(spark, none, dt.date(2019, 11, 2), "named_features").count() == 0
    assert [r.mid for r in spark.table("named_features").collect()] == [100.0]


def test_revisions_merge_into_the_stored_orders(spark, data_root, tmp_path):
    for folder in ("odd", "sf0.001"):
        revisions = spark.read.parquet(os.path.join(data_root, folder, "parent_orders.parquet"))
        newest = revisions.where("revision > 1 or order_id % 2 = 0")
        for name, rows in (("all", revisions), ("newest", newest), ("older", revisions.subtract(newest))):
            rows.write.parquet(str(tmp_path / folder / name / "parent_orders.parquet"))
        want = spark_rows(jobs.upsert_parent_orders(spark, str(tmp_path / folder / "all")))
        table = f"named_orders_{folder.replace('.', '_')}"
        for part in ("newest", "older", "newest"):  # older revisions come last and again
            merged = jobs.upsert_parent_orders(spark, str(tmp_path / folder / part), table)
        assert len(want) and revisions.count() > newest.count() > 0
        assert_same(spark_rows(merged), want, ["order_id"])
