"""Fill progress stream: late and resent fills count, repeated and stopped batches change nothing."""

import datetime as dt
import shutil

from tickscope.streaming.fills import fill_sink, start_fill_progress

FILL_SCHEMA = (
    "order_id long, mode string, fill_id long, log_seq int, step int, ts timestamp, action string, exec_qty double, exec_px double, "
    "mid double, best_bid double, best_ask double, urgency double, p_fill_passive double"
)
DAYS = {1: 2, 2: 2, 3: 3, 4: 3}


def orders(spark):
    rows = [(i, dt.date(2024, 1, day), 100.0, 10) for i, day in DAYS.items()]
    return spark.createDataFrame(rows, "order_id long, session date, order_qty double, horizon int")


def fills(spark, *rows):
    """Made-up fills (order, fill, place in the log, hour), each of 10 at a price of 100."""
    made = [(o, "live", f, seq, seq, dt.datetime(2024, 1, DAYS.get(o, 2), hour), "cross", 10.0, *[100.0] * 4, None, 0.5) for o, f, seq, hour in rows]
    return spark.createDataFrame(made, FILL_SCHEMA)


def progress(spark, path):
    return {r.order_id: (r.n_fills, r.final_cum_qty, r.max_behind) for r in spark.read.parquet(str(path)).collect()}


def test_late_and_resent_fills_count_once_and_no_state_is_kept(spark, tmp_path):
    drops = [[(1, 10, 1, 9), (1, 12, 3, 9), (2, 20, 1, 9)], [(2, 21, 2, 12)], [(1, 12, 3, 9), (1, 11, 2, 9), (2, 22, 3, 13), (9, 90, 1, 9)]]
    for i, rows in enumerate(drops):
        fills(spark, *rows).coalesce(1).write.parquet(str(tmp_path / "drops" / f"d={i}"))
    stream = spark.readStream.schema(FILL_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(str(tmp_path / "drops"))
    query = start_fill_progress(stream, orders(spark), str(tmp_path / "progress"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert progress(spark, tmp_path / "progress") == {1: (3, 30.0, 0.0), 2: (3, 30.0, 0.0)}
    assert all(not p["stateOperators"] for p in query.recentProgress)


def test_repeated_batches_and_untouched_logs(spark, tmp_path):
    sink = fill_sink(orders(spark), str(tmp_path / "progress"))
    sink(fills(spark, (1, 10, 1, 9), (3, 30, 1, 9)), 0)
    sink(fills(spark, (2, 20, 2, 9)), 1)
    sink(fills(spark), 2)
    want = {1: (1, 10.0, 0.0), 2: (1, 10.0, 10.0), 3: (1, 10.0, 0.0)}
    assert progress(spark, tmp_path / "progress") == want
    sink(fills(spark, (2, 20, 2, 9)), 1)
    assert progress(spark, tmp_path / "progress") == want


def test_a_stop_while_publishing_loses_nothing(spark, tmp_path):
    sink = fill_sink(orders(spark), str(tmp_path / "progress"))
    sink(fills(spark, (1, 10, 1, 9), (3, 30, 1, 9)), 0)
    sink(fills(spark, (2, 20, 1, 9)), 1)
    shutil.rmtree(tmp_path / "progress" / "order_session=2024-01-02")  # as a run leaves it that stops while publishing
    sink(fills(spark, (2, 20, 1, 9)), 1)
    assert set(progress(spark, tmp_path / "progress")) == {1, 2, 3}
