"""Feature stream restarted from its checkpoint after a first run that saw only trades."""

import os

from helpers import assert_same, spark_rows
from tickscope.operators.features import FEATURE_COLUMNS
from tickscope.plans.market import build_features
from tickscope.sources.ticks import read_table
from tickscope.streaming.features import start_features


def test_trades_first_then_quotes_equals_batch(spark, data_root, tmp_path):
    sf_dir = os.path.join(data_root, "sf0.001")
    quotes = read_table(spark, sf_dir, "quote_ticks")
    trades = read_table(spark, sf_dir, "trade_ticks")
    qdir, tdir = tmp_path / "quotes", tmp_path / "trades"
    qdir.mkdir()
    trades.write.parquet(str(tdir / "d=0"))

    def run():
        stream = spark.readStream.option("recursiveFileLookup", True)
        q = stream.schema(quotes.schema).parquet(str(qdir))
        t = stream.schema(trades.schema).parquet(str(tdir))
        start_features(q, t, str(tmp_path / "work"), str(tmp_path / "ckpt")).awaitTermination()

    run()  # only trades have arrived
    quotes.write.parquet(str(qdir / "d=0"))
    run()  # the quotes arrive; the job resumes from its checkpoint
    got = spark_rows(spark.read.parquet(str(tmp_path / "work" / "features")).select("symbol", "session", *FEATURE_COLUMNS))
    want = spark_rows(build_features(quotes, trades).select("symbol", "session", *FEATURE_COLUMNS))
    assert_same(got, want, ["symbol", "session", "ts"], rel=1e-9, abs_=1e-12)
