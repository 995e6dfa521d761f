"""Small hand-computed cases for the operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickscope.operators import costs
from tickscope.operators.bars import quote_bars, trade_bars
from tickscope.operators.factor import fit_factor_wide, score_factor, standardize
from tickscope.operators.features import features
from tickscope.operators.orders import with_fill_probability, with_regimes
from tickscope.operators.stats import group_quantiles

T0 = 1572566400000000  # 2019-11-01 00:00:00 UTC in epoch microseconds
FILE = "archive/venue_quotes_2019-11-01_TEST-PERP.000.csv.gz"
TFILE = "archive/venue_trades_2019-11-01_TEST-PERP.000.csv.gz"

QUOTE_SCHEMA = ("source_file string, exchange string, symbol string, timestamp long, local_timestamp long, "
                "ask_amount double, ask_price double, bid_price double, bid_amount double")
TRADE_SCHEMA = ("source_file string, exchange string, symbol string, timestamp long, local_timestamp long, "
                "id string, side string, price double, amount double")


def quotes(spark, rows):
    """rows: (offset_us, bid, ask, bid_size, ask_size); symbol left NULL so it comes from the file name."""
    f = lambda v: None if v is None else float(v)
    data = [(FILE, "venue", None, T0 + o, T0 + o + 5, f(asz), f(ask), f(bid), f(bsz)) for o, bid, ask, bsz, asz in rows]
    return spark.createDataFrame(data, QUOTE_SCHEMA)


def trades(spark, rows):
    data = [(TFILE, "venue", "TEST-PERP", T0 + o, T0 + o + 5, f"t{i}", side, float(px), float(amt))
            for i, (o, side, px, amt) in enumerate(rows)]
    return spark.createDataFrame(data, TRADE_SCHEMA)


@pytest.fixture(scope="module")
def hand_features(spark):
    q = quotes(spark, [
        (100000, 99, 101, 10, 10),
        (900000, 100, 102, 30, 10),
        (1000000, 101, 103, 0, 0),
        (3500000, 100.5, 101.5, 10, 30),
        (4200000, 102, 104, 20, 20),
        (4999999, 102.5, None, 60, None),
    ])
    t = trades(spark, [
        (200000, "buy", 102, 10),
        (800000, "sell", 100, 30),
        (2000000, "buy", 103, 50),
        (3100000, "unknown", 101, 10),
        (4100000, "buy", 104, 0),
    ])
    rows = features(quote_bars(q), trade_bars(t)).orderBy("ts").collect()
    return {int((r.ts - dt.datetime(2019, 11, 1, tzinfo=r.ts.tzinfo)).total_seconds()): r for r in rows}


def test_feature_rows_follow_quote_bars(hand_features):
    assert sorted(hand_features) == [0, 1, 3, 4]
    assert hand_features[0].symbol == "TEST-PERP"


@pytest.mark.parametrize("sec,mid,n,signed,vwap,imb,r1,vol60,ofi60,rv60", [
    (0, 101, 2, -20, 100.5, 0.5, None, 40, -0.5, None),
    (1, 102, 0, 0, None, None, 0.009852296, 40, -0.5, None),
    (3, 101, 1, -10, 101, -0.5, -0.009852296, 50, -0.6, 0.013933251),
    (4, 103, 1, 0, None, 0.5, 0.019608471, 50, -0.6, 0.015007725),
])
def test_hand_features(hand_features, sec, mid, n, signed, vwap, imb, r1, vol60, ofi60, rv60):
    r = hand_features[sec]
    for got, want in [(r.mid, mid), (r.n_trades, n), (r.signed_vol_1s, signed), (r.vwap_1s, vwap),
                      (r.book_imbalance, imb), (r.r1, r1), (r.vol_60s, vol60), (r.ofi_60s, ofi60), (r.rv_60s, rv60)]:
        if want is None:
            assert got is None
        else:
            assert got == pytest.approx(want, abs=1e-8)


def test_bar_mixes_latest_non_null_fields(hand_features):
    r = hand_features[4]
    assert (r.best_bid, r.best_ask, r.mid) == (102.5, 104.0, 103.0)


def test_equal_timestamps_take_later_arrival_then_larger_value(spark):
    data = [
        (FILE, "v", "S", T0, T0 + 10, 1.0, 101.0, 99.0, 1.0),
        (FILE, "v", "S", T0, T0 + 20, 1.0, 102.0, 98.0, 1.0),
        (FILE, "v", "S", T0 + 1, T0 + 30, 1.0, 103.0, 97.0, 1.0),
        (FILE, "v", "S", T0 + 1, T0 + 30, 1.0, 104.0, 96.0, 1.0),
    ]
    r = quote_bars(spark.createDataFrame(data, QUOTE_SCHEMA)).collect()
    assert len(r) == 1 and r[0].best_ask == 104.0 and r[0].best_bid == 97.0


def test_non_positive_mid_nulls_two_returns(spark):
    q = quotes(spark, [(0, 99, 101, 1, 1), (1000000, -1, 0, 1, 1), (2000000, 99, 101, 1, 1), (3000000, 100, 102, 1, 1)])
    t = trades(spark, [(0, "buy", 100, 1)])
    r1 = [r.r1 for r in features(quote_bars(q), trade_bars(t)).orderBy("ts").collect()]
    assert r1[:3] == [None, None, None] and r1[3] == pytest.approx(0.00995033085, abs=1e-9)


def test_frames_count_rows_not_seconds(spark):
    q = quotes(spark, [(i * 10_000_000, 99, 101, 1, 1) for i in range(61)])
    t = trades(spark, [(i * 10_000_000, "buy", 100, 1) for i in range(61)])
    last = features(quote_bars(q), trade_bars(t)).orderBy(F.col("ts").desc()).first()
    assert last.vol_60s == 60 and last.vol_30s == 30


def test_series_are_independent(spark):
    q1 = quotes(spark, [(0, 99, 101, 1, 1), (1000000, 100, 102, 1, 1)])
    other = spark.createDataFrame(
        [(FILE.replace("TEST-PERP", "OTHER"), "v", None, T0 + 500000, T0 + 500005, 1.0, 500.0, 400.0, 1.0)], QUOTE_SCHEMA)
    t = trades(spark, [(0, "buy", 100, 1)])
    alone = features(quote_bars(q1), trade_bars(t)).where("symbol = 'TEST-PERP'").collect()
    mixed = features(quote_bars(q1.unionByName(other)), trade_bars(t)).where("symbol = 'TEST-PERP'").collect()
    assert sorted(map(tuple, alone)) == sorted(map(tuple, mixed))


def test_standardize_population(spark):
    df = spark.createDataFrame([("S", 1.0, 5.0), ("S", 2.0, 5.0), ("S", 3.0, 5.0)], "symbol string, a double, b double")
    z = [r.z_a for r in standardize(df, ["symbol"], ["a", "b"]).orderBy("a").collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert {r.z_b for r in standardize(df, ["symbol"], ["a", "b"]).collect()} == {0.0}


def test_fit_and_score_two_anchors(spark):
    inputs = ["spread", "rv_60s", "ofi_60s", "vol_60s", "book_imbalance"]
    rows = spark.createDataFrame(
        [("S", 1.0, 2.0, 0.5, 7.0, 0.1), ("S", 2.0, 4.0, 0.5, 7.0, 0.1), ("S", 3.0, 6.0, 0.5, 7.0, 0.1)],
        "symbol string, spread double, rv_60s double, ofi_60s double, vol_60s double, book_imbalance double",
    )
    model = fit_factor_wide(rows, ["symbol"], inputs).first()
    assert model.loading_spread == pytest.approx(0.707107, abs=1e-6)
    assert model.loading_rv_60s == pytest.approx(0.707107, abs=1e-6)
    assert model.explained_ratio == pytest.approx(1.0)
    assert model.n_rows == 3
    wide = fit_factor_wide(rows, ["symbol"], inputs)
    scores = sorted(r.urgency_pca1 for r in score_factor(rows, wide, ["symbol"], inputs).collect())
    assert scores == pytest.approx([-1.732051, 0.0, 1.732051], abs=1e-6)


def test_fit_matches_numpy_on_correlated_data(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    base = rng.normal(size=(400, 2))
    x = np.column_stack([base[:, 0], base[:, 0] * 0.8 + base[:, 1] * 0.2, base[:, 1], rng.normal(size=400), base[:, 0] - base[:, 1]])
    inputs = ["spread", "rv_60s", "ofi_60s", "vol_60s", "book_imbalance"]
    df = spark.createDataFrame([("S", *map(float, row)) for row in x], "symbol string, " + ", ".join(f"{c} double" for c in inputs))
    got = fit_factor_wide(df, ["symbol"], inputs).first()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    v = vecs[:, -1]
    if v[0] + v[1] < 0:
        v = -v
    assert [getattr(got, f"loading_{c}") for c in inputs] == pytest.approx(list(v), abs=1e-9)
    assert got.explained_ratio == pytest.approx(vals[-1] / vals.sum(), abs=1e-12)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("S", float(v)) for v in (0, 10, 20, 30, 40)], "symbol string, v double")
    r = group_quantiles(df, "v", [0.05, 0.2, 0.8, 0.95], ["symbol"], ["a", "b", "c", "d"]).first()
    assert (r.a, r.b, r.c, r.d, r.n_values) == pytest.approx((2, 8, 32, 38, 5))


def test_fill_probability_scaling(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([0.0, 10.0, 20.0, 30.0, 40.0, None])],
                               "order_id long, step int, vol_60s double")
    p = [r.p_fill_passive for r in with_fill_probability(df).orderBy("step").collect()]
    assert p[:5] == pytest.approx([0.05, 0.25, 0.5, 0.75, 0.95]) and p[5] is None


def test_fill_probability_flat_volume(spark):
    df = spark.createDataFrame([(1, i, 5.0) for i in range(4)], "order_id long, step int, vol_60s double")
    assert {r.p_fill_passive for r in with_fill_probability(df).collect()} == {0.5}


def test_regimes(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, 0.0), (1, 3, 3.0), (1, 4, 2.0), (2, 1, 4.0), (2, 2, 4.0)],
                               "order_id long, step int, urgency_pca1 double")
    r = {(x.order_id, x.step): x for x in with_regimes(df).collect()}
    assert r[(1, 1)].u_low == pytest.approx(0.6) and r[(1, 1)].u_high == pytest.approx(2.4)
    assert [r[(1, s)].regime for s in (1, 2, 3, 4)] == ["normal", "low", "high", "normal"]
    assert {r[(2, 1)].regime, r[(2, 2)].regime} == {"high"}


POLICIES = "mode string, tol_normal double, tol_low double, tol_high double, cross_on_high boolean, fill_fraction double"


def test_passive_fill_calibration_buckets(spark):
    # Made-up fill log rows: passive decisions in two buckets, plus rows that must not count
    # (a cross, a passive row without a prediction).
    rows = [
        ("live", "passive_fill", 0.12), ("live", "passive_no_fill", 0.18), ("live", "passive_no_fill", 0.15),
        ("live", "passive_fill", 0.95), ("live", "cross", 0.15), ("live", "passive_fill", None),
        ("live_urgent", "passive_no_fill", 0.55),
    ]
    fills = spark.createDataFrame(rows, "mode string, action string, p_fill_passive double")
    got = {(r["mode"], r["bucket"]): r for r in costs.passive_fill_calibration(fills).collect()}
    assert set(got) == {("live", 1), ("live", 9), ("live_urgent", 5)}
    low = got[("live", 1)]
    assert (low["n_passive"], low["n_filled"]) == (3, 1)
    assert low["fill_rate"] == pytest.approx(1 / 3)
    assert low["mean_p_fill"] == pytest.approx(0.15)
    assert low["calibration_gap"] == pytest.approx(1 / 3 - 0.15)
    assert got[("live", 9)]["fill_rate"] == 1.0
    assert got[("live_urgent", 5)]["n_filled"] == 0


def test_spread_profile_by_hour(spark):
    from tickscope.operators.features import spread_profile

    base = dt.datetime(2019, 11, 1, 9, 0, 0)
    rows = [
        ("TEST-PERP", dt.date(2019, 11, 1), base, 1.0, 0.5, 2.0),
        ("TEST-PERP", dt.date(2019, 11, 1), base + dt.timedelta(seconds=1), 3.0, None, 0.0),
        ("TEST-PERP", dt.date(2019, 11, 1), base + dt.timedelta(seconds=2), None, -0.5, 1.0),
        ("TEST-PERP", dt.date(2019, 11, 1), base + dt.timedelta(hours=1), 5.0, 0.0, 0.0),
    ]
    feats = spark.createDataFrame(rows, "symbol string, session date, ts timestamp, spread double, book_imbalance double, vol_1s double")
    got = {r["hour"]: r for r in spread_profile(feats).collect()}
    assert set(got) == {9, 10}
    nine = got[9]
    assert nine["n_bars"] == 3
    assert nine["median_spread"] == 2.0
    assert nine["mean_spread"] == 2.0
    assert nine["mean_book_imbalance"] == 0.0
    assert nine["volume"] == 3.0
    assert got[10]["median_spread"] == 5.0


def test_log_regimes_from_own_urgency(spark):
    # Made-up log rows: five urgencies 1..5 give u_low = 1.8 and u_high = 4.2; a NULL urgency is
    # 'unknown' and does not move the thresholds; a second log with one repeated value is all 'high'.
    rows = [(1, "live", i, float(u) if u is not None else None) for i, u in enumerate([1, 2, 3, 4, 5, None], start=1)]
    rows += [(2, "live", i, 7.0) for i in range(1, 4)]
    fills = spark.createDataFrame(rows, "order_id long, mode string, log_seq int, urgency double")
    got = {(r["order_id"], r["log_seq"]): r["regime"] for r in costs.with_log_regimes(fills).collect()}
    assert [got[(1, i)] for i in range(1, 7)] == ["low", "normal", "normal", "normal", "high", "unknown"]
    assert {got[(2, i)] for i in range(1, 4)} == {"high"}
