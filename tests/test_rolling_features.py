"""Rolling features over 60 bars are made of two frames of 30, which are summed up once."""

import datetime as dt
import math
import re
import statistics

import pytest

from tickscope.operators.features import add_features

BARS = ("symbol string, session date, ts timestamp, mid double, spread double, best_bid double, best_ask double, best_bid_sz double, best_ask_sz double, "
        "n_trades long, vol_1s double, buy_vol_1s double, sell_vol_1s double, signed_vol_1s double, vwap_1s double")


def test_sixty_bars_are_two_frames_of_thirty(spark):
    # Made-up bars: some without a mid, a stretch without returns, and one without trades.
    start = dt.datetime(2026, 3, 2, 12)
    mids = [None if i % 7 == 3 or 70 <= i < 135 else 100.0 + (i * 37 % 11) / 10 for i in range(240)]
    volumes = [0.0 if 100 <= i < 170 else (i * 13 % 5) / 10 for i in range(240)]
    rows = [("S", start.date(), start + dt.timedelta(seconds=i), mid, *[1.0] * 5, 1, volume, volume, 0.0, volume * (-1) ** i, None) for i, (mid, volume) in enumerate(zip(mids, volumes))]
    features = add_features(spark.createDataFrame(rows, BARS))
    frames = re.findall(r"specifiedwindowframe\(RowFrame, (-\d+), currentrow\$\(\)\)", features._jdf.queryExecution().optimizedPlan().toString())
    assert set(frames) == {"-29"}  # a longer frame would be summed up row by row

    got = features.orderBy("ts").collect()
    returns = [math.log(b) - math.log(a) if a and b else None for a, b in zip([None, *mids], mids)]
    for i, row in enumerate(got):
        for rows_back, rv, volume, flow in ((30, row.rv_30s, row.vol_30s, row.ofi_30s), (60, row.rv_60s, row.vol_60s, row.ofi_60s)):
            frame = slice(max(0, i + 1 - rows_back), i + 1)
            known = [r for r in returns[frame] if r is not None]
            assert rv == (pytest.approx(statistics.stdev(known), abs=1e-12) if len(known) > 1 else None)
            assert volume == pytest.approx(sum(volumes[frame]))
            signed = sum(v * (-1) ** (frame.start + k) for k, v in enumerate(volumes[frame]))
            assert flow == (pytest.approx(signed / sum(volumes[frame]), abs=1e-9) if any(volumes[frame]) else None)
