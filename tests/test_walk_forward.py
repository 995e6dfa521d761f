"""Walk-forward urgency against NumPy over whole feature tables."""

import os

import numpy as np
import pandas as pd
import pytest

from tickscope import jobs
from tickscope.operators.factor import FACTOR_INPUTS


def urgency(history, rows):
    """Scores of ``rows`` by the first principal component of ``history``."""
    mean, scale = history.mean(axis=0), history.std(axis=0)
    flat = scale <= 1e-12 * np.abs(mean)
    z = lambda x: np.where(flat, 0.0, (x - mean) / np.where(flat, 1.0, scale))
    loading = np.linalg.svd(z(history), full_matrices=False)[2][0]
    anchors = [FACTOR_INPUTS.index(c) for c in ("spread", "rv_60s")]
    total = loading[anchors].sum()
    if flat[anchors].any() or abs(total) <= 1e-12:
        total = loading[np.abs(loading).argmax()]
    return z(rows) @ (loading if total > 0 else -loading)


def correlation(a, b):
    both = ~np.isnan(b)
    a, b = a[both], b[both]
    return np.corrcoef(a, b)[0, 1] if len(a) > 1 and np.ptp(a) > 1e-9 and np.ptp(b) > 1e-9 else np.nan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_session_is_scored_by_earlier_ones(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    f = jobs.build_features(spark, path).select("symbol", "session", "ts", *FACTOR_INPUTS).toPandas().sort_values(["symbol", "session", "ts"])
    later = f.groupby(["symbol", "session"])[["rv_60s", "spread"]].shift(-60)
    f = f.assign(later_rv=later["rv_60s"], later_spread=later["spread"]).dropna(subset=FACTOR_INPUTS)
    want = []
    for (symbol, session), rows in f.groupby(["symbol", "session"]):
        history = f[(f["symbol"] == symbol) & (f["session"] < session)]
        if len(history):
            u = urgency(history[FACTOR_INPUTS].to_numpy(), rows[FACTOR_INPUTS].to_numpy())
            want.append((symbol, session, len(history), len(rows), correlation(u, rows["later_rv"].to_numpy()), correlation(u, rows["later_spread"].to_numpy())))
    got = jobs.walk_forward_factor(spark, path).toPandas().sort_values(["symbol", "session"]).reset_index(drop=True)
    want = pd.DataFrame(want, columns=got.columns)
    assert len(got) == len(want) > 0
    pd.testing.assert_frame_equal(got.iloc[:, :4], want.iloc[:, :4], check_dtype=False)
    clear = want["n_fit"] > 10  # with fewer rows two components can be equally strong
    np.testing.assert_allclose(got.loc[clear, ["corr_rv", "corr_spread"]].astype(float), want.loc[clear, ["corr_rv", "corr_spread"]], rtol=0, atol=1e-6)
