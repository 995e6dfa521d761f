"""The sketch percentiles stay within 1% rank of the exact ones, with exact counts."""

import os

import numpy as np
import pytest

from helpers import spark_rows
from tickscope import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_rank_bounds(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    volumes = spark_rows(jobs.build_features(spark, sf_dir).select("symbol", "session", "vol_60s")).groupby(["symbol", "session"])["vol_60s"]
    got = spark_rows(jobs.approx_volume_percentiles(spark, sf_dir)).set_index(["symbol", "session"])
    assert len(got) == volumes.ngroups
    for series, values in volumes:
        row, values = got.loc[series], values.dropna().to_numpy()
        assert row.n_values == len(values)
        if len(values):
            for found, rank in ((row.p05, 0.05), (row.p95, 0.95)):
                low, high = np.quantile(values, [rank - 0.01, rank + 0.01])
                assert low - 1e-9 <= found <= high + 1e-9
        else:
            assert np.isnan(row.p05)
