"""Principal-component urgency factor, fitted per series from distributed moments.

The fit never moves feature rows: one aggregate per series computes the
count, means, population deviations and the 10 pairwise population
covariances of the five inputs. Their correlation matrix is the covariance of
the z-scores, and its top eigenvector (a 5 × 5 problem per series, solved in
a vectorised numpy batch inside ``mapInPandas``) gives the loadings. Scores
are then column arithmetic after a join to the per-series model.

Definitions:
  * z = (x - mean) / scale with the population deviation; an input whose
    deviation is 0 within 1e-12 relative to |mean| is constant and has z = 0;
  * loadings are the unit eigenvector of the largest eigenvalue of cov(z);
  * sign: negate when loading(spread) + loading(rv_60s) < 0; when that sum is
    0 or an anchor is constant, make the largest-magnitude loading positive;
  * explained_ratio = largest eigenvalue / sum of eigenvalues;
  * urgency_pca1 = sum(loading * z), not rescaled.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACTOR_INPUTS = ["spread", "rv_60s", "ofi_60s", "vol_60s", "book_imbalance"]
SIGN_ANCHORS = ["spread", "rv_60s"]
CONSTANT_RTOL = 1e-12
ZERO_SUM_TOL = 1e-12


def complete_rows(df: DataFrame, cols: Sequence[str] = FACTOR_INPUTS) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    return df.dropna(subset=list(cols))


def _is_constant(mean: F.Column, scale: F.Column) -> F.Column:
    return scale <= F.lit(CONSTANT_RTOL) * F.abs(mean)


def input_moments(rows: DataFrame, keys: Sequence[str], inputs: Sequence[str] = FACTOR_INPUTS) -> DataFrame:
    """Per series: n_rows, mean_c, scale_c (population sd) and cov_c_d for every input pair."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.avg(c).alias(f"mean_{c}") for c in inputs]
    aggs += [F.stddev_pop(c).alias(f"scale_{c}") for c in inputs]
    aggs += [F.covar_pop(a, b).alias(f"cov_{a}__{b}") for a, b in combinations(inputs, 2)]
    return rows.groupBy(*keys).agg(*aggs)


def z_score(c: str, mean: str | None = None, scale: str | None = None) -> F.Column:
    """(c - mean) / scale, or 0 for a constant input."""
    m, s = F.col(mean or f"mean_{c}"), F.col(scale or f"scale_{c}")
    return F.when(_is_constant(m, s), F.lit(0.0)).otherwise((F.col(c) - m) / s)


def standardize(rows: DataFrame, keys: Sequence[str], inputs: Sequence[str] = FACTOR_INPUTS) -> DataFrame:
    """Rows with ``z_<input>`` columns: population z-scores within each series."""
    keys = list(keys)
    m = input_moments(rows, keys, inputs).select(*keys, *[f"mean_{c}" for c in inputs], *[f"scale_{c}" for c in inputs])
    j = rows.join(m, keys)
    return j.select(*rows.columns, *[z_score(c).alias(f"z_{c}") for c in inputs])


def _model_schema(keys_schema: list[T.StructField], inputs: Sequence[str]) -> T.StructType:
    fields = list(keys_schema) + [T.StructField("n_rows", T.LongType())]
    for c in inputs:
        fields += [
            T.StructField(f"mean_{c}", T.DoubleType()),
            T.StructField(f"scale_{c}", T.DoubleType()),
            T.StructField(f"loading_{c}", T.DoubleType()),
        ]
    fields.append(T.StructField("explained_ratio", T.DoubleType()))
    return T.StructType(fields)


def _solve(pdf: pd.DataFrame, keys: list[str], inputs: list[str], anchors: list[str]) -> pd.DataFrame:
    """Top eigenvector of each series' z-covariance, for a batch of series at once."""
    n, k = len(pdf), len(inputs)
    mean = pdf[[f"mean_{c}" for c in inputs]].to_numpy(dtype=float)
    scale = pdf[[f"scale_{c}" for c in inputs]].to_numpy(dtype=float)
    const = scale <= CONSTANT_RTOL * np.abs(mean)
    cov = np.zeros((n, k, k))
    for i in range(k):
        cov[:, i, i] = np.where(const[:, i], 0.0, 1.0)
    for (i, a), (j, b) in combinations(list(enumerate(inputs)), 2):
        v = pdf[f"cov_{a}__{b}"].to_numpy(dtype=float)
        with np.errstate(divide="ignore", invalid="ignore"):
            r = v / (scale[:, i] * scale[:, j])
        r = np.where(const[:, i] | const[:, j], 0.0, r)
        cov[:, i, j] = r
        cov[:, j, i] = r
    vals, vecs = np.linalg.eigh(cov)  # ascending eigenvalues
    top = vecs[:, :, -1].copy()
    anchor_idx = [inputs.index(a) for a in anchors]
    s = top[:, anchor_idx].sum(axis=1)
    anchor_const = const[:, anchor_idx].any(axis=1)
    by_magnitude = np.sign(top[np.arange(n), np.abs(top).argmax(axis=1)])
    flip = np.where(anchor_const | (np.abs(s) <= ZERO_SUM_TOL), by_magnitude < 0, s < 0)
    top = np.where(flip[:, None], -top, top)
    total = vals.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        explained = np.where(total > 0, vals[:, -1] / total, np.nan)
    out = pdf[keys + ["n_rows"]].copy()
    for i, c in enumerate(inputs):
        out[f"mean_{c}"] = mean[:, i]
        out[f"scale_{c}"] = scale[:, i]
        out[f"loading_{c}"] = top[:, i] + 0.0
    out["explained_ratio"] = explained
    return out


def fit_factor_wide(
    rows: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str] = FACTOR_INPUTS,
    anchors: Sequence[str] = SIGN_ANCHORS,
) -> DataFrame:
    """One row per series: n_rows and, per input, mean, scale and loading; plus explained_ratio.

    ``rows`` must already be complete (see ``complete_rows``). Series without
    rows are absent.
    """
    return solve_factor(input_moments(rows, keys, inputs), keys, inputs, anchors)


def solve_factor(
    moments: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str] = FACTOR_INPUTS,
    anchors: Sequence[str] = SIGN_ANCHORS,
) -> DataFrame:
    """The factor of each row of ``moments`` (as ``input_moments`` gives them)."""
    keys, inputs, anchors = list(keys), list(inputs), list(anchors)
    schema = _model_schema([moments.schema[k] for k in keys], inputs)

    def solve_batches(batches):
        for pdf in batches:
            if len(pdf):
                yield _solve(pdf, keys, inputs, anchors)

    return moments.mapInPandas(solve_batches, schema)


def model_long(wide: DataFrame, keys: Sequence[str], inputs: Sequence[str] = FACTOR_INPUTS) -> DataFrame:
    """The model table: one row per series and input."""
    keys = list(keys)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"mean_{c}").alias("mean"),
                F.col(f"scale_{c}").alias("scale"),
                F.col(f"loading_{c}").alias("loading"),
            )
            for c in inputs
        ]
    )
    e = wide.select(*keys, "explained_ratio", "n_rows", F.explode(entries).alias("e"))
    return e.select(*keys, "e.feature", "e.mean", "e.scale", "e.loading", "explained_ratio", "n_rows")


def score_factor(rows: DataFrame, wide_model: DataFrame, keys: Sequence[str], inputs: Sequence[str] = FACTOR_INPUTS) -> DataFrame:
    """Rows with ``urgency_pca1`` = sum(loading * z) under their series' model.

    The model has one small row per series; the join is left to adaptive
    execution, which broadcasts it when its measured size allows.
    """
    keys = list(keys)
    j = rows.join(wide_model.drop("n_rows", "explained_ratio"), keys)
    score = None
    for c in inputs:
        term = F.col(f"loading_{c}") * z_score(c)
        score = term if score is None else score + term
    return j.select(*rows.columns, score.alias("urgency_pca1"))


def factor_report(model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Loadings ranked by magnitude (ties by feature name) with the series' explained ratio."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.abs("loading").desc(), F.col("feature").asc())
    return model.select(
        *keys, "feature", "loading",
        F.row_number().over(w).cast("int").alias("loading_rank"),
        "explained_ratio",
    )


def factor_stability(wide_model: DataFrame, inputs: Sequence[str] = FACTOR_INPUTS) -> DataFrame:
    """Per symbol and fitted session, how far the factor moved since the symbol's previous
    fitted session.

    ``loading_cosine`` = sum over the inputs of loading times the previous
    session's loading; both are unit vectors, so 1 is the same factor, -1 the
    same axis with the sign flipped and 0 an unrelated one. NULL (and no
    previous session) on a symbol's first fitted session. ``wide_model`` has one
    row per (symbol, session) with ``loading_<input>`` columns. The window holds
    one symbol's sessions, a few rows per trading day.
    """
    w = Window.partitionBy("symbol").orderBy("session")
    cosine = None
    for c in inputs:
        term = F.col(f"loading_{c}") * F.lag(f"loading_{c}").over(w)
        cosine = term if cosine is None else cosine + term
    prev_ratio = F.lag("explained_ratio").over(w)
    return wide_model.select(
        "symbol", "session",
        F.lag("session").over(w).alias("prev_session"),
        F.col("n_rows").cast("long").alias("n_rows"),
        "explained_ratio",
        prev_ratio.alias("prev_explained_ratio"),
        (F.col("explained_ratio") - prev_ratio).alias("explained_change"),
        cosine.alias("loading_cosine"),
    )


# Python workers receive this module's functions by value, so a job runs even
# where the package is importable only on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
