import math
import random

import numpy as np
from pyspark.sql import functions as F

from tickscope.llm import negatives
from tickscope.llm.negatives import mine_negatives

ROWS = "id long, label int, vector array<float>, score double, positives int"


def expected(rows, is_anchor, n_positives=5, n_negatives=3):
    known = {}
    for id, label, vector in rows:
        if id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        known[id] = min(known.get(id, whole), whole)
    product = lambda a, b: sum(x * y for x, y in zip(known[a][1], known[b][1]))
    out = []
    for anchor in filter(is_anchor, known):
        best = sorted((i for i in known if i != anchor), key=lambda i: (-product(anchor, i), i))
        for p in [i for i in best if known[i][0] == known[anchor][0]][:n_positives]:
            close = product(anchor, p)
            hard = [i for i in best if known[i][0] != known[anchor][0] and 50 * close <= 100 * product(anchor, i) <= 95 * close][:n_negatives]
            out += [(anchor, p, rank + 1, i, close, product(anchor, i)) for rank, i in enumerate(hard)]
    return sorted(out)


def found(spark, rows, is_anchor):
    df = spark.createDataFrame([(*r, 1.0, 2) for r in rows], ROWS)
    return sorted(map(tuple, mine_negatives(df, is_anchor).collect()))


def test_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 64)  # many blocks
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    pick = random.Random(5)
    centres = [[pick.gauss(0, 0.3) for _ in range(20)] for _ in range(3)]
    rows = [(i, i % 5, [x + pick.gauss(0, 0.2) for x in centres[i % 3]]) for i in range(300)]
    rows += [(1000 + i, i % 2, rows[0][2]) for i in range(40)]  # ties
    want = expected(rows, lambda i: i % 10 == 0)
    assert len(want) > 100
    assert found(spark, rows, F.col("id") % 10 == 0) == want


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.25]), (2, 2, [0.9, 0.1]), (3, 2, [0.8]), (4, 3, [0.9, 0.1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 5.0]), (5, 2, []),
        (None, 2, [0.9, 0.1]), (6, None, [0.9, 0.1]), (7, 2, None), (8, 2, [0.9, None]), (9, 2, [nan, 0.1]), (11, 2, [inf, 0.1]),
        (2, 2, [0.9, 0.1]), (2, 1, [0.7, 0.1]), (12, 2, [-0.9, -0.1]), (10, 7, [1.0, 1.0]),
    ]
    want = expected(rows, lambda i: i % 10 == 0)
    assert want and found(spark, rows, F.col("id") % 10 == 0) == want


def test_large_components_do_not_overflow(spark):
    rows = [(0, 1, [30_000.0] * 3), (1, 1, [30_000.0] * 3), (2, 2, [25_000.0] * 3)]
    assert found(spark, rows, F.col("id") == 0) == expected(rows, lambda i: i == 0)


def test_no_rows(spark):
    assert found(spark, [], F.lit(True)) == []
    assert found(spark, [(1, 1, [1.0])], F.lit(False)) == []
