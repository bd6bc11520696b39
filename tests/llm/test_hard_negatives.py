import math
import random

import numpy as np
from pyspark.sql import functions as F

from tripwright.llm import hard_negatives as h


def brute_force(rows):
    """Every score as a Python integer, every list sorted whole."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in (r for r in whole if r[0] % 10 == 0):
        scored = [(-sum(a * b for a, b in zip(vector, v, strict=True)), i, other) for i, other, v in whole if i != anchor]
        for positive, i, _ in sorted(s for s in scored if s[2] == label)[:5]:
            fitting = sorted(s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive)[:10]
            out |= {(anchor, i, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fitting, 1)}
    return out


def test_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(h, "COMPONENTS_AT_ONCE", 40)  # several groups of anchors
    random.seed(5)
    rows = [(i, [random.choice([-0.5, 0.1, 0.25, 0.7]) for _ in range(8)], random.choice([1, 2, 2, 3])) for i in range(300)]
    rows[20] = (20, rows[10][1], rows[10][2])  # the same vector twice
    rows[30] = (30, [1e9, 0.5] * 4, 2)  # longer than a field
    rows[31], rows[32], rows[33] = (31, None, 1), (32, [0.1] * 8, None), (33, [0.1, None, *[0.1] * 6], 1)
    rows[34] = (34, [math.inf, *[0.1] * 7], 2)
    df = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, score string").repartition(3)
    found = [tuple(row) for row in h.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)
    assert h.mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(3)
    for size in (1, 7, 64):
        for most in (1, 300, 20_000):
            anchors, rows = (np.floor(rng.uniform(-most, most, (n, size))) for n in (5, 9))
            assert (h.inner_products(anchors, rows) == anchors.astype(np.int64) @ rows.astype(np.int64).T).all()
    assert h.inner_products(np.array([[1e30]]), np.array([[5.0], [-5.0]])).tolist() == [[2**63 - 1, -(2**63)]]
