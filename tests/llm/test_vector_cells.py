"""Exact vector search over cells: clusters keep most cells apart, and no result is lost."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import topk_search


def _best(rows, k):
    want = set()
    for own, x in rows:
        if own % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != own and len(y) == len(x))
            want |= {(own, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return want


@pytest.mark.parametrize("spread", [1, 400])
def test_results_equal_brute_force_whatever_the_clusters(spark, monkeypatch, spread):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 40)
    pick = np.random.default_rng(7)
    centers = pick.integers(-500, 500, (6, 5))
    rows = [(i, (centers[min(i % 9, 5)] + pick.integers(-spread, spread + 1, 5)).astype(float).tolist()) for i in range(500)]
    rows += [(500 + i, [float(i), 1.0]) for i in range(7)]  # another length
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cell", F.lit("x"))
    found = topk_search.top_k(vectors, F.col("vec_id") % 3 == 0, k=4).collect()
    assert {tuple(r) for r in found} == _best(rows, 4) and len(found) == len(set(found))
    assert topk_search.top_k(vectors.limit(0), F.col("vec_id") % 3 == 0).isEmpty()


def test_far_cells_never_meet():
    pivots = np.array([[100.0, 0.0], [0.0, 100.0], [-100.0, 0.0]])
    cells = pd.DataFrame({"cell": [0, 1, 2], "n": [30, 30, 3], "radius": [2.0, 2.0, 2.0]})
    assert topk_search.cells_that_matter(pivots, cells, cells, 20).tolist() == np.eye(3, dtype=bool).tolist()[:2] + [[False, True, True]]
