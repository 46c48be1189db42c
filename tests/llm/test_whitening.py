"""Whitened vectors against numpy's eigenvectors of the whole covariance."""

import numpy as np
import pytest

from reviewlens.llm import jobs, whitening


def _plain(vectors):
    fit = np.unique(np.array(vectors), axis=0)
    mean = fit.mean(axis=0)
    values, directions = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    return fit, mean, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize(("n", "d"), [(500, 12), (40, 5), (3, 6)])
def test_whitening_equals_numpy(spark, n, d):
    made = np.floor(np.random.default_rng(n).normal(size=(n, d)) * 50 * np.arange(1, d + 1)).astype(int)
    rows = [(i, v, "x") for i, v in enumerate(made.tolist())] + [(1, made[1].tolist(), "x")] * 30
    odd = [(9000, None, "x"), (9001, [1, None] + [0] * (d - 2), "x"), (9002, [1], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, n string").repartition(5)
    found = whitening.whiten(frame).collect()
    fit, mean, values, directions = _plain(made.tolist())
    assert len(found) == len(rows) * min(4, d)
    signs = {}
    for r in found:
        c, x = r["component"] - 1, made[r["vec_id"]]
        assert r["n"] == len(fit)
        assert r["deviation"] == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(axis=0), strict=True))
        assert r["explained"] == pytest.approx(values[c] / values.sum(), abs=1e-12)
        assert r["identity_error"] < 1e-9
        if c >= len(fit) - 1:  # so few vectors vary in fewer directions
            assert r["whitened"] is None
            continue
        want = (x - mean) @ directions[:, c] / np.sqrt(values[c])
        signs.setdefault(c, np.sign(want * r["whitened"]) if abs(want) > 1e-6 else 1)
        assert r["whitened"] * signs[c] == pytest.approx(want, abs=1e-8)


def test_equal_vectors_and_empty_tables(spark):
    schema = "vec_id long, embedding array<long>"
    found = whitening.whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)).collect()
    assert [(r["vec_id"], r["component"], r["n"], r["deviation"]) for r in found] == [(1, 1, 1, 0), (1, 2, 1, 0), (2, 1, 1, 0), (2, 2, 1, 0)]
    assert all(r["whitened"] is None and r["explained"] is None and r["identity_error"] is None for r in found)
    empty = whitening.whiten(spark.createDataFrame([], schema))
    assert empty.collect() == [] and empty.columns == whitening.whiten(spark.createDataFrame([(1, [1])], schema)).columns


def test_rank_one_updates_keep_the_spectrum():
    made = np.random.default_rng(3).normal(size=(300, 8))
    made[:, 5] = made[:, 4]  # a direction without variance
    a, b = whitening.block_spectrum(made[:100]), whitening.block_spectrum(made[100:])
    n, mean, values, vectors = whitening.merge_spectra(a, b)
    centred = made - made.mean(axis=0)
    assert n == 300 and mean == pytest.approx(made.mean(axis=0))
    assert vectors @ np.diag(values) @ vectors.T == pytest.approx(centred.T @ centred, abs=1e-9)
    assert vectors.T @ vectors == pytest.approx(np.eye(8), abs=1e-12)


def test_job_drops_vectors_that_are_not_finite(spark, tmp_path):
    rows = [(1, [0.5, -0.001]), (2, [0.25, 0.1]), (3, [float("nan"), 0.0]), (4, [float("inf"), 0.0]), (5, None), (6, [None, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_vectors(spark, str(tmp_path)).filter("component = 1").collect()
    # 128, -1 and 64, 25: twice each minus their sum gives 64, -26
    assert {(r["vec_id"], r["n"], r["deviation"]) for r in found} == {(1, 2, 64**2 + 26**2), (2, 2, 64**2 + 26**2)}
