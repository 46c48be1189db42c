"""Whitening of embeddings: projections on the main directions of their covariance, each with variance one.

The covariance's eigenvectors are kept up to date while vectors arrive.  A
centred vector changes the covariance by a matrix of rank one, and the new
eigenvalues are the roots of a *secular equation* in the old ones; directions
that the vector does not touch are set aside first (deflation).  Tasks do so
for their own vectors.  Their spectra are then merged, which is a rank-one
update for each direction of the other spectrum and one for the distance
between both means.  Last, the covariance of all vectors along the directions
found is added up exactly and diagonalised (a Rayleigh-Ritz step), which
removes what rounding has left.

A task first folds a block of vectors into the triangle of its QR
factorisation, as many rows as there are dimensions with the same sum of
squares.  So it solves one equation per dimension and block, not per vector.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

#: Vectors that are folded into one triangle.
BLOCK = 4096
#: Spectra that one task merges.
MERGED_TOGETHER = 16
_ROUNDS = 64
_TINY = 1e-14

Spectrum = tuple[float, np.ndarray, np.ndarray, np.ndarray]  # vectors, their mean, eigenvalues, eigenvectors


def secular_roots(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (values - x)) = 0`` for ascending values and positive weights.

    Each root is given as the number of the nearer value and the distance from
    it, which keeps all digits of roots that almost touch a value.
    """
    n = len(values)
    ends = np.append(values[1:], values[-1] + weights.sum())
    middle = (values + ends) / 2
    above = 1 + (weights / (values - middle[:, None])).sum(axis=1) < 0  # the root lies in the upper half
    base = np.arange(n) + (above & (np.arange(n) < n - 1))
    gaps = values - values[base][:, None]
    low, high = np.where(above, middle, values) - values[base], np.where(above, ends, middle) - values[base]
    for _ in range(_ROUNDS):
        x = (low + high) / 2
        with np.errstate(divide="ignore"):
            up = 1 + (weights / (gaps - x[:, None])).sum(axis=1) < 0
        low, high = np.where(up, x, low), np.where(up, high, x)
    return base, (low + high) / 2


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of a symmetric matrix after adding ``added * added.T``."""
    z = vectors.T @ added
    size = float(z @ z)
    if size == 0:
        return values, vectors
    scale = max(values[-1], size)
    vectors = vectors.copy()
    for i in range(len(values) - 1):  # of equal eigenvalues, one direction takes the whole change
        if values[i + 1] - values[i] <= _TINY * scale and z[i]:
            r = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / r, z[i] / r
            vectors[:, i : i + 2] = vectors[:, i : i + 2] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, r
    moved = np.flatnonzero(np.abs(z) > _TINY * np.sqrt(scale))
    if not len(moved):
        return values, vectors
    old = values[moved]
    base, shift = secular_roots(old, z[moved] ** 2)
    # distance[i, j]: from old eigenvalue i to new eigenvalue j
    distance = (old[:, None] - old[base]) - shift
    # The weights for which these roots are exact, which keeps the new vectors at right angles.
    others = old[:, None] - old + np.eye(len(old))
    ratio = -distance / np.where(np.eye(len(old), dtype=bool), 1.0, others).T
    weights = np.sqrt(np.abs(ratio.prod(axis=1))) * np.sign(z[moved])
    turned = weights[:, None] / distance
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[moved] = old[base] + shift
    vectors[:, moved] = vectors[:, moved] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def merge_spectra(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of both sets of vectors together; eigenvalues are sums of squares around the mean."""
    (n, mean, values, vectors), (m, other, more, along) = a, b
    apart = (other - mean) * np.sqrt(n * m / (n + m))
    for change in (*(along * np.sqrt(np.maximum(more, 0))).T, apart):
        values, vectors = rank_one_update(values, vectors, change)
    return n + m, mean + (other - mean) * (m / (n + m)), values, vectors


def block_spectrum(rows: np.ndarray) -> Spectrum:
    """The spectrum of a block of vectors, by one update per row of its triangle."""
    n, d = rows.shape
    mean = rows.mean(axis=0)
    values, vectors = np.zeros(d), np.eye(d)
    for change in np.linalg.qr(rows - mean, mode="r"):
        values, vectors = rank_one_update(values, vectors, change)
    return n, mean, values, vectors


def _spectra(vectors: DataFrame) -> DataFrame:
    """One spectrum per task, from a table of vectors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for batch in batches:
            rows = np.array(batch["x"].tolist(), dtype=np.float64)
            for at in range(0, len(rows), BLOCK):
                new = block_spectrum(rows[at : at + BLOCK])
                found = new if found is None else merge_spectra(found, new)
        yield _as_row(found)

    return vectors.mapInPandas(run, _SPECTRUM)


_SPECTRUM = "n double, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def _as_row(found: Spectrum | None) -> pd.DataFrame:
    rows = [] if found is None else [(float(found[0]), found[1], found[2], found[3].ravel())]
    return pd.DataFrame(rows, columns=["n", "mean", "eigenvalues", "eigenvectors"])


def _merged(spectra: DataFrame) -> DataFrame:
    """One spectrum per task, from a table of spectra."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for batch in batches:
            for n, mean, values, vectors in batch.itertuples(index=False, name=None):
                new = (n, mean, values, np.reshape(vectors, (len(mean), -1)))
                found = new if found is None else merge_spectra(found, new)
        yield _as_row(found)

    return spectra.mapInPandas(run, _SPECTRUM)


def _summed(vectors: DataFrame, term: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``term(block)``, a list of numbers: added up by task, then by place in the list."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            rows = np.array(batch["x"].tolist(), dtype=np.int64)
            if len(rows):
                part = term(rows)
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    sums = vectors.mapInPandas(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, along: np.ndarray) -> np.ndarray:
    """The covariance of all vectors along the columns of ``along``; each is centred before it is multiplied."""

    def products(rows: np.ndarray) -> np.ndarray:
        y = (rows - mean) @ along
        return (y.T @ y).ravel()

    return _summed(vectors, products, "double").reshape(along.shape[1], -1) / n


def whiten(
    vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", components: int = 4
) -> DataFrame:
    """Every vector's whitened coordinates along the ``components`` directions of greatest variance.

    ``embedding`` holds whole numbers (scale and round other numbers first), so
    that counts and sums are exact.  The directions are fitted on each distinct
    vector once.  Returns, per row and component (from 1): ``key``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (the squared
    distance from the mean times n squared, as an exact decimal), ``whitened``,
    ``explained`` (the direction's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity).

    Null vectors, vectors with a null entry, and vectors shorter than the
    longest take no part; repeated rows are returned each.  Where the vectors
    do not vary, ``whitened`` is null, and so is ``explained`` if they vary
    nowhere.  An empty table gives an empty one; other columns are ignored.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col(key).alias("key"), F.col(embedding).cast("array<long>").alias("x"))
    own = own.filter(F.col("x").isNotNull() & ~F.exists("x", lambda v: v.isNull()))
    own = own.filter(F.size("x") == own.agg(F.max(F.size("x"))).scalar())
    fit = stored(own.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    kind = vectors.schema[key].dataType.simpleString()
    schema = (
        f"key {kind}, component int, n long, squares long, products long, whitened double, explained double, identity_error double"
    )
    if not n:
        empty = spark.createDataFrame([], schema).withColumn("deviation", F.lit(None).cast("decimal(38,0)"))
        return empty.select(F.col("key").alias(key), "component", "n", "deviation", "whitened", "explained", "identity_error")

    sums = _summed(fit, lambda rows: rows.sum(axis=0), "long")
    mean = sums / n
    spectra = stored(_spectra(fit), "spectra")
    tasks = spectra.count()
    while tasks > 1:
        tasks = -(-tasks // MERGED_TOGETHER)
        spectra = stored(_merged(spectra.repartition(tasks)), "merged-spectra")
    basis = np.linalg.qr(np.reshape(spectra.first()["eigenvectors"], (len(mean), -1)))[0]
    values, turned = np.linalg.eigh(_covariance(fit, n, mean, basis))
    top = slice(None, -components - 1, -1)
    variance, directions = np.maximum(values[top], 0), (basis @ turned)[:, top]
    total = float(np.maximum(values, 0).sum())
    varies = variance > _TINY * total
    scaled = directions[:, varies] / np.sqrt(variance[varies])
    error = float(np.abs(_covariance(fit, n, mean, scaled) - np.eye(scaled.shape[1])).max()) if varies.any() else None
    squared_sums = sum(int(s) ** 2 for s in sums)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        each = len(variance)
        for batch in batches:
            rows = np.array(batch["x"].tolist(), dtype=np.int64).reshape(len(batch), -1)
            white = np.full((len(rows), each), np.nan)
            if len(rows):
                white[:, varies] = (rows - mean) @ scaled
            yield pd.DataFrame(
                {
                    "key": batch["key"].repeat(each),
                    "component": np.tile(np.arange(1, each + 1), len(rows)),
                    "n": n,
                    "squares": (rows**2).sum(axis=1).repeat(each),
                    "products": (rows @ sums if len(rows) else np.zeros(0, np.int64)).repeat(each),
                    "whitened": white.ravel(),
                    "explained": np.tile(variance / total if total else np.full(each, np.nan), len(rows)),
                    "identity_error": error,
                }
            )

    exact = "decimal(38,0)"
    deviation = (
        F.lit(n * n).cast(exact) * F.col("squares") - F.lit(2 * n).cast("decimal(19,0)") * F.col("products")
    ).cast(exact) + F.lit(squared_sums).cast(exact)
    return own.mapInPandas(project, schema).select(
        F.col("key").alias(key),
        "component",
        "n",
        deviation.cast(exact).alias("deviation"),
        F.nanvl("whitened", F.lit(None)).alias("whitened"),
        F.nanvl("explained", F.lit(None)).alias("explained"),
        "identity_error",
    )
