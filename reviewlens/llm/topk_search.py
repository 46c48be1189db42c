"""Exact search for the vectors with the highest inner products, by cover trees over both sides.

Vectors are dealt into cells around pivots, which are some of them, and cells
into blocks of bounded size; queries too.  The product of two pivots and the
radii of their cells bound every product between these cells.  Pairs of cells
that cannot hold one of the best ``k`` are left out, and every pair of blocks
from the others is one group for Spark to place.  Within a group both sides are
indexed: a node holds the vectors within a covering radius of
one of them, and is split only where few balls of half that radius cover it.
For a pair of nodes the centres' product and the radii bound every product
between them; a pair whose bound is below the worst k-th score of its queries
is skipped, the others are scored as matrices.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

#: Vectors and queries in a block: 8,192 vectors of 64 numbers take 4 MB.
BLOCK_ROWS = 8192
#: At most so many cells, so that all pairs of cells fit into the Spark driver.
MOST_CELLS = 1024
_LEAF, _FANOUT, _TILE = 256, 16, 512


class _Node:
    """Some rows of ``points`` around one of them; ``children`` is empty for a leaf."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, self.center, self.children = rows, points[rows[0]], []
        away = np.linalg.norm(points[rows] - self.center, axis=1)
        self.radius, self.length = float(away.max()), float(np.linalg.norm(self.center))
        if len(rows) <= _LEAF or not self.radius:
            return
        nearest = np.zeros(len(rows), dtype=np.int64)
        for child in range(1, _FANOUT + 1):
            if away.max() <= self.radius / 2:
                self.children = [_Node(points, rows[nearest == c]) for c in range(child)]
                return
            to_new = np.linalg.norm(points[rows] - points[rows[away.argmax()]], axis=1)
            nearest[to_new < away] = child
            away = np.minimum(away, to_new)


class _Search:
    """The ``k`` best candidates of each query so far, by score, then by smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), dtype=np.int64)

    def visit(self, q: _Node, p: _Node) -> None:
        bound = self._bound(q, p)
        if bound + 1e-9 * abs(bound) < self.scores[q.rows, -1].min():
            return
        if p.children and (not q.children or len(p.rows) >= len(q.rows)):
            for child in sorted(p.children, key=lambda c: -self._bound(q, c)):
                self.visit(q, child)
        elif q.children:
            for child in q.children:
                self.visit(child, p)
        else:
            for at in range(0, len(q.rows), _TILE):
                self._score(q.rows[at : at + _TILE], p.rows)

    @staticmethod
    def _bound(q: _Node, p: _Node) -> float:
        return float(q.center @ p.center) + q.radius * p.length + p.radius * q.length + q.radius * p.radius

    def _score(self, rows: np.ndarray, points: np.ndarray) -> None:
        scores, ids = self.queries[rows] @ self.points[points].T, self.ids[points]
        own = np.flatnonzero(np.isin(ids, self.query_ids[rows]))
        scores[:, own] = np.where(self.query_ids[rows][:, None] == ids[own], -np.inf, scores[:, own])
        least = self.scores[rows, -1]
        if len(points) > self.k and np.isneginf(least).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= least[:, None]) & ~np.isneginf(scores))
        if not len(row):
            return
        old = np.repeat(np.arange(len(rows)), self.k)
        row = np.concatenate([old, row])
        value = np.concatenate([self.scores[rows].ravel(), scores[row[len(old) :], column]])
        found = np.concatenate([self.found[rows].ravel(), ids[column]])
        order = np.lexsort((found, -value, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = order[rank < self.k]
        self.scores[rows], self.found[rows] = value[best].reshape(-1, self.k), found[best].reshape(-1, self.k)


def is_finite(vector: Column) -> Column:
    """Whether a vector and all its numbers are there and finite."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(ok, F.lit(False))


def _celled(rows: DataFrame, pivots: np.ndarray) -> tuple[DataFrame, pd.DataFrame]:
    """``rows`` with the ``cell`` of the nearest pivot and a ``part`` of it, and each cell's ``n``, ``radius`` and ``parts``.

    Vectors of another length than the pivots' share cell -1, whose radius is infinite.
    """

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = (pivots**2).sum(axis=1)
        for batch in batches:
            fits = (batch["width"] == pivots.shape[1]).to_numpy()
            cell, away = np.full(len(batch), -1), np.full(len(batch), np.inf)
            if fits.any():
                own = np.stack(batch["vector"][fits])
                cell[fits] = (lengths - 2 * own @ pivots.T).argmin(axis=1)
                away[fits] = np.linalg.norm(own - pivots[cell[fits]], axis=1)
            yield batch.assign(cell=cell, away=away)

    schema = "id long, vector array<double>, is_query boolean, width int, cell int, away double"
    found = stored(rows.mapInPandas(nearest, schema), "vector-cells")
    sizes = found.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).orderBy("cell").toPandas()
    sizes["parts"] = -(-sizes["n"] // BLOCK_ROWS)
    parts = found.sparkSession.createDataFrame(sizes[["cell", "parts"]], "cell int, parts long")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")
    return found.join(F.broadcast(parts), "cell").select("id", "vector", "width", "cell", part), sizes


def cells_that_matter(pivots: np.ndarray, asked: pd.DataFrame, held: pd.DataFrame, k: int) -> np.ndarray:
    """Which cells of queries (rows) have to meet which cells of candidates (columns) for their ``k`` best.

    ``asked`` and ``held`` have each cell's number, ``n`` and ``radius``.  The
    least product that two cells allow, taken over enough cells to hold ``k``
    candidates besides the query itself, is one that the k-th best reaches.
    """
    q, p = pivots[asked["cell"]], pivots[held["cell"]]
    q_radius, p_radius = asked["radius"].to_numpy()[:, None], held["radius"].to_numpy()
    q_length, p_length = np.linalg.norm(q, axis=1)[:, None], np.linalg.norm(p, axis=1)
    middle, reach = q @ p.T, q_radius * p_length + p_radius * q_length + q_radius * p_radius
    slack = 1e-9 * (q_length * p_length + reach)
    most = np.where(np.isfinite(reach), middle + reach + slack, np.inf)
    least = np.where(np.isfinite(reach), middle - reach - slack, -np.inf)
    order = np.argsort(-least, axis=1)
    enough = np.cumsum(held["n"].to_numpy()[order], axis=1) > k
    reached = np.take_along_axis(least, order, axis=1)[np.arange(len(q)), enough.argmax(axis=1)]
    return most >= np.where(enough.any(axis=1), reached, -np.inf)[:, None]


def top_k(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` (double) of each query's ``k`` best candidates.

    Queries are the rows where ``is_query`` holds; candidates are all rows but
    those with the query's own key.  Ties go to the smaller key.  Scores are
    exact for whole numbers up to 2 ** 53.  Rows with a null key, or whose
    vector is null or holds a null or non-finite number, take no part; vectors
    of different lengths are not compared.  With fewer candidates, a query
    gets them all; a row that repeats a key counts once a row.
    """
    rows = vectors.filter(F.col(key).isNotNull() & is_finite(F.col(vector))).select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.size(vector).alias("width"),
    )
    counts = rows.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    cells, groups = (min(-(-counts[c] // BLOCK_ROWS), MOST_CELLS) or 1 for c in ("all", "queries"))
    picked = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(cells).collect()
    pivots = np.array([r["vector"] for r in picked if r["width"] == picked[0]["width"]] or [[]])
    points, held_cells = _celled(rows, pivots)
    queries, asked_cells = _celled(rows.filter("is_query"), pivots[:groups])
    meet = np.argwhere(cells_that_matter(pivots, asked_cells, held_cells, k)) if len(asked_cells) else np.zeros((0, 2), int)
    pairs = pd.DataFrame(
        {
            "asked": asked_cells["cell"].to_numpy()[meet[:, 0]],
            "asked_parts": asked_cells["parts"].to_numpy()[meet[:, 0]],
            "held": held_cells["cell"].to_numpy()[meet[:, 1]],
            "held_parts": held_cells["parts"].to_numpy()[meet[:, 1]],
        }
    )
    together = F.broadcast(rows.sparkSession.createDataFrame(pairs, "asked int, asked_parts long, held int, held_parts long"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), (F.col(f"{other}_parts") - 1).cast("int"))).alias(f"{other}_part")
        return df.withColumnsRenamed({"cell": own, "part": f"{own}_part"}).join(together, own).select(
            "id", "vector", "width", own, f"{own}_part", other, each
        )

    points, queries = dealt(points, "held", "asked"), dealt(queries, "asked", "held")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        ids, query_ids = held["id"].to_numpy(), asked["id"].to_numpy()
        run = _Search(np.stack(asked["vector"]), query_ids, np.stack(held["vector"]), ids, k)
        run.visit(_Node(run.queries, np.arange(len(query_ids))), _Node(run.points, np.arange(len(ids))))
        real = ~np.isneginf(run.scores)
        return pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()], "id": run.found[real], "score": run.scores[real]})

    at = ("width", "held", "held_part", "asked", "asked_part")
    best = queries.groupBy(*at).cogroup(points.groupBy(*at)).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
