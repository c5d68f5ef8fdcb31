"""Exact nearest neighbours by inner product with a Voronoi partition.

One more component turns the search for the largest inner product into one for
the smallest distance: vectors get the length that is missing to the longest
one, queries get 0. Queries are grouped by their nearest pivot. Summaries of
the vectors around each pivot bound how far the k-th neighbour of any query of
a group can be, and only vectors that can lie within that bound are sent to
the group, in blocks, where the search is a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.storage import saved

PIVOTS = 16
QUERIES_AT_ONCE, VECTORS_AT_ONCE = 1000, 20_000


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, width))
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


class _Space:
    """Pivots and distances to them, for vectors with and queries without their missing length."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.width, self.longest = pivots.shape[1], longest
        self.pivots = self._extended(pivots)

    def _extended(self, x: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.longest - (x * x).sum(axis=1), 0))
        return np.column_stack([x, missing])

    def distances(self, vectors: pd.Series, queries: bool = False) -> np.ndarray:
        x = _matrix(vectors, self.width)
        x = np.column_stack([x, np.zeros(len(x))]) if queries else self._extended(x)
        squares = (x * x).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * x @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))


def _summaries(space: _Space, k: int, queries: bool):
    """Of each batch and cell: the k smallest distances of vectors, or the largest of queries and their number."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            distances = space.distances(rows["vector"], queries)
            cells, nearest = distances.argmin(axis=1), distances.min(axis=1)
            out = []
            for cell in np.unique(cells):
                own = np.sort(nearest[cells == cell])
                out += [(int(cell), float(own[-1]), len(own))] if queries else [(int(cell), float(d), 1) for d in own[:k]]
            yield pd.DataFrame(out, columns=["cell", "distance", "n"])
    return run


def _bounds(space: _Space, radius: dict[int, float], vectors: pd.DataFrame, k: int) -> dict[int, float]:
    """For each group of queries, the distance from its pivot within which all
    k neighbours of all its queries lie."""
    bounds = {}
    for cell, r in radius.items():
        between = np.sqrt(((space.pivots[vectors["cell"]] - space.pivots[cell])**2).sum(axis=1))
        reach = np.sort(r + between + vectors["distance"].to_numpy())
        bounds[cell] = (reach[k - 1] + r) * (1 + 1e-9) + 1e-6 if len(reach) >= k else np.inf
    return bounds


def _search(width: int, k: int, exact_as_double: bool):
    """The k best vectors for each query of one task, ties to the smaller id."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        queries = rows[rows["is_query"]]
        vectors = rows[~rows["is_query"]].sort_values("id")
        kind = np.float64 if exact_as_double else np.int64
        q, x = (_matrix(v["vector"], width).astype(kind) for v in (queries, vectors))
        ids, out = vectors["id"].to_numpy(), []
        for at in range(0, len(q), 100):
            scores = q[at:at + 100] @ x.T
            order = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
            for query, best, row in zip(queries["id"].iloc[at:at + 100], order, scores):
                out += [(query, ids[j], int(row[j])) for j in best if ids[j] != query][:k]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS, seed: int = 7) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Both tables have rows (id, vector) with components that are whole numbers
    held as doubles. A vector is no neighbour of a query with the same id.
    Returns query_id, rank from 1, id and score, ties to the smaller id; all
    vectors if there are fewer than ``k``. Ids must be unique and not null
    among the vectors; rows that share an id count as one, the one whose
    vector sorts first. Shorter vectors are filled up with zeros. Leave out
    what is not ``usable`` beforehand.
    """
    spark = vectors.sparkSession
    once = lambda df: saved(df.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")), "nearest")
    vectors, queries = once(vectors.select("id", "vector")), once(queries.select("id", "vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest, width = vectors.union(queries).agg(F.max(length), F.max(F.size("vector"))).first()
    chosen = vectors.orderBy(F.xxhash64("id", F.lit(seed))).limit(pivots).toPandas()["vector"]
    if not len(chosen) or queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    space = _Space(np.unique(_matrix(chosen, width), axis=0), longest)

    summary = "cell int, distance double, n long"
    groups = (queries.mapInPandas(_summaries(space, k, True), summary)
              .groupBy("cell").agg(F.max("distance").alias("distance"), F.sum("n").alias("n")).toPandas())
    radius = dict(zip(groups["cell"], groups["distance"]))
    closest = Window.partitionBy("cell").orderBy("distance")
    # One more than asked for: the query itself may be among them.
    around = (vectors.mapInPandas(_summaries(space, k + 1, False), summary)
              .withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k + 1).toPandas())
    bounds = _bounds(space, radius, around, k + 1)

    @F.pandas_udf("array<int>")
    def needed_by(rows: pd.Series) -> pd.Series:
        distances = space.distances(rows)
        return pd.Series([[c for c in bounds if d[c] <= bounds[c]] for d in distances], dtype=object)

    @F.pandas_udf("int")
    def group_of(rows: pd.Series) -> pd.Series:
        return pd.Series(space.distances(rows, queries=True).argmin(axis=1))

    sent = saved(vectors.select("id", "vector", F.explode(needed_by("vector")).alias("cell")), "nearest")
    per_group = {r["cell"]: r["n"] for r in sent.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    blocks = spark.createDataFrame(
        [(int(c), -(-int(n) // QUERIES_AT_ONCE), -(-per_group.get(c, 0) // VECTORS_AT_ONCE) or 1)
         for c, n in zip(groups["cell"], groups["n"])], "cell int, query_blocks int, vector_blocks int")
    block = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    tasks = sent.join(F.broadcast(blocks), "cell").select(
        "cell", every("query_blocks").alias("query_block"), block(F.col("vector_blocks")).alias("vector_block"),
        "id", "vector", F.lit(False).alias("is_query"))
    asked = queries.withColumn("cell", group_of("vector")).join(F.broadcast(blocks), "cell").select(
        "cell", block(F.col("query_blocks")).alias("query_block"), every("vector_blocks").alias("vector_block"),
        "id", "vector", F.lit(True).alias("is_query"))
    found = tasks.unionByName(asked).groupBy("cell", "query_block", "vector_block").applyInPandas(
        _search(width, k, longest < 2**53), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
