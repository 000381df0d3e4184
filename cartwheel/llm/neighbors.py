"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are dealt into blocks. In each block every random projection keeps its
values sorted. A query opens a window around its own value on each projection
and widens all windows step by step, as if hashing again with wider buckets;
only the newly covered ranges are read. A vector seen in enough windows is
verified by its exact distance. The search ends once the windows are wide
enough to have shown everything nearer than the k-th vector found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.config import ship_package
from cartwheel.llm.common import stored
from cartwheel.sources.tables import load

PROJECTIONS = 40
# Windows that must show a vector before it is verified.
COLLISIONS = 28
# Half a window's width over the distance that it is meant to find.
REACH = 1.5
WIDENING = 1.25
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048


class SortedProjections:
    """The index of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        values = vectors @ self.directions
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)
        self.spread = float(np.linalg.norm(vectors - vectors.mean(axis=0), axis=1).mean()) or 1.0

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact distances of about the ``k`` nearest vectors, unsorted, ties at the end included."""
        count, size = np.zeros(len(self.vectors), np.uint8), len(self.vectors)
        centre = query @ self.directions
        low = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        high, half = low.copy(), 0.1 * self.spread
        found, distances, done = np.zeros(0, int), np.zeros(0), np.zeros(size, bool)
        while True:
            for j in range(PROJECTIONS):
                a, b = np.searchsorted(self.values[j], (centre[j] - half, centre[j] + half))
                a, b = min(a, low[j]), max(b, high[j])
                count[self.order[j, a:low[j]]] += 1
                count[self.order[j, high[j]:b]] += 1
                low[j], high[j] = a, b
            new = np.flatnonzero((count >= COLLISIONS) & ~done)
            if len(new):
                done[new] = True
                found = np.concatenate([found, new])
                distances = np.concatenate([distances, np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))])
            if len(found) == size or len(found) >= k and np.partition(distances, k - 1)[k - 1] * REACH <= half:
                return found, distances
            half *= WIDENING


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of one block for each query of one block."""
    out = []
    if len(vectors) and len(queries):
        index = SortedProjections(np.stack(vectors["vector"].to_numpy()).astype(np.float64))
        ids = vectors["ids"].to_numpy()
        for query_id, vector in zip(queries["query_id"], queries["vector"]):
            found, distances = index.search(np.asarray(vector, np.float64), min(k + 1, len(ids)))
            near = distances <= np.partition(distances, min(k, len(distances) - 1))[min(k, len(distances) - 1)]
            pairs = sorted((d, i) for p, d in zip(found[near], distances[near]) for i in ids[p] if i != query_id)[:k]
            out += [(query_id, int(i), float(d)) for d, i in pairs]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def usable(vector) -> F.Column:
    """Whether a vector has components, all of them finite, and is not zero."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Nearest vectors by Euclidean distance for the rows where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id, score (exact distance), nearest
    first and ties by id; fewer than ``k`` rows where there are fewer
    candidates. Null, zero and non-finite vectors take no part; vectors of
    different lengths are never compared. Of equal vectors only the ``k + 1``
    smallest ids can be in any answer, so they are searched as one. Ids are
    integers; repeated rows of one id count once.

    Blocks of vectors meet blocks of queries, so no task grows with either.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                                 is_query.alias("asks")).filter(usable(F.col("vector")) & F.col("vec_id").isNotNull())
                  .dropDuplicates(["vec_id"]), "vectors")
    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (rows.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
                .groupBy("vector").agg(F.collect_list("vec_id").alias("ids")))
    queries = rows.filter("asks").select(F.col("vec_id").alias("query_id"), "vector")
    total, asked = rows.count(), queries.count()
    vector_blocks, query_blocks = -(-total // VECTORS_PER_BLOCK) or 1, -(-asked // QUERIES_PER_BLOCK) or 1

    def dealt(df: DataFrame, key, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn("size", F.size("vector")).withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    left = dealt(distinct, "vector", "vb", vector_blocks, "qb", query_blocks).groupBy("size", "vb", "qb")
    right = dealt(queries, "query_id", "qb", query_blocks, "vb", vector_blocks).groupBy("size", "vb", "qb")

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return search_block(a, b, k)

    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Ten nearest vectors for every hundredth vector, among all others."""
    return nearest(load(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)
