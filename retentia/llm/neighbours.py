"""Approximate nearest neighbours by a permutation index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.llm.tables import table
from retentia.llm.vectors import matrix, usable

#: Vectors drawn as pivots.
PIVOTS = 256
#: Nearest pivots that represent a vector, in order.
ORDERED = 48
#: Indexed vectors, and queries, that meet in one task.
BLOCK, QUERIES = 16_384, 4096
#: Part of a block that is ranked again by true distance.
RERANKED = 0.2


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    count = min(ORDERED, len(pivots))
    distance = (pivots * pivots).sum(axis=1) - 2 * vectors @ pivots.T
    near = np.argpartition(distance, count - 1, axis=1)[:, :count]
    return np.take_along_axis(near, np.argsort(np.take_along_axis(distance, near, 1), axis=1, kind="stable"), 1)


class PermutationIndex:
    """An inverted file: for each pivot, the vectors that it represents and its place among their pivots."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray) -> None:
        self.vectors, self.pivots = vectors, pivots
        orders = nearest_pivots(vectors, pivots)
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.rows, self.places = np.divmod(by_pivot, orders.shape[1])
        self.begin = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))
        self.count = orders.shape[1]

    def candidates(self, order: np.ndarray, wanted: int) -> np.ndarray:
        """Rows with the least footrule distance to a query's pivot order.

        A pivot that only one of the two orders has counts as the place after
        the last, so each shared pivot saves twice its distance from there to
        the later of its two places.
        """
        saved = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(order):
            part = slice(self.begin[pivot], self.begin[pivot + 1])
            saved[self.rows[part]] += 2 * (self.count - np.maximum(self.places[part], place)).astype(np.int32)
        return np.arange(len(saved)) if wanted >= len(saved) else np.argpartition(-saved, wanted - 1)[:wanted]


def search(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", pivots: int = PIVOTS, seed: int = 3) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    Nearest first, ties to the smaller key; a row never finds rows with its own
    key. Null, zero and non-finite vectors and rows without a key take no part.
    Repeated rows count once. Pivots are a sample of the vectors; every vector is
    indexed, but of equal ones only the k + 1 with the smallest keys, as no
    query can return others. With k vectors or fewer all are returned.
    """
    take = lambda df: df.filter(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"), F.size(vector).alias("length"))
    copies = Window.partitionBy(F.xxhash64("vector")).orderBy("key")
    indexed = take(vectors).withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= k + 1).drop("copy").dropDuplicates(["key", "vector"])
    drawn = take(vectors).select("vector", "length").distinct().orderBy(F.xxhash64("vector", F.lit(seed))).limit(pivots).toArrow()
    by_length = {n: matrix(drawn.filter(pc.equal(drawn["length"], n))["vector"]) for n in set(drawn["length"].to_pylist())}
    asked = take(queries).distinct()
    blocks = -(-max(1, take(vectors).count()) // BLOCK)
    groups = -(-max(1, asked.count()) // QUERIES)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n, salt: F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(n)).cast("int")
    meeting = indexed.withColumns({"asks": F.lit(False), "block": part(blocks, 1)}).withColumn("group", each(groups)).unionByName(asked.withColumns({"asks": F.lit(True), "group": part(groups, 2)}).withColumn("block", each(blocks)))

    def find(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].combine_chunks()
        own, ask = rows.filter(pc.invert(asks)), rows.filter(asks)
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(own) and len(ask):
            ids, near = own["key"].to_numpy(), by_length.get(own["length"][0].as_py())
            points, wanted = matrix(own["vector"]), matrix(ask["vector"])
            index = PermutationIndex(points, points[:1] if near is None else near)
            found = []
            for query, point, order in zip(ask["key"].to_numpy(), wanted, nearest_pivots(wanted, index.pivots), strict=True):
                rows_found = index.candidates(order, max(50 * k, int(RERANKED * len(ids))))
                rows_found = rows_found[ids[rows_found] != query]
                distance = np.sqrt(((points[rows_found] - point) ** 2).sum(axis=1))
                best = np.lexsort((ids[rows_found], distance))[:k]
                found.append((np.full(len(best), query), ids[rows_found[best]], distance[best]))
            out = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

    found = meeting.groupBy("block", "group", "length").applyInArrow(find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    vectors = table(spark, base, "embeddings")
    return search(vectors, vectors.filter("vec_id % 100 = 0"), 10)
