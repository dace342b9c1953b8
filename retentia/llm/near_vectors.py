"""Near-duplicate vectors by int8 products with exact error bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.graph import components, in_blocks, in_tiles
from retentia.llm.tables import shared_folder, table, written
from retentia.llm.vectors import matrix, usable

#: Vectors of a block; a task holds two blocks and one bit for each of their pairs.
BLOCK = 4096
#: Rows of a block multiplied at once.
ROWS = 256
#: Longest run of dimensions whose int8 products sum exactly in single precision.
EXACT = 1024
#: More than single-precision scaling can be off by.
SLACK = 1e-5


class Quantised:
    """Unit vectors as int8 numbers and a scale each, with the exact length of what rounding took away."""

    def __init__(self, vectors: np.ndarray) -> None:
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        vectors = vectors / largest
        self.units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.units).max(axis=1) / 127
        self.numbers = np.rint(self.units / self.scale[:, None]).astype(np.int8)
        rounded = self.numbers * self.scale[:, None]
        self.error = np.linalg.norm(self.units - rounded, axis=1)
        self.length = np.linalg.norm(rounded, axis=1)


def linked(left: Quantised, right: Quantised, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Yields (first row, links) where links says for rows of left which rows of right reach the threshold.

    A cosine differs from its quantised product by no more than the rounding
    errors allow. Pairs that this puts clearly on one side are settled; only the
    others are computed again in double precision.
    """
    d, whole = right.numbers.shape[1], right.numbers.T.astype(np.float32)
    for k in range(0, len(left.numbers), ROWS):
        part = slice(k, k + ROWS)
        rows = left.numbers[part].astype(np.float32)
        products = sum((rows[:, i : i + EXACT] @ whole[i : i + EXACT]).astype(np.float64) for i in range(0, d, EXACT))
        products *= left.scale[part, None] * right.scale
        bound = left.error[part, None] * (right.length + right.error) + left.length[part, None] * right.error + SLACK
        links = products - bound >= threshold
        a, b = np.nonzero(~links & (products + bound >= threshold))
        for i in range(0, len(a), 1 << 16):
            x, y = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
            links[x, y] = np.einsum("ij,ij->i", left.units[k + x], right.units[y]) >= threshold
        yield k, links


def local_roots(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches; links: packed bits, a row for each id."""
    roots, open_rows = ids.copy(), np.ones(len(ids), bool)
    for start in np.argsort(ids):
        if not open_rows[start]:
            continue
        front = np.array([start])
        open_rows[start] = False
        while len(front):
            roots[front] = ids[start]
            reached = np.unpackbits(np.bitwise_or.reduce(links[front], axis=0), count=len(ids)).astype(bool)
            front = np.flatnonzero(reached & open_rows)
            open_rows[front] = False
    return roots


def near_duplicates(vectors: DataFrame, threshold: float, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: key, n_links, component_id and kept (its key is the smallest of its component).

    Vectors link when their labels are equal and not null and their cosine is
    `threshold` or more. Null, zero and non-finite vectors and rows without a
    label link with nothing; neither do vectors of different lengths. Equal
    vectors are compared once, as one, and counted as often as they occur. Rows
    that repeat a key count as vectors of their own. Other columns aren't used.
    """
    spark = vectors.sparkSession
    folder = shared_folder(spark)
    comparable = usable(vector) & F.col(label).isNotNull()
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"), F.when(comparable, F.xxhash64(label, vector)).alias("same"))
    classes = rows.filter("same is not null").groupBy("same", "label", "vector").agg(F.count("*").alias("copies"), F.min("key").alias("first"))
    classes = written(classes.withColumn("length", F.size("vector")), folder, "classes")

    def compare(tile: pa.Table) -> pa.Table:
        ids, copies, block = (tile[c].to_numpy() for c in ("same", "copies", "block"))
        own, across = Quantised(matrix(tile["vector"])), tile["tile_a"][0].as_py() != tile["tile_b"][0].as_py()
        found, counts = np.zeros((len(ids), -(-len(ids) // 8)), np.uint8), np.zeros(len(ids), np.int64)
        for k, links in linked(own, own, threshold):
            here = np.arange(k, k + len(links))
            links[np.arange(len(links)), here] = False
            if across:
                links &= block[here, None] != block
            counts[here] = links @ copies
            found[here] = np.packbits(links, axis=1)
        some = counts > 0
        return pa.table({"same": ids[some], "links": counts[some], "root": local_roots(found, ids)[some]})

    tiles = in_tiles(in_blocks(classes.select("same", "label", "length", "vector", "copies"), ["label", "length"], "same", BLOCK))
    links = tiles.groupBy("label", "length", "tile_a", "tile_b").applyInArrow(compare, "same long, links long, root long")
    links = written(links, folder, "links")
    roots = components(links.select("same", "root"), folder).withColumnRenamed("node", "same")
    counts = links.groupBy("same").agg(F.sum("links").alias("links"))
    known = classes.select("same", "copies", "first").join(counts, "same", "left").join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    known = written(known, folder, "known")
    lowest = known.groupBy("root").agg(F.min("first").alias("component"))
    known = known.join(lowest, "root").select("same", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "key")
    return rows.select("key", "same").join(known, "same", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate embeddings with a cosine of 0.93 or more within each label."""
    return near_duplicates(table(spark, base, "embeddings"), 0.93)
