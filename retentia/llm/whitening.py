"""Whitened vectors from exact covariances: variances of sums of two dimensions give every cross-covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from retentia.llm.tables import shared_folder, table, written

#: Vector entries are counted in whole steps of this part of one.
STEPS = 256
#: Entries this large count as infinite: sums of their squares over all rows would not fit 38 digits.
LARGEST = float(1 << 32)
#: Rows summed at once, and the largest distance from the centre at which their sums fit 64 bits.
ROWS, NARROW = 1 << 12, 1 << 24


@dataclass
class Whitening:
    """The mean lies at centre + rest / n; a vector's distance from it, times directions, is whitened."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    #: Share of the total variance along each direction.
    explained: np.ndarray
    #: Largest entry of the whitened vectors' measured covariance minus the identity.
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre - self.rest / max(self.n, 1)) @ self.directions

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances from the mean, times n squared, and whether each fits 64 bits."""
        apart = self.n * (x - self.centre) - self.rest
        rough = ((self.n * (x - self.centre).astype(float) - self.rest) ** 2).sum(axis=1)
        # Integers wrap around, so a total that fits is exact whatever its parts did.
        exact = (apart * apart).sum(axis=1)
        return exact, (rough < 9.3e18) & (exact >= 0)


def _steps(vector: str) -> Column:
    """The vector in whole steps; null if it is null, empty or has null, non-finite or too large entries."""
    fine = lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))
    return F.when((F.size(vector) > 0) & F.forall(vector, fine), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _integers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pair_squares(x: np.ndarray) -> np.ndarray:
    """For each dimension i the sums over all rows of x_i squared and of (x_i + x_j) squared for all j > i, exactly."""
    x = x if np.abs(x).max(initial=0) < NARROW else x.astype(object)
    sums = []
    for i in range(x.shape[1]):
        pairs = x[:, i:] + x[:, i : i + 1]
        pairs[:, 0] = x[:, i]
        sums.append((pairs * pairs).sum(axis=0))
    return np.concatenate(sums)


def _totals(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str, arrow: pa.DataType) -> list:
    """Sums of measure over blocks of all rows: one row for each task and place, added up by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = _integers(batch.column("x"))
            for k in range(0, len(x), ROWS):
                total = total + measure(x[k : k + ROWS]).astype(object)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), arrow)], names=["place", "total"])

    found = rows.mapInArrow(add, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return [r["total"] for r in sorted(found.collect())]


def _covariance(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """Covariances of all pairs of dimensions, each rounded once, from exact sums around a centre that is off by rest / n."""
    d, at = len(rest), 0
    # n squared times the variance of each dimension (i = j) and of each sum of two.
    spread = [[0] * d for _ in range(d)]
    for i in range(d):
        for j in range(i, d):
            spread[i][j] = n * squares[at] - (rest[i] + (rest[j] if j > i else 0)) ** 2
            at += 1
    out = np.zeros((d, d))
    for i in range(d):
        out[i, i] = spread[i][i] / n**2
        for j in range(i + 1, d):
            out[i, j] = out[j, i] = (spread[i][j] - spread[i][i] - spread[j][j]) / (2 * n**2)
    return out


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening:
    """Learn the mean and the directions of largest variance from each distinct vector once.

    Vectors are taken in whole steps of 1/256. Their squares are summed in
    integers around a whole-numbered centre, for each dimension and each sum of
    two dimensions: var(a + b) - var(a) - var(b) is twice the covariance of a and
    b. The driver gets one number for each pair of dimensions, however many rows
    there are. Vectors that are null or empty, hold null, non-finite or huge
    entries, or are not of the most frequent length are left out. A direction
    without variance whitens to 0, which identity_error then shows.
    """
    rows = vectors.select(_steps(vector).alias("x")).filter("x is not null")
    distinct = written(rows.distinct(), shared_folder(vectors.sparkSession), "vectors")
    length = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    distinct, n = distinct.filter(F.size("x") == length["length"]), length["count"]
    sums = [int(s) for s in _totals(distinct, lambda x: x.sum(axis=0), "decimal(38,0)", pa.decimal128(38, 0))]
    centre = [(2 * s + n) // (2 * n) for s in sums]
    whole, rest = np.array(centre, np.int64), [s - n * c for s, c in zip(sums, centre, strict=True)]
    squares = [int(s) for s in _totals(distinct, lambda x: pair_squares(x - whole), "decimal(38,0)", pa.decimal128(38, 0))]
    covariance = _covariance(n, rest, squares)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    some = values > 1e-12 * max(np.trace(covariance), 1e-300)
    scaled = np.where(some, directions / np.sqrt(np.where(some, values, 1)), 0)
    model = Whitening(n, whole, np.array(rest, np.int64), scaled, np.where(some, values, 0) / (np.trace(covariance) or 1))

    def products(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return (white.T @ white).ravel()

    measured = np.array(_totals(distinct, products, "double", pa.float64())).reshape(len(values), -1) / n
    model.identity_error = float(np.abs(measured - np.eye(len(values))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Key, whitened (a number for each direction) and deviation of every vector that fit takes part in.

    deviation is the squared distance from the mean in steps, times n squared;
    null where that does not fit 64 bits. Repeated rows stay as often as they occur.
    """
    rows = vectors.select(F.col(key).alias("key"), _steps(vector).alias("x")).filter(F.size("x") == len(model.centre))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch.column("x")) if len(batch) else np.zeros((0, len(model.centre)), np.int64)
            deviation, fits = model.deviations(x)
            white = pa.array(list(model.whiten(x)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), white, pa.array(deviation, mask=~fits)], names=["key", "whitened", "deviation"])

    schema = rows.select("key").schema.add("whitened", ArrayType(DoubleType())).add("deviation", "long")
    return rows.mapInArrow(add, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding along the four directions of largest variance, one row for each."""
    vectors = table(spark, base, "embeddings")
    model = fit(vectors)
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
