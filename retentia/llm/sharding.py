"""Shards of near-equal size from sampled splitters."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.llm.tables import shared_folder, table, written

#: Sampled boundaries per shard. A range then holds about this part of a shard, which bounds how unequal shards get.
RANGES_PER_SHARD = 256


def assign_shards(df: DataFrame, key: str, size: str, shards: int, seed: int = 11) -> DataFrame:
    """df with shard (0 to shards-1) and slot (gapless from 0 in each shard); the sums of `size` are near equal.

    Keys (a long column, such as a hash of the text) are sampled with a chance
    proportional to size. Their quantiles cut the keys into ranges, each of which
    goes to one shard. A range of over twice the mean is subdivided by key, so
    rows with equal keys stay together; only a key that no shard has room for is
    split over shards.
    Sizes must be positive; null keys count as 0. Existing columns named shard
    or slot are replaced. The driver holds the boundaries and one sum for each
    range, at most a few hundred for each shard however many rows there are.
    """
    spark, kept = df.sparkSession, [c for c in df.columns if c not in ("shard", "slot")]
    own = df.select(
        F.struct(*kept).alias("row"),
        F.coalesce(F.col(key), F.lit(0)).alias("key"),
        F.col(size).cast("double").alias("size"),
        F.xxhash64(F.monotonically_increasing_id()).alias("draw"),
    )
    # Written once: the draws and sums below must see the same rows, also after an executor is lost.
    rows = written(own, shared_folder(spark), "sharding")
    total = rows.agg(F.sum("size")).first()[0] or 1.0
    wanted = shards * RANGES_PER_SHARD
    drawn = rows.filter(F.rand(seed) < F.col("size") * wanted / total).select("key").limit(2 * wanted).toPandas()["key"]
    keys, times = np.unique(drawn.to_numpy(np.int64), return_counts=True)
    # A key drawn again is heavy and gets a range of its own.
    boundaries = np.union1d(keys, keys[(times > 1) & (keys < np.iinfo(np.int64).max)] + 1)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(boundaries, keys.to_numpy(np.int64), "right").astype(np.int32))

    ranged = rows.withColumn("range", range_of("key"))
    sums = ranged.groupBy("range").agg(F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("one_key")).collect()
    ranged = _with_part(ranged, [(r["range"], int(r["size"] * wanted / total), r["one_key"]) for r in sums if r["size"] > 2 * total / wanted])
    cells = ranged.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    placed = spark.createDataFrame(_deal([tuple(c) for c in cells], shards, {r["range"] for r in sums if r["one_key"]}), "range int, part int, shard int, first long")
    slot = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "draw")) - 1 + F.col("first")
    return ranged.join(F.broadcast(placed), ["range", "part"]).select("row.*", "shard", slot.alias("slot"))


def _with_part(ranged: DataFrame, overfull: list[tuple[int, int, bool]]) -> DataFrame:
    """Number the parts of overfull ranges, by row where all rows have one key and else by key; all others have part 0."""
    split = ranged.sparkSession.createDataFrame(overfull, "range int, parts int, one_key boolean")
    part = F.pmod(F.when(F.col("one_key"), F.col("draw")).otherwise(F.xxhash64("key")), F.coalesce("parts", F.lit(1))).cast("int")
    return ranged.join(F.broadcast(split), "range", "left").withColumn("part", part).drop("parts", "one_key")


def _deal(cells: list[tuple[int, int, float, int]], shards: int, one_key: set[int]) -> list[tuple[int, int, int, int]]:
    """Give ranges, largest first, to the shard with the least so far; (range, part, shard, its first slot).

    The parts of a range with a single key go to one shard while it has room for all of them.
    """
    loads, filled, out = [(0.0, s) for s in range(shards)], [0] * shards, []
    room = sum(c[2] for c in cells) / shards * (1 + 1 / RANGES_PER_SHARD)
    groups: dict[tuple[int, int], list] = defaultdict(list)
    for cell in sorted(cells):
        groups[cell[0], -1 if cell[0] in one_key else cell[1]].append(cell)
    waiting = [(-sum(c[2] for c in own), own) for own in groups.values()]
    heapq.heapify(waiting)
    while waiting:
        size, own = heapq.heappop(waiting)
        load, shard = loads[0]
        if len(own) > 1 and load - size > room:
            for cell in own:
                heapq.heappush(waiting, (-cell[2], [cell]))
            continue
        heapq.heapreplace(loads, (load - size, shard))
        for where, part, _, n in own:
            out.append((where, part, shard, filled[shard]))
            filled[shard] += n
    return out


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a folder for each shard, its rows in slot order within each file."""
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document; shards have near-equal bytes and equal texts stay together where they can."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = assign_shards(docs, "text_hash", "size", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
