"""Exact duplicates of whole texts by partitioned hash tables that compare complete content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from retentia.llm.tables import map_texts, shared_folder, table, written

#: Mean bytes of text in a bucket, and the most that one table takes.
BUCKET_BYTES, LARGEST_BYTES = 12 << 20, 48 << 20
SPACE = r"[\x20\x09-\x0D]+"


def same_texts(hashes: np.ndarray, texts: pa.Array) -> np.ndarray:
    """For each text the index of the first equal one, found in a hash table with open addressing.

    All texts are placed at once, step by step: each looks at its slot and takes
    it if it is free (the first of several does), joins the text there if that is
    equal in full, and else goes on to the next slot.
    """
    size = 1 << max(4, int(2 * len(hashes)).bit_length())
    slots, found = np.full(size, -1), np.arange(len(hashes))
    at, waiting = (hashes & (size - 1)).astype(np.int64), np.arange(len(hashes))
    while len(waiting):
        free = waiting[slots[at[waiting]] < 0][::-1]
        slots[at[free]] = free
        held = slots[at[waiting]]
        alike = held == waiting
        maybe = np.flatnonzero(~alike & (hashes[held] == hashes[waiting]))
        if len(maybe):
            alike[maybe] = pc.equal(texts.take(pa.array(held[maybe])), texts.take(pa.array(waiting[maybe]))).to_numpy(zero_copy_only=False)
        found[waiting[alike]] = held[alike]
        waiting = waiting[~alike]
        at[waiting] = (at[waiting] + 1) & (size - 1)
    return found


def _merged(rows: pa.Table, done: bool) -> pa.Table:
    """rows with keeper (the id of the smallest row with an equal text), keep (its key) and the group's copies.

    Only keepers that still have to meet others keep their text.
    """
    rows = rows.take(pc.sort_indices(rows.select(["key", "id"]), [("key", "ascending"), ("id", "ascending")])).combine_chunks()
    first = same_texts(rows["hash"].to_numpy(), rows["text"].combine_chunks().cast(pa.large_string()))
    own, keeper = first == np.arange(len(rows)), pa.array(first)
    copies = np.bincount(first, rows["copies"].to_numpy(), len(rows)).astype(np.int64)[first]
    text = pc.if_else(pa.array(own & (not done)), rows["text"], pa.scalar(None, pa.string()))
    new = {"text": text, "copies": pa.array(copies), "keeper": rows["id"].take(keeper), "keep": rows["key"].take(keeper), "done": pa.array(np.full(len(rows), done))}
    return pa.table({c: rows[c] for c in rows.column_names if c not in new} | new)


def _schema(key: DataType) -> StructType:
    return StructType().add("id", "long").add("hash", "long").add("size", "long").add("keeper", "long").add("keep", key).add("copies", "long").add("text", "string").add("done", "boolean")


def _final(merged: DataFrame, folder: str, depth: int) -> DataFrame:
    """merged with the keeper, keep and copies of whole groups, found for its keepers in hash buckets."""
    spilled = merged.filter("not done and id = keeper").select("id", F.col("keep").alias("key"), "hash", "size", "text", "copies")
    total = spilled.agg(F.sum("size")).first()[0] or 0
    # Another hash at each depth parts the texts that shared a bucket.
    dealt = spilled.withColumn("bucket", F.pmod(F.xxhash64(F.lit(depth), "hash"), F.lit(total // BUCKET_BYTES + 1)).cast("int"))
    sizes = dealt.groupBy("bucket").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).filter((F.col("size") > LARGEST_BYTES) & (F.col("rows") > 1))
    # Each of these holds over LARGEST_BYTES of text, so at most total / LARGEST_BYTES numbers are collected and broadcast.
    overfull = sizes.select("bucket", F.ceil(F.least(F.col("size") / BUCKET_BYTES, F.col("rows") / 4)).cast("int").alias("pieces")).collect()
    pieces = F.broadcast(merged.sparkSession.createDataFrame(overfull, "bucket int, pieces int"))
    dealt = dealt.join(pieces, "bucket", "left").withColumn("piece", F.coalesce(F.pmod(F.xxhash64("id"), "pieces"), F.lit(-1)))
    schema = _schema(dealt.schema["key"].dataType)
    columns = schema.names
    # Tasks grow in number, not in size: with the session's number of partitions each would hold more and more buckets.
    dealt = dealt.repartition(total // BUCKET_BYTES + 1, "bucket", "piece")
    found = dealt.groupBy("bucket", "piece").applyInArrow(lambda group: _merged(group, group["piece"][0].as_py() < 0).select(columns), schema)
    if overfull:
        found = written(found, folder, f"spill-{depth}")
        found = found.filter("done").select("id", "keeper", "keep", "copies").union(_final(found.filter("not done"), folder, depth + 1).select("id", "keeper", "keep", "copies"))
    found = found.select(F.col("id").alias("keeper"), F.col("keeper").alias("last"), "keep", "copies")
    return merged.drop("keep", "copies", "text").join(found, "keeper").drop("keeper").withColumnRenamed("last", "keeper")


def exact_duplicates(docs: DataFrame, text: Column, key: str = "doc_id") -> DataFrame:
    """One row per document: key, keep_id, group_size, kept and text_sha256; equal texts form a group.

    The row with the smallest key stays (null keys last, and one of several rows
    that repeat a key). A null text counts as empty. Other columns aren't used.

    Each batch of rows is merged where it is read, so a text that very many rows
    share moves once for each batch. What is left is partitioned by hash to files
    of the shared folder and each bucket merged in a table in memory. Buckets too
    large for one are dealt by row, merged in pieces and partitioned again.
    """
    folder, whole = shared_folder(docs.sparkSession), F.coalesce(text, F.lit(""))
    rows = docs.select(F.col(key).alias("key"), whole.alias("text"))
    rows = rows.withColumns({"id": F.monotonically_increasing_id(), "hash": F.xxhash64("text"), "size": (F.octet_length("text") + 64).cast("long"), "copies": F.lit(1).cast("long"), "sha256": F.sha2("text", 256)})
    schema = _schema(rows.schema["key"].dataType).add("sha256", "string").add("key", rows.schema["key"].dataType)
    columns = schema.names

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _merged(pa.Table.from_batches([batch]), False).select(columns).to_batches()

    found = _final(written(map_texts(rows, merge, schema), folder, "spill-0"), folder, 1)
    return found.select(F.col("key").alias(key), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"), (F.col("id") == F.col("keeper")).alias("kept"), F.col("sha256").alias("text_sha256"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose texts are equal but for the width of white space, and which of them stays."""
    return exact_duplicates(table(spark, base, "documents"), F.regexp_replace("text", SPACE, " "))
