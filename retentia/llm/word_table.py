"""How often each word of a corpus occurs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.llm.tables import map_texts
from retentia.llm.text_arrays import words

#: Words counted together before a task passes their counts on.
TOGETHER = 2_000_000


def word_counts(docs: DataFrame, counted: Column, text: str = "text") -> DataFrame:
    """(hash, word, n, total) for every distinct word of all texts, A-Z taken as a-z.

    total counts all occurrences, n those in rows where `counted` holds. hash has
    64 bits and stands for the word in other tables.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            flags = batch.column("counted").to_numpy(zero_copy_only=False)
            for block in words(batch.column("text")):
                held.append(_distinct(block, flags[block.first : block.last]))
                size += len(held[-1][0])
                if size > TOGETHER:
                    yield _merged(held)
                    held, size = [], 0
        if held:
            yield _merged(held)

    own = docs.select(F.col(text).alias("text"), F.coalesce(counted, F.lit(False)).alias("counted"))
    parts = map_texts(own, count, "hash long, word string, n long, total long")
    return parts.groupBy("hash", "word").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _distinct(block, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    hashes, first, inverse = np.unique(block.hashes, return_index=True, return_inverse=True)
    wanted = np.repeat(flags, np.diff(block.offsets))
    n, total = np.bincount(inverse, wanted, len(hashes)), np.bincount(inverse, minlength=len(hashes))
    data = block.data.tobytes()
    return hashes, n, total, [data[a:b] for a, b in zip(block.starts[first].tolist(), block.ends[first].tolist(), strict=True)]


def _merged(held: list[tuple]) -> pa.RecordBatch:
    hashes, first, inverse = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
    n, total = (np.bincount(inverse, np.concatenate([h[k] for h in held]), len(hashes)).astype(np.int64) for k in (1, 2))
    texts = [w for h in held for w in h[3]]
    # bytes.lower changes A-Z only.
    own = pa.array([texts[i].lower() for i in first.tolist()], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), own, pa.array(n), pa.array(total)], names=["hash", "word", "n", "total"])


def least_frequent(counts: DataFrame, limit: int) -> int:
    """The smallest total from which on no more than `limit` words occur so often."""
    levels = counts.groupBy("total").count().orderBy(F.desc("total")).limit(limit).toPandas()
    within = levels["total"][levels["count"].cumsum() <= limit]
    return int(within.min()) if len(within) else 1 << 62


def repeated_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(hash, total) of the words that occur twice or more in the texts of some task.

    A cheaper count for ordering words by frequency: rare words may be missing
    or counted too low.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)] + [block.hashes for block in words(batch.column("text"))]
            hashes, total = np.unique(np.concatenate(found), return_counts=True)
            again = total > 1
            yield pa.RecordBatch.from_arrays([pa.array(hashes[again].view(np.int64)), pa.array(total[again])], names=["hash", "total"])

    parts = map_texts(docs.select(F.col(text).alias("text")), count, "hash long, total long")
    return parts.groupBy("hash").agg(F.sum("total").alias("total"))
