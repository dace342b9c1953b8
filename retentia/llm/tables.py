"""Reading the training-data tables, folds, bounded samples and the shared work folder."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of an Arrow batch of texts; only a longer text makes a larger one.
BATCH_BYTES = 4 << 20


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def map_texts(docs: DataFrame, change: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """docs.mapInArrow in batches of bounded size, however long the texts are.

    The bound is a setting of the session, which keeps it for later queries too.
    Workers outlive their tasks, so each task gives back the memory of its batches.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from change(batches)
        pa.default_memory_pool().release_unused()

    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs.mapInArrow(mapped, schema)


def release_memory() -> None:
    """Give memory that Arrow and numpy have freed back to the machine, which the allocators else keep for later."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key's decimal text, modulo folds. Null keys are in fold -1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def bounded_sample(df: DataFrame, label: str, per_label: int, identity: Column, max_labels: int = 256) -> DataFrame:
    """About per_label distinct rows of each of the most frequent labels, never more than twice that in all.

    Copies of a row count once and take one place. Rows are chosen by identity,
    a hash of their text, so a repeated run draws the same sample. The first
    filter needs no label: below a join that adds labels, it spares most texts the shuffle.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).agg(F.count_distinct(identity).alias("count")).orderBy(F.desc("count"), label).limit(max_labels).collect()}
    if not counts:
        return df.limit(0)
    steps = 1 << 30
    shares = {k: min(steps, int(steps * per_label / max(n, 1)) + 1) for k, n in counts.items()}
    drawn = F.pmod(F.xxhash64(F.lit("sample"), identity), F.lit(steps))
    own = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col(label)]
    return df.filter(drawn < max(shares.values())).filter(drawn < F.coalesce(own, F.lit(0))).distinct().limit(2 * per_label * len(counts))


def shared_folder(spark: SparkSession) -> str:
    """A new folder for one run under spark.checkpoint.dir, which all machines of the cluster share."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/llm-{uuid.uuid4().hex}"


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write df as a table of the shared folder and read it back: its lineage ends there."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
