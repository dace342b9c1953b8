"""Materialisation: write a model as a table and read it back.

Tables are full-refresh parquet writes (overwrite). The daily fact is
partitioned by month so later jobs prune to the months they need and an
incremental refresh can overwrite single month partitions. Each write says
itself whether it replaces the table or only its own partitions, whatever the
session's spark.sql.sources.partitionOverwriteMode is. Reading a written table back also cuts the lineage, so a lost
executor never forces a recomputation from the raw tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.operators import panel

#: Months of the daily fact that a task writes at the same time; further ones are sorted first.
OPEN_MONTHS = 100


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite", whole: bool = True) -> str:
    """Write df at path. An overwrite replaces the whole table, or without `whole` only the partitions that df has."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static" if whole else "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at path; a storage error is raised, not taken for absence."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def materialise(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write df (full refresh) and return the written table with df's columns."""
    write_table(df, path, partition_by)
    return read_table(spark, path, df.columns)


def write_daily_fact(runs_attr: DataFrame, path: str, months: list | None = None, mode: str = "overwrite") -> str:
    """Write the daily fact of activity runs, partitioned by month.

    The runs are cut into month segments and only those are shuffled: range
    partitioning on (month, customer) gives each task a contiguous slice of
    months and customers, so a month folder receives files from a few tasks
    only and each file holds one customer range. There the segments are sorted
    by month, customer and day, and the days, about 30 times as many rows, are
    generated in that order and written at once, never sorted or held. With
    `months`, only those month partitions are produced and replaced; without,
    the whole table is.
    """
    segments = panel.month_segments(runs_attr)
    if months is not None:
        segments = segments.filter(F.col("month_start_date").isin(*months))
    segments = segments.repartitionByRange("month_start_date", "customer_id").sortWithinPartitions("month_start_date", "customer_id", "run_start")
    daily = panel.customer_day_activity(segments, keep=("month_start_date",)).select(*panel.FCT_DAILY_COLUMNS, "month_start_date")
    with open_files(runs_attr.sparkSession, OPEN_MONTHS):
        return write_table(daily, path, ["month_start_date"], mode, whole=months is None)


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task of a partitioned write keep up to `most` partitions open, instead of sorting its rows by partition first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Folder of each partition of a table partitioned by one column, by the column's value."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [s.getPath().getName() for s in where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where) if s.isDirectory()]
    return {name.partition("=")[2]: f"{path}/{name}" for name in names if "=" in name}
