"""Feed jobs: landing, newest versions, merges and the incremental refresh.

Batch runners keep a delivery log next to the tables they maintain. A batch
is recorded only after its result is written, and results are written to
fresh version folders, so a run that stops half-way is resumed by simply
running it again: applied batches are skipped, an interrupted batch is
redone, nothing is applied twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentia.operators import deliveries, feeds, panel, refresh
from retentia.params import DEFAULT, FEED_PARAMS, RetentionParams
from retentia.plans.build import RetentionBuild
from retentia.plans.store import read_table, table_exists, write_daily_fact
from retentia.session import run_dir
from retentia.sources import RAW_SCHEMAS, read_raw, read_raw_tables

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("version", T.StringType()),
    ]
)


def _raw(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    return read_raw_tables(spark, base, names)


def latest_feed_versions(spark: SparkSession, base: str) -> DataFrame:
    return feeds.latest_feed_versions(read_raw(spark, base, "activity_feed"))


def merge_activity_feed(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The activity table after all delivered batches, kept at `target` (a fresh folder by default)."""
    raw = _raw(spark, base, ("activity", "activity_feed"))
    merged = apply_batches(raw["activity"], raw["activity_feed"], target or run_dir(spark, "activity"), feeds.apply_activity_rows)
    return merged.select("customer_id", "subscription_id", "from_date", "to_date")


def upsert_customer_feed(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The customers table after all delivered batches, kept at `target` (a fresh folder by default)."""
    raw = _raw(spark, base, ("customers", "customer_feed"))
    merged = apply_batches(raw["customers"], raw["customer_feed"], target or run_dir(spark, "customers"), feeds.apply_customer_rows)
    return merged.select("customer_id", "customer_country")


def land_feed_batches(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Delivery log of both feeds, whose batches are landed once each under `target` (a fresh folder by default)."""
    raw = _raw(spark, base, ("activity_feed", "customer_feed"))
    root = target or run_dir(spark, "landing")
    logs = []
    for name in ("activity_feed", "customer_feed"):
        land_batches(spark, raw[name], f"{root}/{name}")
        landed = spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root}/{name}/rows")
        logs.append(feeds.feed_batch_log(landed, name))
    return logs[0].unionByName(logs[1])


def land_batches(spark: SparkSession, feed: DataFrame, target: str) -> list[int]:
    """Append each delivered batch to the landing table once.

    Batches already in the log are skipped; new ones are written as their own
    batch_id partitions (dynamic overwrite, so a batch interrupted before its
    log entry is rewritten whole, never duplicated) and then logged. A batch
    lands as one file, or a few if it is very large, however many tasks read
    the feed: streams take in a number of files at a time.
    """
    log_path = f"{target}/log"
    pending, new_ids = _pending(spark, feed, log_path)
    if new_ids or not table_exists(spark, f"{target}/rows"):
        dealt = pending.hint("rebalance", F.col("batch_id"))
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            f"{target}/rows"
        )
    _log(spark, log_path, new_ids, "rows")
    return new_ids


def _pending(spark: SparkSession, feed: DataFrame, log_path: str) -> tuple[DataFrame, list[int]]:
    """Rows and ids of the batches that the log lacks."""
    done = _logged_batches(spark, log_path)
    pending = feed.filter(~F.col("batch_id").isin(done)) if done else feed
    return pending, sorted(r.batch_id for r in pending.select("batch_id").distinct().collect())


def _log(spark: SparkSession, log_path: str, ids: list[int], version: str) -> None:
    """Record batches in one file, so that a stop records all of them or none."""
    if ids:
        spark.createDataFrame([(b, version) for b in ids], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def _logged_batches(spark: SparkSession, log_path: str) -> list[int]:
    if not table_exists(spark, log_path):
        return []
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return [r.batch_id for r in log.select("batch_id").distinct().collect()]


def apply_batches(table: DataFrame, feed: DataFrame, state: str, apply_rows: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge the feed batches not yet applied into the table kept at `state`, which starts as `table`.

    Versions are named by their write time, so the greatest logged version is
    the current table. Rows from the feed keep their received_at and batch_id,
    so later batches compete with them by the same newest-wins rule: applying
    batches one by one in batch_id order, all at once, or again, gives the same
    table. Each run writes a new version and then logs its batches; a version
    that a stop left unlogged is never read.
    """
    spark, log_path = feed.sparkSession, f"{state}/log"
    current = _current_version(spark, log_path)
    stored = read_table(spark, current) if current else feeds.with_provenance(table)
    pending, ids = _pending(spark, feed, log_path)
    if not ids:
        return stored
    version = f"{state}/v-{time.time_ns():020d}"
    apply_rows(stored, pending).write.parquet(version)
    _log(spark, log_path, ids, version)
    return read_table(spark, version)


def _current_version(spark: SparkSession, log_path: str) -> str | None:
    if not table_exists(spark, log_path):
        return None
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    row = log.agg(F.max("version").alias("version")).first()
    return row.version if row else None


def merged_inputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """customers after the customer feed, activity after the activity feed, acq_orders."""
    raw = _raw(spark, base, ("customers", "acq_orders", "activity", "activity_feed", "customer_feed"))
    return {
        "customers": feeds.upsert_customers(raw["customers"], raw["customer_feed"]),
        "acq_orders": raw["acq_orders"],
        "activity": feeds.merge_activity(raw["activity"], raw["activity_feed"]),
    }


def _feed_builds(spark: SparkSession, base: str, params: RetentionParams):
    work = run_dir(spark, "feed-builds")
    old = RetentionBuild(spark, _raw(spark, base, ("customers", "acq_orders", "activity")), params, f"{work}/old")
    new = RetentionBuild(spark, merged_inputs(spark, base), params, f"{work}/new")
    return old, new


def feed_affected_months(spark: SparkSession, base: str, params: RetentionParams = FEED_PARAMS) -> DataFrame:
    old, new = _feed_builds(spark, base, params)
    return refresh.changed_by_month(refresh.changed_ranges(old.runs_attr, new.runs_attr, params))


def refresh_daily_fact(spark: SparkSession, fact_path: str, old: RetentionBuild, new: RetentionBuild) -> list:
    """Rewrite only the month partitions of the fact at fact_path that change.

    The changed months come from the run-level diff; the new panel is
    generated for those months only and written with dynamic partition
    overwrite, so untouched months are never read or rewritten. Re-running
    after a stop rewrites the same months with the same rows.
    """
    months = refresh.changed_by_month(refresh.changed_ranges(old.runs_attr, new.runs_attr, new.params))
    changed = sorted(r.month_start_date for r in months.select("month_start_date").collect())
    if not changed:
        return []
    write_daily_fact(new.runs_attr, fact_path, months=changed)
    segments = panel.month_segments(new.runs_attr).filter(F.col("month_start_date").isin(*changed))
    filled = {r.month_start_date for r in segments.select("month_start_date").distinct().collect()}
    # A dynamic overwrite leaves a month alone that has no rows any more.
    nothing = read_table(spark, fact_path).drop("month_start_date").limit(0)
    for month in set(changed) - filled:
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{fact_path}/month_start_date={month}")
    return changed


def refresh_daily_fact_incremental(spark: SparkSession, base: str, params: RetentionParams = FEED_PARAMS) -> DataFrame:
    """Daily fact after the feed merges, refreshed month by month in place."""
    old, new = _feed_builds(spark, base, params)
    fact_path = run_dir(spark, "fct_customer_daily")
    write_daily_fact(old.runs_attr, fact_path)
    refresh_daily_fact(spark, fact_path, old, new)
    return read_table(spark, fact_path, panel.FCT_DAILY_COLUMNS)


def customer_country_history(spark: SparkSession, base: str) -> DataFrame:
    """Which country each customer had, and from when to when, after all feed deliveries."""
    raw = _raw(spark, base, ("customers", "customer_feed"))
    return deliveries.country_history(raw["customers"], raw["customer_feed"])


def feed_restatement_report(spark: SparkSession, base: str) -> DataFrame:
    """How many delivered terms restate time before the main extract, and how far they move customers' activity."""
    raw = _raw(spark, base, ("activity", "activity_feed"))
    return deliveries.restatement_report(raw["activity"], raw["activity_feed"], DEFAULT.as_of, FEED_PARAMS.as_of)
