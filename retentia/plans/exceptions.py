"""Data exceptions through the feed deliveries: which batch opened and which resolved each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.functions import blank_to_null, canonical_country, clean_trim
from retentia.operators import staging
from retentia.operators.feeds import TERM_KEY, activity_version_order, customer_version_order
from retentia.params import FEED_PARAMS, RetentionParams
from retentia.plans.quarantine import conflicting_customers, orphan_activity
from retentia.plans.store import materialise
from retentia.session import run_dir
from retentia.sources import read_raw_tables

SPAN = ["customer_id", "opened", "resolved"]


def _until_next(versions: DataFrame, *keys: str) -> DataFrame:
    """Each version with the batches that open and end it; the one before all deliveries has no opening batch."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").asc_nulls_first())
    return versions.withColumn("opened", F.col("batch_id")).withColumn("resolved", F.lead("batch_id").over(w))


def conflicting_spans(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Customers whose rows disagree on the country, until a delivery replaces these rows by one."""
    delivered = feed.groupBy(clean_trim("customer_id").alias("customer_id")).agg(F.min("batch_id").alias("resolved"))
    return conflicting_customers(customers).join(delivered, "customer_id", "left").select("customer_id", F.lit(None).cast("long").alias("opened"), "resolved")


def unknown_country_spans(customers: DataFrame, feed: DataFrame, params: RetentionParams) -> DataFrame:
    """Times in which a customer's country is set but not an accepted one."""
    batches = feed.groupBy(clean_trim("customer_id").alias("customer_id"), "batch_id").agg(F.min(customer_version_order()).alias("version"))
    so_far = Window.partitionBy("customer_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = batches.withColumn("version", F.min("version").over(so_far))
    delivered = newest.select("customer_id", canonical_country(blank_to_null(F.col("version")["country"])).alias("customer_country"), "batch_id")
    first = staging.stg_customers(customers).withColumn("batch_id", F.lit(None).cast("long"))
    return _until_next(first.unionByName(delivered), "customer_id").filter(~F.col("customer_country").isin(*params.accepted_countries)).select(*SPAN)


def orphan_spans(customers: DataFrame, activity: DataFrame, customer_feed: DataFrame, activity_feed: DataFrame) -> DataFrame:
    """Customers with activity, until the customers table has them. Deliveries remove no customer and no customer's last activity."""
    stored = activity.select("customer_id", F.lit(None).cast("long").alias("batch_id"))
    rows = stored.unionByName(activity_feed.select("customer_id", "batch_id")).withColumn("customer_id", clean_trim("customer_id"))
    # Grouped first, so that a customer with very many rows joins as one.
    active = rows.groupBy("customer_id").agg(F.when(F.count("batch_id") == F.count(F.lit(1)), F.min("batch_id")).alias("opened"))
    known = customer_feed.groupBy(clean_trim("customer_id").alias("customer_id")).agg(F.min("batch_id").alias("resolved"))
    spans = orphan_activity(active, staging.stg_customers(customers)).join(known, "customer_id", "left")
    return spans.filter("opened IS NULL OR resolved IS NULL OR opened < resolved").select(*SPAN)


def invalid_interval_spans(activity: DataFrame, feed: DataFrame) -> DataFrame:
    """Times in which a term is invalid; one span for each term, so those of a customer may overlap."""
    typed = staging.stg_activity(activity.withColumn("k_from", clean_trim("from_date")), keep=("k_from",)).filter("is_valid_interval = 0")
    stored = typed.select(F.col("customer_id").alias("k_customer"), F.col("subscription_id").alias("k_subscription"), "k_from", F.lit(True).alias("invalid"), F.lit(None).cast("long").alias("batch_id")).distinct()
    keyed = feed.select("batch_id", clean_trim("customer_id").alias("k_customer"), clean_trim("subscription_id").alias("k_subscription"), clean_trim("from_date").alias("k_from"), activity_version_order().alias("version"))
    so_far = Window.partitionBy(*TERM_KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = keyed.groupBy("batch_id", *TERM_KEY).agg(F.max("version").alias("version")).withColumn("version", F.max("version").over(so_far))
    raw = newest.select("batch_id", "k_from", F.col("k_customer").alias("customer_id"), F.col("k_subscription").alias("subscription_id"), F.col("k_from").alias("from_date"), F.col("version.to_text").alias("to_date"))
    typed = staging.stg_activity(raw, keep=("batch_id", "k_from"))
    delivered = typed.select(F.col("customer_id").alias("k_customer"), F.col("subscription_id").alias("k_subscription"), "k_from", (F.col("is_valid_interval") == 0).alias("invalid"), "batch_id")
    return _until_next(stored.unionByName(delivered), *TERM_KEY).filter("invalid").select(F.col("k_customer").alias("customer_id"), "opened", "resolved")


def unbroken(spans: DataFrame) -> DataFrame:
    """Spans of a type and customer that overlap or follow each other, as one.

    Openings less endings are summed for each batch before any window, so a
    customer has at most one row for each batch, however many terms it has.
    """
    change = lambda batch, by: F.struct(batch.alias("batch_id"), F.lit(by).alias("by"))
    changes = F.when(F.col("resolved").isNull(), F.array(change(F.col("opened"), 1))).otherwise(F.array(change(F.col("opened"), 1), change(F.col("resolved"), -1)))
    sums = spans.select("exception_type", "customer_id", F.inline(changes)).groupBy("exception_type", "customer_id", "batch_id").agg(F.sum("by").alias("by"))
    w = Window.partitionBy("exception_type", "customer_id").orderBy(F.col("batch_id").asc_nulls_first())
    states = sums.withColumn("is_open", F.sum("by").over(w) > 0)
    turns = states.withColumn("was_open", F.lag("is_open", 1, False).over(w)).filter("is_open != was_open")
    return turns.withColumn("resolved_batch", F.lead("batch_id").over(w)).filter("is_open").select("exception_type", "customer_id", F.col("batch_id").alias("opened_batch"), "resolved_batch")


def follow_exceptions(raw: dict[str, DataFrame], params: RetentionParams = FEED_PARAMS) -> DataFrame:
    """One row for each exception type, customer and unbroken time with the exception.

    opened_batch is null for exceptions older than all deliveries, and
    resolved_batch for those still open. Batches aren't merged one after another:
    each version of a row holds from its batch to the next that changes it.
    """
    customers, activity, customer_feed, activity_feed = (raw[name] for name in ("customers", "activity", "customer_feed", "activity_feed"))
    found = {
        "conflicting_country": conflicting_spans(customers, customer_feed),
        "unknown_country": unknown_country_spans(customers, customer_feed, params),
        "orphan_activity": orphan_spans(customers, activity, customer_feed, activity_feed),
        "invalid_interval": invalid_interval_spans(activity, activity_feed),
    }
    spans = None
    for name, part in found.items():
        part = part.withColumn("exception_type", F.lit(name))
        spans = part if spans is None else spans.unionByName(part)
    return unbroken(spans)


def exception_history(spark: SparkSession, base: str) -> DataFrame:
    """Which delivery opened and which resolved each data exception, written as a table."""
    raw = read_raw_tables(spark, base, ("customers", "activity", "customer_feed", "activity_feed"))
    return materialise(spark, follow_exceptions(raw), run_dir(spark, "exception_history"))
