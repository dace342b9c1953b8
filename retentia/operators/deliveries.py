"""What feed deliveries changed over time: countries of customers, first and last activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions import blank_to_null, canonical_country, clean_trim
from retentia.operators import staging
from retentia.operators.feeds import TERM_KEY, activity_version_order, customer_version_order


def country_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Versions of each customer's country, from and to when each held.

    The cleaned customers table gives the first version, without a start; each
    delivery time gives another, from the row that an upsert would take.
    Successive versions with equal countries are one. The last is current.
    """
    first = staging.stg_customers(customers).withColumn("valid_from", F.lit(None).cast("timestamp"))
    delivered = feed.groupBy(clean_trim("customer_id").alias("customer_id"), F.col("received_at").alias("valid_from")).agg(F.min(customer_version_order()).alias("w"))
    delivered = delivered.select("customer_id", canonical_country(blank_to_null(F.col("w")["country"])).alias("customer_country"), "valid_from")
    w = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    # A struct tells a missing earlier version from one without a country.
    earlier = F.lag(F.struct("customer_country")).over(w)
    changed = first.unionByName(delivered).withColumn("earlier", earlier).filter(F.col("earlier").isNull() | ~F.col("earlier.customer_country").eqNullSafe(F.col("customer_country")))
    valid_to = F.lead("valid_from").over(w)
    return changed.select("customer_id", F.row_number().over(w).alias("version_number"), "customer_country", "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def _blocks(first: Column, last: Column, levels: int) -> Column:
    """(level, block) of the aligned blocks of 2**level points that make up first..last, at most two for each level."""
    found = []
    for k in range(levels + 1):
        low, high = F.shiftright(first + ((1 << k) - 1), k), F.shiftright(last + 1, k)
        for use, block in ((low % 2 == 1, low), (high % 2 == 1, high - 1)):
            found.append(F.when((low < high) & use, F.struct(F.lit(k).alias("level"), block.alias("block"))))
    return F.explode(F.filter(F.array(*found), lambda b: b.isNotNull()))


def restatement_report(activity: DataFrame, feed: DataFrame, extract_date: dt.date, as_of: dt.date) -> DataFrame:
    """Per delivery batch: its terms, those that restate time before extract_date, and how far these move customers' activity.

    Batches aren't merged one after another. Every version of a term holds for a
    span of time: batch b has the points 2b, before it, and 2b + 1, with its
    restatements. Spans are cut into aligned blocks, of which each customer keeps
    the earliest start and latest end; a point then lies in one block of each
    size. Work so grows with the logarithm of the number of batches, and all
    steps are grouped minima and maxima, also for a customer with very many terms.
    """
    batches = feed.agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high")).first()
    low, high = (batches.low or 0), (batches.high or 0)
    last = 2 * (high - low) + 3
    levels = last.bit_length()
    end = (1 << levels) - 1

    keyed = feed.select((F.col("batch_id") - low).alias("batch"), clean_trim("customer_id").alias("k_customer"), clean_trim("subscription_id").alias("k_subscription"), clean_trim("from_date").alias("k_from"), activity_version_order().alias("version"))
    terms = keyed.groupBy("batch", *TERM_KEY).agg(F.max("version").alias("version"))
    w = Window.partitionBy(*TERM_KEY).orderBy("batch")
    newest = F.max("version").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Typed like raw rows, so the same rules say which terms are valid.
    raw = terms.select("batch", F.lead("batch").over(w).alias("next"), F.col("k_customer").alias("customer_id"), F.col("k_subscription").alias("subscription_id"), F.col("k_from").alias("from_date"), newest["to_text"].alias("to_date"))
    versions = staging.stg_activity(raw.withColumn("key_from", F.col("from_date")), keep=("batch", "next", "key_from"))
    restated = F.coalesce(F.col("from_date") < F.lit(extract_date), F.lit(False))
    versions = versions.withColumn("restated", restated)

    # Restatements take part from point 2b + 1 on, other rows of a batch only from 2b + 2.
    late = F.when(F.col("restated"), 0).otherwise(1)
    spans = versions.filter("is_valid_interval = 1").select("customer_id", "from_date", "to_date", (2 * F.col("batch") + 1 + late).alias("first"), F.coalesce(2 * F.col("next") + late, F.lit(end)).alias("last"))
    begun = versions.groupBy("customer_id", "subscription_id", F.col("key_from").alias("from_text")).agg(F.min(2 * F.col("batch") + late).alias("replaced"))
    stored = staging.valid_activity(staging.stg_activity(activity.withColumn("from_text", clean_trim("from_date")), keep=("from_text",)))
    # Valid rows have no null in their key.
    stored = stored.join(begun, ["customer_id", "subscription_id", "from_text"], "left").select("customer_id", "from_date", "to_date", F.lit(0).cast("long").alias("first"), F.coalesce("replaced", F.lit(end)).alias("last"))
    held = spans.unionByName(stored).select("customer_id", "from_date", F.coalesce("to_date", F.lit(as_of)).alias("to_date"), _blocks(F.col("first"), F.col("last"), levels).alias("at"))
    held = held.groupBy("customer_id", "at").agg(F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"))

    touched = versions.filter("restated").select("customer_id", "batch").distinct()
    point = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.struct(F.lit(k).alias("level"), F.shiftright(2 * F.col("batch") + side, k).alias("block")).alias("at")) for side in (0, 1) for k in range(levels + 1))))
    asked = touched.select("customer_id", "batch", point.alias("p")).select("customer_id", "batch", "p.side", "p.at")
    pick = lambda f, column, side: f(F.when(F.col("side") == side, F.col(column)))
    moved = asked.join(held, ["customer_id", "at"]).groupBy("customer_id", "batch").agg(
        F.abs(F.datediff(pick(F.min, "from_date", 1), pick(F.min, "from_date", 0))).alias("first_days"), F.abs(F.datediff(pick(F.max, "to_date", 1), pick(F.max, "to_date", 0))).alias("last_days")
    )
    moved = moved.groupBy("batch").agg(*(f for c in ("first", "last") for f in (F.count_if(F.col(f"{c}_days") > 0).alias(f"{c}_moved_customers"), F.sum(f"{c}_days").alias(f"{c}_moved_days"))))
    counts = versions.groupBy("batch").agg(F.count(F.lit(1)).alias("feed_terms"), F.count_if("restated").alias("restated_terms"))
    names = ["first_moved_customers", "first_moved_days", "last_moved_customers", "last_moved_days"]
    return counts.join(moved, "batch", "left").select((F.col("batch") + low).alias("batch_id"), "feed_terms", "restated_terms", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names))
