"""Exception tables: conflicting customers, unknown countries, orphan activity.

Each job writes its table under the session's shared folder (full refresh)
and returns the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.functions import blank_to_null, canonical_country, clean_trim
from retentia.params import DEFAULT, RetentionParams
from retentia.plans.build import RetentionBuild, job_build
from retentia.plans.store import materialise
from retentia.session import run_dir


def conflicting_customers(customers: DataFrame) -> DataFrame:
    """Trimmed ids whose rows name two or more distinct spelled countries.

    Distinct (id, country) pairs are formed first (a map-side deduplicating
    aggregation), so the per-id list holds distinct spellings only, never the
    raw rows of a repeated id.
    """
    pairs = (
        customers.select(
            clean_trim("customer_id").alias("customer_id"),
            canonical_country(blank_to_null("customer_country")).alias("country"),
        )
        .filter(F.col("country").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("distinct_countries"), F.sort_array(F.collect_list("country")).alias("country_values"))
        .filter(F.col("distinct_countries") >= 2)
    )


def unknown_countries(stg_customers: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    return stg_customers.filter(
        F.col("customer_country").isNotNull() & ~F.col("customer_country").isin(*params.accepted_countries)
    ).select("customer_id", "customer_country")


def orphan_activity(stg_activity: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Typed activity rows whose id is set but not a cleaned customer id.

    A left anti join; AQE splits a skewed id (one account holding a large
    share of rows) across tasks on the activity side.
    """
    keyed = stg_activity.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    return keyed.join(stg_customers.select("customer_id"), "customer_id", "left_anti")


def conflicting_customer_quarantine(spark: SparkSession, base: str) -> DataFrame:
    b = job_build(spark, base)
    return materialise(spark, conflicting_customers(b.raw["customers"]), run_dir(spark, "conflicting_customers"))


def unknown_country_quarantine(spark: SparkSession, base: str) -> DataFrame:
    b = job_build(spark, base)
    return materialise(spark, unknown_countries(b.stg_customers, b.params), run_dir(spark, "unknown_countries"))


def orphan_activity_exceptions(spark: SparkSession, base: str) -> DataFrame:
    b = job_build(spark, base)
    return materialise(spark, orphan_activity(b.stg_activity, b.stg_customers), run_dir(spark, "orphan_activity"))
