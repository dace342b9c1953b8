"""Customer master: one trusted row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.params import DEFAULT, RetentionParams

MASTER_COLUMNS = [
    "customer_id",
    "customer_country",
    "taxonomy_business_category_group",
    "first_seen_date",
    "last_seen_date",
    "has_open_subscription",
    "is_active_customer",
]


def activity_summary(valid: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Per customer id: first and last seen dates and the open / active flags.

    A plain grouped aggregation: partial aggregates combine map-side, so a
    customer holding a large share of the rows costs one row per task.
    """
    as_of = F.lit(params.as_of)
    open_row = F.col("to_date").isNull()
    active_row = (F.col("from_date") <= as_of) & (open_row | (F.col("to_date") >= as_of))
    return valid.groupBy("customer_id").agg(
        F.min("from_date").alias("first_seen_date"),
        F.max(F.coalesce(F.col("to_date"), as_of)).alias("last_seen_date"),
        F.max(F.when(open_row, 1).otherwise(0)).alias("has_open_subscription"),
        F.max(F.when(active_row, 1).otherwise(0)).alias("is_active_customer"),
    )


def customer_master(
    stg_cust: DataFrame, stg_acq: DataFrame, valid: DataFrame, params: RetentionParams = DEFAULT
) -> DataFrame:
    """stg_customers left-joined to its category and its activity summary.

    All three inputs are grouped by customer_id, so the two joins reuse that
    hash partitioning; AQE turns them into broadcasts when a side is small at
    run time. Activity of ids absent from customers is dropped by the left join.
    """
    return master_from_summary(stg_cust, stg_acq, activity_summary(valid, params), params)


def dim_customer(master: DataFrame) -> DataFrame:
    return master.select(*MASTER_COLUMNS)


def cohort_month(master: DataFrame) -> DataFrame:
    """Month of each customer's first valid activity."""
    return master.filter(F.col("first_seen_date").isNotNull()).select(
        "customer_id", F.trunc("first_seen_date", "month").alias("cohort_month")
    )


def activity_summary_from_periods(periods: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """The same per-customer summary as activity_summary, read off the periods.

    Within a period every term starts at most one day after the previous
    term's end and an open term is always the last, so a period's terms cover
    [start_date, end_date] without a hole, or [start_date, open) when it is
    active. Hence first and last seen, the open flag and "some term covers
    as_of" follow from the periods alone, and the activity table is scanned and
    shuffled once for both the periods and the master.
    """
    as_of = F.lit(params.as_of)
    last = F.greatest(F.col("end_date"), F.when(F.col("is_active"), as_of))
    covers = (F.col("start_date") <= as_of) & (F.col("is_active") | (F.col("end_date") >= as_of))
    return periods.groupBy("customer_id").agg(
        F.min("start_date").alias("first_seen_date"),
        F.max(last).alias("last_seen_date"),
        F.max(F.col("is_active").cast("int")).alias("has_open_subscription"),
        F.max(F.when(covers, 1).otherwise(0)).alias("is_active_customer"),
    )


def master_from_summary(
    stg_cust: DataFrame, stg_acq: DataFrame, summary: DataFrame, params: RetentionParams = DEFAULT
) -> DataFrame:
    joined = stg_cust.join(stg_acq, "customer_id", "left").join(summary, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_country",
        F.coalesce("taxonomy_business_category_group", F.lit(params.unknown_label)).alias(
            "taxonomy_business_category_group"
        ),
        "first_seen_date",
        "last_seen_date",
        F.coalesce("has_open_subscription", F.lit(0)).alias("has_open_subscription"),
        F.coalesce("is_active_customer", F.lit(0)).alias("is_active_customer"),
    )
