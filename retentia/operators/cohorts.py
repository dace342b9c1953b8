"""Cohort retention: customers by first-activity month, active by month offset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions import month_index, ratio4
from retentia.operators.panel import active_months
from retentia.params import DEFAULT, RetentionParams


def cohort_retention(
    master: DataFrame,
    runs_attr: DataFrame,
    params: RetentionParams = DEFAULT,
    segments: dict[str, Column] | None = None,
) -> DataFrame:
    """Cohort size, active customers and retention per (cohort, month offset).

    The active set comes from activity runs exploded into months: a customer
    is active in a month when one of its runs with a positive count touches
    it. That equals a distinct count over the active days of the daily fact
    with about 30 times fewer rows. cohort_size counts every customer of the
    cohort month, also those with no day inside the calendar. Only pairs with
    active customers appear. `segments` adds cohort dimensions (name -> column
    expression over the master attributes).
    """
    segments = segments or {}
    seg_names = list(segments)
    cohorts = master.filter(F.col("first_seen_date").isNotNull()).select(
        F.trunc("first_seen_date", "month").alias("cohort_month"),
        *[expr.alias(name) for name, expr in segments.items()],
    )
    sizes = cohorts.groupBy("cohort_month", *seg_names).agg(F.count(F.lit(1)).alias("cohort_size"))
    keyed = runs_attr.select(
        "customer_id",
        "run_start",
        "run_end",
        "subscription_count",
        F.trunc("first_seen_date", "month").alias("cohort_month"),
        *[expr.alias(name) for name, expr in segments.items()],
    )
    months = active_months(keyed, extra=("cohort_month", *seg_names))
    active = (
        months.select(
            "cohort_month", *seg_names, month_index(F.col("activity_month"), F.col("cohort_month")).alias("month_index")
        )
        .filter(F.col("month_index") >= 0)
        .groupBy("cohort_month", *seg_names, "month_index")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    joined = active.join(sizes, ["cohort_month", *seg_names], "inner")
    return joined.select(
        "cohort_month",
        *seg_names,
        "month_index",
        "cohort_size",
        "active_customers",
        ratio4(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate"),
    )


def segment_cohort_retention(master: DataFrame, runs_attr: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Cohort retention split by country and category, with churned customers."""
    segs = {
        "customer_country": F.coalesce(F.col("customer_country"), F.lit(params.unknown_label)),
        "taxonomy_business_category_group": F.col("taxonomy_business_category_group"),
    }
    ret = cohort_retention(master, runs_attr, params, segs)
    return ret.select(
        "cohort_month",
        "customer_country",
        "taxonomy_business_category_group",
        "month_index",
        "cohort_size",
        "active_customers",
        (F.col("cohort_size") - F.col("active_customers")).alias("churned_customers"),
        "retention_rate",
    )
