"""Key figures and rollups over the marts (read from the activity runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.functions import label_or_unknown, ratio4
from retentia.operators import cohorts, panel
from retentia.params import DEFAULT
from retentia.plans.build import RetentionBuild, job_build


def _build(spark: SparkSession, base: str) -> RetentionBuild:
    return job_build(spark, base)


def active_daily_frame(b: RetentionBuild) -> DataFrame:
    return b.daily_counts.select("date_day", "active_customers", "panel_customers")


def active_customers_daily(spark: SparkSession, base: str) -> DataFrame:
    return active_daily_frame(_build(spark, base))


def active_subscribers_now(spark: SparkSession, base: str) -> DataFrame:
    dim = _build(spark, base).dim_customer
    return dim.agg(
        F.count(F.when(F.col("has_open_subscription") == 1, 1)).alias("open_subscribers"),
        F.count(F.when(F.col("is_active_customer") == 1, 1)).alias("active_customers"),
        F.count(F.lit(1)).alias("total_customers"),
    )


def monthly_churn_rate(spark: SparkSession, base: str) -> DataFrame:
    """Net churn per calendar month: 1 - active on the last day / on the first."""
    b = _build(spark, base)
    counts = b.daily_counts
    first = counts.filter(F.col("date_day") == F.trunc("date_day", "month")).select(
        F.col("date_day").alias("month_start_date"), F.col("active_customers").alias("start_active")
    )
    last = counts.filter(F.col("date_day") == F.last_day("date_day")).select(
        F.trunc("date_day", "month").alias("month_start_date"), F.col("active_customers").alias("end_active")
    )
    months = b.date_spine.select("month_start_date").distinct()
    joined = months.join(first, "month_start_date", "left").join(last, "month_start_date", "left")
    start = F.coalesce("start_active", F.lit(0)).cast("long")
    end = F.coalesce("end_active", F.lit(0)).cast("long")
    return joined.select(
        "month_start_date",
        start.alias("start_active"),
        end.alias("end_active"),
        F.when(start > 0, F.lit(1.0) - end.cast("double") / start.cast("double")).alias("churn_rate"),
    )


def new_customers_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return new_by_segment_frame(_build(spark, base))


def new_by_segment_frame(b: RetentionBuild) -> DataFrame:
    p = b.params
    inside = F.col("first_seen_date").between(F.lit(p.spine_start), F.lit(p.spine_end))
    return (
        b.customer_master.filter(inside)
        .groupBy(
            F.trunc("first_seen_date", "month").alias("month_start_date"),
            label_or_unknown("customer_country", p.unknown_label).alias("customer_country"),
            label_or_unknown("taxonomy_business_category_group", p.unknown_label).alias("category"),
        )
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def acquisition_category_performance(spark: SparkSession, base: str, offsets=(30, 90, 180)) -> DataFrame:
    return category_performance_frame(_build(spark, base), offsets)


def category_performance_frame(b: RetentionBuild, offsets=(30, 90, 180)) -> DataFrame:
    """New customers per (first-seen month, category) and the share active N days on.

    A customer's runs are disjoint, so at most one holds first_seen_date + N: the
    active customers are counted run by run, without a join or a shuffle by
    customer. Customers whose day N lies after as_of or the calendar don't count.
    """
    horizon = F.lit(min(b.params.as_of, b.params.spine_end))
    groups = [F.trunc("first_seen_date", "month").alias("cohort_month"), F.col("taxonomy_business_category_group").alias("category")]
    day = {n: F.date_add("first_seen_date", n) for n in offsets}
    due = lambda n: day[n] <= horizon
    customers = b.customer_master.filter(F.col("first_seen_date").isNotNull()).groupBy(*groups)
    customers = customers.agg(F.count(F.lit(1)).alias("new_customers"), *(F.count_if(due(n)).alias(f"eligible_d{n}") for n in offsets))
    active = b.runs_attr.filter(F.col("subscription_count") > 0).groupBy(*groups)
    active = active.agg(*(F.count_if(due(n) & day[n].between(F.col("run_start"), F.col("run_end"))).alias(f"active_d{n}") for n in offsets))
    # Categories are never null in the master.
    joined = customers.join(active, ["cohort_month", "category"], "left")
    cols = ["cohort_month", "category", "new_customers"]
    for n in offsets:
        found = F.coalesce(f"active_d{n}", F.lit(0)).cast("long")
        cols += [f"eligible_d{n}", found.alias(f"active_d{n}"), ratio4(found, F.col(f"eligible_d{n}")).alias(f"rate_d{n}")]
    return joined.select(*cols)


def _period_start(unit: str, c):
    return F.trunc(c, "month") if unit == "month" else F.date_trunc("week", c).cast("date")


def _rollup(b: RetentionBuild, unit: str, key: str) -> DataFrame:
    step = F.expr("INTERVAL 1 MONTH") if unit == "month" else F.expr("INTERVAL 7 DAYS")
    counts = b.daily_counts
    avg_active = counts.groupBy(_period_start(unit, F.col("date_day")).alias(key)).agg(
        F.avg(F.col("active_customers").cast("double")).alias("avg_daily_active")
    )
    covered = panel.active_spans(b.activity_runs, key, lambda day: _period_start(unit, day), step)
    distinct_active = covered.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_active_customers"))
    new = b.daily_new.groupBy(_period_start(unit, F.col("date_day")).alias(key)).agg(
        F.sum("new_customers").alias("new_customers")
    )
    joined = avg_active.join(distinct_active, key, "left").join(new, key, "left")
    return joined.select(
        key,
        F.coalesce("distinct_active_customers", F.lit(0)).cast("long").alias("distinct_active_customers"),
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
        "avg_daily_active",
    )


def weekly_rollup(spark: SparkSession, base: str) -> DataFrame:
    return _rollup(_build(spark, base), "week", "week_start")


def monthly_rollup(spark: SparkSession, base: str) -> DataFrame:
    return _rollup(_build(spark, base), "month", "month_start_date")


def approx_monthly_active_customers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    return approx_active_frame(_build(spark, base), rsd)


def approx_active_frame(b: RetentionBuild, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active customers per month.

    Sketches merge map-side, so no (customer, month) pair is shuffled; the
    month set comes from the exact daily counts.
    """
    months = b.daily_counts.select(F.trunc("date_day", "month").alias("month_start_date")).distinct()
    active = b.activity_runs.filter(F.col("subscription_count") > 0).select(
        "customer_id",
        F.explode(
            F.sequence(F.trunc("run_start", "month"), F.trunc("run_end", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start_date"),
    )
    est = active.groupBy("month_start_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_active_customers")
    )
    return months.join(est, "month_start_date", "left").select(
        "month_start_date", F.coalesce("approx_active_customers", F.lit(0.0)).alias("approx_active_customers")
    )


def approx_duration_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    return approx_durations_frame(_build(spark, base), accuracy)


def approx_durations_frame(b: RetentionBuild, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 / p99 of period duration per category.

    percentile_approx keeps a bounded sketch per group (rank error about
    1/accuracy) and merges it map-side.
    """
    labels = b.dim_customer.select(
        "customer_id", label_or_unknown("taxonomy_business_category_group", b.params.unknown_label).alias("category")
    )
    periods = b.fct_subscription_period.filter(F.col("duration_days").isNotNull()).select("customer_id", "duration_days")
    joined = periods.join(labels, "customer_id", "inner")
    q = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("periods"),
        F.percentile_approx("duration_days", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "category",
        "periods",
        F.col("q")[0].cast("int").alias("p50_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
        F.col("q")[2].cast("int").alias("p99_days"),
    )


def segment_catalog(spark: SparkSession, base: str) -> DataFrame:
    b = _build(spark, base)
    dim = b.dim_customer
    active = F.count(F.when(F.col("is_active_customer") == 1, 1)).alias("active_customers")
    country = dim.groupBy(F.coalesce("customer_country", F.lit(b.params.unknown_label)).alias("value")).agg(
        F.count(F.lit(1)).alias("customers"), active
    )
    category = dim.groupBy(F.col("taxonomy_business_category_group").alias("value")).agg(
        F.count(F.lit(1)).alias("customers"), active
    )
    return country.select(F.lit("country").alias("dimension"), "value", "customers", "active_customers").unionByName(
        category.select(F.lit("category").alias("dimension"), "value", "customers", "active_customers")
    )


def segment_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return segment_retention_frame(_build(spark, base))


def segment_retention_frame(b: RetentionBuild) -> DataFrame:
    return cohorts.segment_cohort_retention(b.customer_master, b.runs_attr, b.params)
