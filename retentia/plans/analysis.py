"""Analysis jobs over the marts: trends, cohort curves, survival, durations.

All of them read the activity runs or the period fact, never the dense daily
fact: each result equals the corresponding aggregate over fct_customer_daily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.operators import durations, survival, trends
from retentia.params import DEFAULT
from retentia.plans.build import RetentionBuild, job_build


def _build(spark: SparkSession, base: str) -> RetentionBuild:
    return job_build(spark, base)


def daily_trend_frame(b: RetentionBuild) -> DataFrame:
    return trends.cut_at_peak(trends.daily_trend(b.daily_counts, b.daily_new), "daily_active_customers")


def rolling_frame(b: RetentionBuild) -> DataFrame:
    df = daily_trend_frame(b)
    df = trends.trailing_mean(df, "daily_active_customers", "active_7d_ma")
    return trends.trailing_mean(df, "daily_new_customers", "new_7d_ma")


def daily_trend_to_peak(spark: SparkSession, base: str) -> DataFrame:
    return daily_trend_frame(_build(spark, base))


def daily_trend_rolling_mean(spark: SparkSession, base: str) -> DataFrame:
    return rolling_frame(_build(spark, base))


def new_customer_headroom(spark: SparkSession, base: str) -> DataFrame:
    """0.99 quantile (linear interpolation) of the smoothed new customers, x1.35."""
    p99 = rolling_frame(_build(spark, base)).agg(F.percentile("new_7d_ma", 0.99).alias("new_7d_ma_p99"))
    return p99.select("new_7d_ma_p99", (F.col("new_7d_ma_p99") * 1.35).alias("axis_max"))


def segment_trend_frame(b: RetentionBuild) -> DataFrame:
    return trends.segment_daily_trend(b.runs_attr, b.daily_counts, b.params)


def segment_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    return segment_trend_frame(_build(spark, base))


def dense_segment_trend(spark: SparkSession, base: str) -> DataFrame:
    b = _build(spark, base)
    return trends.dense_segment_trend(segment_trend_frame(b), b.params)


def cohort_curve_frame(b: RetentionBuild, months: int = 12) -> DataFrame:
    return b.cohort_retention.filter(F.col("month_index") <= months).select(
        "*",
        F.year("cohort_month").alias("cohort_year"),
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_label"),
    )


def cohort_curve(spark: SparkSession, base: str) -> DataFrame:
    return cohort_curve_frame(_build(spark, base))


def cohort_matrix(spark: SparkSession, base: str, months: int = 12) -> DataFrame:
    return cohort_matrix_frame(_build(spark, base), months)


def cohort_matrix_frame(b: RetentionBuild, months: int = 12) -> DataFrame:
    """One row per cohort, retention at month offsets 0..months as columns."""
    curve = cohort_curve_frame(b, months)
    wide = (
        curve.groupBy("cohort_month", "cohort_label", "cohort_year")
        .pivot("month_index", list(range(months + 1)))
        .agg(F.first("retention_rate"))
    )
    return wide.select(
        "cohort_label", "cohort_year", *[F.col(str(i)).cast("double").alias(f"m{i}") for i in range(months + 1)]
    )


def lifespans_frame(b: RetentionBuild) -> DataFrame:
    return survival.customer_lifespans(b.runs_attr)


def customer_lifespans(spark: SparkSession, base: str) -> DataFrame:
    return lifespans_frame(_build(spark, base))


def survival_frame(b: RetentionBuild, horizon: int = 180) -> DataFrame:
    return survival.survival_curve(lifespans_frame(b), horizon).select(
        "day_offset", "surviving_customers", "survival_rate"
    )


def survival_curve(spark: SparkSession, base: str) -> DataFrame:
    return survival_frame(_build(spark, base))


def survival_by_segment(spark: SparkSession, base: str, min_size: int = 100) -> DataFrame:
    return survival_by_segment_frame(_build(spark, base), min_size)


def survival_by_segment_frame(b: RetentionBuild, min_size: int = 100) -> DataFrame:
    labelled = trends.segment_runs(b.runs_attr, b.params.unknown_label)
    spans = survival.customer_lifespans(
        labelled.select(
            "customer_id",
            "first_seen_date",
            "run_start",
            "run_end",
            "subscription_count",
            "customer_country",
            F.col("category").alias("taxonomy_business_category_group"),
        )
    ).withColumnRenamed("taxonomy_business_category_group", "category")
    chosen = spans.filter(
        F.col("customer_country").isin(*b.params.focus_countries) & (F.col("category") != b.params.unknown_label)
    )
    curve = survival.survival_curve(chosen, 180, by=("customer_country", "category"))
    return curve.filter(F.col("total_customers") >= min_size).select(
        "day_offset", "customer_country", "category", "total_customers", "surviving_customers", "survival_rate"
    )


def histogram_frame(b: RetentionBuild) -> DataFrame:
    return durations.duration_histogram(b.fct_subscription_period)


def duration_histogram(spark: SparkSession, base: str) -> DataFrame:
    return histogram_frame(_build(spark, base))


def duration_cumulative_share(spark: SparkSession, base: str) -> DataFrame:
    return durations.cumulative_share(histogram_frame(_build(spark, base)))


def by_category_frame(b: RetentionBuild) -> DataFrame:
    return durations.duration_by_category(b.fct_subscription_period, b.dim_customer, unknown=b.params.unknown_label)


def duration_by_category(spark: SparkSession, base: str) -> DataFrame:
    return by_category_frame(_build(spark, base))


def duration_curve_by_category(spark: SparkSession, base: str) -> DataFrame:
    b = _build(spark, base)
    return durations.duration_curve_by_category(by_category_frame(b), unknown=b.params.unknown_label)


def churn_milestones(spark: SparkSession, base: str) -> DataFrame:
    b = _build(spark, base)
    return durations.churn_milestones(histogram_frame(b), survival_frame(b))
