"""Subscription duration distributions and cumulative churn curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions import label_or_unknown

YEAR = 365


def duration_histogram(periods: DataFrame, cap: int = YEAR) -> DataFrame:
    """Periods per duration_days up to cap (negatives and open periods kept)."""
    return (
        periods.filter(F.col("duration_days").isNotNull() & (F.col("duration_days") <= cap))
        .groupBy("duration_days")
        .agg(F.count(F.lit(1)).alias("total_subscriptions"))
    )


def cumulative_share(hist: DataFrame, by: tuple = ()) -> DataFrame:
    """Running percent of total_subscriptions in duration order (per group)."""
    part = Window.partitionBy(*by) if by else Window.partitionBy()
    running = part.orderBy("duration_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn(
        "cumulative_pct",
        F.lit(100.0) * F.sum("total_subscriptions").over(running) / F.sum("total_subscriptions").over(part),
    )


def periods_by_category(periods: DataFrame, dim: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """(duration_days, category, n) for periods of customers in the dimension.

    Periods are counted per (customer, duration) before the join, so a
    customer with a great many periods sends one row per distinct duration.
    """
    counted = (
        periods.filter(F.col("duration_days").isNotNull())
        .groupBy("customer_id", "duration_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labels = dim.select("customer_id", label_or_unknown("taxonomy_business_category_group", unknown).alias("category"))
    return counted.join(labels, "customer_id", "inner").select("duration_days", "category", "n")


def duration_by_category(periods: DataFrame, dim: DataFrame, cap: int = YEAR, unknown: str = "Unknown") -> DataFrame:
    return (
        periods_by_category(periods, dim, unknown)
        .filter(F.col("duration_days") <= cap)
        .groupBy("duration_days", "category")
        .agg(F.sum("n").cast("long").alias("total_subscriptions"))
    )


def duration_curve_by_category(
    by_cat: DataFrame, min_total: int = 500, cap: int = YEAR, unknown: str = "Unknown"
) -> DataFrame:
    """Dense 0..cap counts and cumulative percent for sizeable known categories."""
    totals = by_cat.groupBy("category").agg(F.sum("total_subscriptions").alias("all_rows"))
    chosen = totals.filter((F.col("category") != unknown) & (F.col("all_rows") > min_total))
    grid = chosen.select("category", F.explode(F.sequence(F.lit(0), F.lit(cap))).alias("duration_days"))
    filled = grid.join(by_cat, ["category", "duration_days"], "left").select(
        "category",
        F.col("duration_days").cast("int").alias("duration_days"),
        F.coalesce("total_subscriptions", F.lit(0)).cast("long").alias("total_subscriptions"),
    )
    part = Window.partitionBy("category")
    running = F.sum("total_subscriptions").over(part.orderBy("duration_days").rowsBetween(Window.unboundedPreceding, 0))
    whole = F.sum("total_subscriptions").over(part)
    pct = F.when(whole == 0, F.lit(0.0)).otherwise(F.lit(100.0) * running / whole)
    return filled.withColumn("cumulative_pct", pct)


def churn_milestones(hist: DataFrame, survival: DataFrame, days=(7, 30, 90, 180, 270, 365)) -> DataFrame:
    """Cumulative churn percent and survival rate at milestone days.

    One conditional aggregation over the histogram gives every milestone at
    once; survival is looked up by day offset (NULL beyond its horizon).
    """
    aggs = [F.sum(F.when(F.col("duration_days") <= d, F.col("total_subscriptions"))).alias(f"c{d}") for d in days]
    one = hist.agg(F.sum("total_subscriptions").alias("total"), *aggs)
    pairs = ", ".join(f"{d}, c{d}" for d in days)
    stacked = one.selectExpr("total", f"stack({len(days)}, {pairs}) AS (milestone_day, within)")
    churn = stacked.select(
        F.col("milestone_day").cast("int").alias("milestone_day"),
        (F.lit(100.0) * F.coalesce("within", F.lit(0)) / F.col("total")).alias("cumulative_churn_pct"),
    )
    surv = survival.select(F.col("day_offset").alias("milestone_day"), "survival_rate")
    return churn.join(surv, "milestone_day", "left").select("milestone_day", "cumulative_churn_pct", "survival_rate")
