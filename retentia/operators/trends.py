"""Daily trends: peak cut, trailing means, segment series and gap-free grids.

Inputs here are already aggregated to at most (segments x calendar days)
rows. Windows without a partition key (trailing means over the whole calendar)
run only on tables with one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.operators.panel import daily_counts, one_day
from retentia.params import DEFAULT, RetentionParams


def daily_trend(counts: DataFrame, new: DataFrame) -> DataFrame:
    """Per day present in the fact: active and new customers."""
    return counts.join(new, "date_day", "left").select(
        "date_day",
        F.col("active_customers").alias("daily_active_customers"),
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("daily_new_customers"),
    )


def cut_at_peak(df: DataFrame, measure: str) -> DataFrame:
    """Keep days on or before the day with the largest total (earliest on ties).

    df may hold several rows per day, whose measures are summed.
    """
    return df.filter(F.col("date_day") <= peak_day(df.groupBy("date_day").agg(F.sum(measure).alias(measure)), measure))


def peak_day(totals: DataFrame, measure: str) -> Column:
    """The day with the largest measure, the earliest on ties, from one row per day."""
    return totals.orderBy(F.desc(measure), "date_day").limit(1).select("date_day").scalar()


def trailing_mean(df: DataFrame, measure: str, out: str, rows: int = 7, by: tuple = ()) -> DataFrame:
    """Mean over this row and up to rows-1 preceding rows in date order."""
    w = (Window.partitionBy(*by) if by else Window).orderBy("date_day").rowsBetween(-(rows - 1), 0)
    return df.withColumn(out, F.avg(F.col(measure).cast("double")).over(w))


def segment_runs(runs_attr: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Runs labelled with the segment: trimmed country and category, 'Unknown' when blank."""
    from retentia.functions import label_or_unknown

    return runs_attr.withColumn("customer_country", label_or_unknown("customer_country", unknown)).withColumn(
        "category", label_or_unknown("taxonomy_business_category_group", unknown)
    )


def segment_daily_trend(runs_attr: DataFrame, totals: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Daily active customers per (country, category), focus countries and known
    categories only, cut at the peak day of all customers.

    totals: active_customers by day over all segments. Other segments are left
    out before any of their days are counted.
    """
    seg = segment_runs(runs_attr, params.unknown_label)
    seg = seg.filter(F.col("customer_country").isin(*params.focus_countries) & (F.col("category") != params.unknown_label))
    counts = daily_counts(seg, params, by=("customer_country", "category"))
    return counts.filter(F.col("date_day") <= peak_day(totals, "active_customers")).select("date_day", "customer_country", "category", "active_customers")


def dense_segment_trend(trend: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Zero-filled grid: every category seen x focus countries x every day
    between the earliest and latest date, with a seven-day trailing mean.

    The grid is generated from one aggregate row (category set and date
    bounds, both bounded by the label vocabulary and the calendar), so no
    join of unbounded inputs is needed.
    """
    bounds = trend.agg(
        F.collect_set("category").alias("categories"),
        F.min("date_day").alias("lo"),
        F.max("date_day").alias("hi"),
    )
    grid = (
        bounds.filter(F.col("lo").isNotNull())
        .select(F.explode("categories").alias("category"), "lo", "hi")
        .select(
            "category",
            F.explode(F.array(*[F.lit(c) for c in params.focus_countries])).alias("customer_country"),
            "lo",
            "hi",
        )
        .select("category", "customer_country", F.explode(F.sequence("lo", "hi", one_day())).alias("date_day"))
    )
    filled = grid.join(trend, ["date_day", "customer_country", "category"], "left").select(
        "date_day",
        "customer_country",
        "category",
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
    )
    return trailing_mean(filled, "active_customers", "active_7d_ma", 7, by=("customer_country", "category"))
