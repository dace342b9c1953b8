"""Gap-and-island logic over subscription terms.

All windows are partitioned by (customer_id, subscription_id): a reseller
account with a huge number of rows spreads them over many subscriptions, so
no single window partition carries a large share of the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia.params import DEFAULT, RetentionParams

SUB_KEY = ["customer_id", "subscription_id"]
# An open end compares as later than every real date.
FAR_FUTURE = dt.date(9999, 12, 31)


def _term_order() -> Window:
    return Window.partitionBy(*SUB_KEY).orderBy(F.col("from_date").asc(), F.col("to_date").asc_nulls_last())


def _duration(end: str, start: str, as_of: dt.date):
    return F.datediff(F.coalesce(F.col(end), F.lit(as_of)), F.col(start)).cast("int")


def subscription_periods(valid: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Merge valid terms into periods, comparing each term with the previous one.

    A term starts a new period when it is the first of its subscription, when
    the previous term (by start, then end with open last) is open, or when it
    starts more than one day after the previous term's end. Only the previous
    term is looked at, so a contained term can split a span and periods of one
    subscription may overlap. An open term makes the period active even when a
    closed term gives it an end date.
    """
    w = _term_order()
    prev_from = F.lag("from_date").over(w)
    prev_to = F.lag("to_date").over(w)
    starts_new = (
        F.when(prev_from.isNull(), 1)
        .when(prev_to.isNull(), 1)
        .when(F.datediff("from_date", prev_to) > 1, 1)
        .otherwise(0)
    )
    flagged = valid.select(*SUB_KEY, "from_date", "to_date", starts_new.alias("starts_new"))
    islands = flagged.withColumn(
        "island", F.sum("starts_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    periods = islands.groupBy(*SUB_KEY, "island").agg(
        F.min("from_date").alias("start_date"),
        F.max("to_date").alias("end_date"),
        F.max(F.col("to_date").isNull()).alias("is_active"),
        F.count(F.lit(1)).alias("activity_rows"),
    )
    return periods.select(
        *SUB_KEY,
        "start_date",
        "end_date",
        "is_active",
        _duration("end_date", "start_date", params.as_of).alias("duration_days"),
        "activity_rows",
    )


def fct_subscription_period(periods: DataFrame) -> DataFrame:
    """The published period fact: duration before the active flag."""
    return periods.select(
        *SUB_KEY, "start_date", "end_date", "duration_days", "is_active", "activity_rows"
    )


def continuous_periods(valid: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Merge terms by full coverage: a term joins while it starts at most one day
    after the latest end of any earlier term, an open term never ending.

    Periods of one subscription are disjoint with at least one free day
    between them.
    """
    w = _term_order()
    end_or_far = F.coalesce(F.col("to_date"), F.lit(FAR_FUTURE))
    reach = F.max(end_or_far).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = F.when(reach.isNull(), 1).when(F.datediff("from_date", reach) > 1, 1).otherwise(0)
    flagged = valid.select(*SUB_KEY, "from_date", "to_date", starts_new.alias("starts_new"))
    islands = flagged.withColumn(
        "island", F.sum("starts_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    periods = islands.groupBy(*SUB_KEY, "island").agg(
        F.min("from_date").alias("start_date"),
        F.max("to_date").alias("last_end"),
        F.max(F.col("to_date").isNull()).alias("any_open"),
        F.count(F.lit(1)).alias("activity_rows"),
    )
    end = F.when(F.col("any_open"), F.lit(None).cast("date")).otherwise(F.col("last_end"))
    return periods.select(*SUB_KEY, "start_date", end.alias("end_date"), "activity_rows").select(
        *SUB_KEY,
        "start_date",
        "end_date",
        F.col("end_date").isNull().alias("is_active"),
        _duration("end_date", "start_date", params.as_of).alias("duration_days"),
        "activity_rows",
    )


def overlapping_interval_review(valid: DataFrame) -> DataFrame:
    """Valid terms overlapping an earlier term of the same subscription.

    Earlier means before in (start, end with open last) order; a term overlaps
    when an earlier one is open or ends on or after its start. Adjacent terms
    do not overlap; of exact duplicates the later copies overlap the first.
    """
    w = _term_order().rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.coalesce(F.col("to_date"), F.lit(FAR_FUTURE))).over(w)
    any_open = F.max(F.col("to_date").isNull()).over(w)
    return (
        valid.select(*SUB_KEY, "from_date", "to_date", reach.alias("reach"), any_open.alias("overlaps_open"))
        .filter(F.col("reach") >= F.col("from_date"))
        .select(*SUB_KEY, "from_date", "to_date", F.coalesce("overlaps_open", F.lit(False)).alias("overlaps_open"))
    )


def period_reactivation_flags(periods: DataFrame) -> DataFrame:
    """Number each subscription's periods in time order; later ones are reactivations."""
    w = Window.partitionBy(*SUB_KEY).orderBy(F.col("start_date").asc(), F.col("end_date").asc_nulls_last())
    n = F.row_number().over(w)
    return periods.select(
        *SUB_KEY,
        "start_date",
        "end_date",
        "is_active",
        "duration_days",
        "activity_rows",
        n.cast("int").alias("period_number"),
        F.when(n > 1, 1).otherwise(0).alias("reactivation_flag"),
    )
