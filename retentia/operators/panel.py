"""Calendar, activity runs and the dense customer-day panel.

The customer-day panel has one row per customer per day from first activity to
the calendar end, which is customers x days (hundreds of millions of rows at
full scale). Its content is a step function per customer: the number of
covering periods changes only where a period starts or ends. activity_runs
stores exactly those steps, one row per maximal run of days with a constant
count, computed by a +1/-1 sweep over period bounds. Its size grows with the
number of periods, not with customers x days. The dense panel is the explode
of the runs, and every daily, monthly, cohort and survival figure is computed
from the runs directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.params import DEFAULT, RetentionParams



def one_day() -> Column:
    return F.expr("INTERVAL 1 DAY")


def one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")

ATTRIBUTES = ["first_seen_date", "customer_country", "taxonomy_business_category_group", "is_active_customer"]


def date_spine(spark: SparkSession, params: RetentionParams = DEFAULT) -> DataFrame:
    """Daily calendar from spine_start to spine_end inclusive, with its parts."""
    n_days = (params.spine_end - params.spine_start).days + 1
    day = F.date_add(F.lit(params.spine_start), F.col("id").cast("int"))
    return spark.range(0, n_days, 1, 1).select(day.alias("date_day")).select(
        "date_day",
        F.year("date_day").alias("calendar_year"),
        F.month("date_day").alias("calendar_month"),
        F.dayofmonth("date_day").alias("calendar_day"),
        F.trunc("date_day", "month").alias("month_start_date"),
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar with is_weekend (day of week 1 = Sunday, 7 = Saturday)."""
    return spine.withColumn("is_weekend", F.dayofweek("date_day").isin(1, 7))


def _events(*events: Column) -> Column:
    """Explode (day, delta...) structs, skipping the NULL ones: one pass over
    the input emits all of a row's events, instead of a union of two scans."""
    return F.explode(F.filter(F.array(*events), lambda e: e.isNotNull()))


def activity_runs(
    periods: DataFrame, customer_ids: DataFrame | None = None, params: RetentionParams = DEFAULT
) -> DataFrame:
    """Runs of days with a constant number of covering periods, per customer.

    Columns: customer_id, run_start, run_end, subscription_count. For a
    customer of customer_ids whose first period starts on or before
    spine_end, the runs tile its panel days exactly: from the later of its
    first start and spine_start, to spine_end.

    Sweep: each period clipped to the calendar (an open end counting as
    as_of) adds +1 on its first day and -1 the day after its last. A period
    starting inside or before the calendar also marks its first calendar day
    (delta 0), so the earliest event of a customer is its first panel day even
    when no period covers it. Events are summed per (customer, day) before the
    window, which bounds a customer's window partition by the calendar length
    however many periods it has. Ids absent from customer_ids (when given)
    are dropped by a semi join.
    """
    end = F.lit(params.spine_end)
    eff_end = F.coalesce(F.col("end_date"), F.lit(params.as_of))
    s = F.greatest(F.col("start_date"), F.lit(params.spine_start))
    e = F.least(eff_end, end)
    covers = s <= e
    first = F.when(
        F.col("start_date") <= end,
        F.struct(s.alias("day"), F.when(covers, 1).otherwise(0).alias("delta")),
    )
    close = F.when(covers & (e < end), F.struct(F.date_add(e, 1).alias("day"), F.lit(-1).alias("delta")))
    events = (
        periods.select("customer_id", _events(first, close).alias("ev"))
        .groupBy("customer_id", F.col("ev.day").alias("day"))
        .agg(F.sum("ev.delta").alias("delta"))
    )
    w = Window.partitionBy("customer_id").orderBy("day")
    runs = events.select(
        "customer_id",
        F.col("day").alias("run_start"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), end).alias("run_end"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("subscription_count"),
    )
    if customer_ids is None:
        return runs
    return runs.join(customer_ids.select("customer_id"), "customer_id", "left_semi")


def runs_with_attributes(runs: DataFrame, master: DataFrame) -> DataFrame:
    """Runs joined to the customer's master attributes (same customer_id
    partitioning on both sides, so the join adds no exchange of its own)."""
    return runs.join(master.select("customer_id", *ATTRIBUTES), "customer_id", "inner")


def _active(c: str = "subscription_count") -> Column:
    return (F.col(c) > 0).cast("int")


def customer_day_activity(runs_attr: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The dense customer-day panel: each run exploded into its days.

    Columns named in `keep` follow those of the panel.
    """
    day = F.explode(F.sequence("run_start", "run_end", one_day())).alias("date_day")
    days = runs_attr.select("customer_id", day, "subscription_count", *ATTRIBUTES, *keep)
    active = _active()
    return days.select(
        "customer_id",
        "date_day",
        "first_seen_date",
        "customer_country",
        "taxonomy_business_category_group",
        "is_active_customer",
        active.alias("is_active_on_date"),
        F.col("subscription_count").alias("subscription_count_on_date"),
        F.datediff("date_day", "first_seen_date").alias("days_since_first_activity"),
        F.when(F.col("date_day") == F.col("first_seen_date"), 1).otherwise(0).alias("is_new_customer"),
        (1 - active).alias("is_inactive_on_date"),
        F.when((F.col("is_active_customer") == 1) & (active == 1), 1).otherwise(0).alias(
            "is_currently_active_customer"
        ),
        *keep,
    )


def month_segments(runs_attr: DataFrame) -> DataFrame:
    """Runs cut at calendar-month boundaries.

    One row per run and calendar month it touches, run_start and run_end
    clipped to that month, with the month as month_start_date. Expanding the
    segments gives exactly the days of the runs; a segment row stands for up
    to a month of panel rows, so shuffling segments instead of days moves a
    small fraction of the data.
    """
    month = F.explode(
        F.sequence(F.trunc("run_start", "month"), F.trunc("run_end", "month"), one_month())
    ).alias("month_start_date")
    cut = runs_attr.select("*", month)
    return cut.withColumn("run_start", F.greatest("run_start", "month_start_date")).withColumn(
        "run_end", F.least("run_end", F.last_day("month_start_date"))
    )


FCT_DAILY_COLUMNS = [
    "customer_id",
    "date_day",
    "is_active_on_date",
    "subscription_count_on_date",
    "days_since_first_activity",
    "is_new_customer",
    "is_inactive_on_date",
    "customer_country",
    "taxonomy_business_category_group",
]


def fct_customer_daily(daily: DataFrame) -> DataFrame:
    """Published daily fact: nine columns of the panel."""
    return daily.select(*FCT_DAILY_COLUMNS)


def daily_counts(runs: DataFrame, params: RetentionParams = DEFAULT, by: tuple[str, ...] = ()) -> DataFrame:
    """Active and panel customers per day (and per `by` group) from runs.

    Each run adds +1 to panel_customers (and to active_customers when its
    count is positive) from run_start, and -1 the day after run_end. Deltas are
    summed per (group, day), laid on a gap-free day grid per group from its
    first day to the calendar end, and accumulated by a running sum. All of
    this happens after the aggregation, on at most groups x calendar days rows.
    Only days where the group has panel rows are returned.
    """
    by = list(by)
    end = F.lit(params.spine_end)
    act = _active()
    open_ev = F.struct(F.col("run_start").alias("day"), F.lit(1).alias("d_panel"), act.alias("d_active"))
    close_ev = F.when(
        F.col("run_end") < end,
        F.struct(F.date_add("run_end", 1).alias("day"), F.lit(-1).alias("d_panel"), (-act).alias("d_active")),
    )
    deltas = (
        runs.select(*by, _events(open_ev, close_ev).alias("ev"))
        .groupBy(*by, F.col("ev.day").alias("day"))
        .agg(F.sum("ev.d_panel").alias("d_panel"), F.sum("ev.d_active").alias("d_active"))
    )
    grid = (
        deltas.groupBy(*by)
        .agg(F.min("day").alias("first_day"))
        .select(*by, F.explode(F.sequence("first_day", end, one_day())).alias("day"))
    )
    filled = grid.join(deltas, [*by, "day"], "left")
    w = (Window.partitionBy(*by) if by else Window).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = filled.select(
        *by,
        F.col("day").alias("date_day"),
        F.sum(F.coalesce("d_active", F.lit(0))).over(w).alias("active_customers"),
        F.sum(F.coalesce("d_panel", F.lit(0))).over(w).alias("panel_customers"),
    )
    return counts.filter(F.col("panel_customers") > 0)


def daily_new_customers(master: DataFrame, params: RetentionParams = DEFAULT, by: tuple = ()) -> DataFrame:
    """New customers per day: first_seen_date inside the calendar."""
    inside = F.col("first_seen_date").between(F.lit(params.spine_start), F.lit(params.spine_end))
    return (
        master.filter(inside)
        .groupBy(*by, F.col("first_seen_date").alias("date_day"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def active_months(runs_attr: DataFrame, extra: tuple = ()) -> DataFrame:
    """Distinct (customer, activity_month) pairs with an active day in the month."""
    return active_spans(runs_attr, "activity_month", lambda day: F.trunc(day, "month"), one_month(), extra)


def active_spans(runs: DataFrame, name: str, start: Callable[[Column], Column], step: Column, extra: tuple = ()) -> DataFrame:
    """Distinct (customer, span) pairs with an active day in the span: months, weeks or the like.

    start gives the first day of a day's span, step the length of one. A
    customer's runs follow each other, so only the span in which the active run
    before ended can come up again. Leaving it out spares a set of all pairs,
    which would have to fit into the memory of the tasks.
    """
    before = F.lag("run_end").over(Window.partitionBy("customer_id").orderBy("run_start"))
    active = runs.filter(F.col("subscription_count") > 0).select("customer_id", *extra, "run_start", "run_end", start(before).alias("seen"))
    spans = F.explode(F.sequence(start(F.col("run_start")), start(F.col("run_end")), step)).alias(name)
    return active.select("customer_id", *extra, "seen", spans).filter(~F.col(name).eqNullSafe(F.col("seen"))).drop("seen")
