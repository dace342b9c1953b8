"""Customers and terms over time: movements between months, renewals, returns, weekly cohorts."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions import ratio4
from retentia.operators import panel
from retentia.operators.intervals import FAR_FUTURE, SUB_KEY
from retentia.params import DEFAULT, RetentionParams


def constant_runs(runs: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Activity runs with neighbours of equal count joined: customer_id, start_date, end_date, subscription_count, days.

    A run ends where the next one of the customer starts, so the runs that
    continue the count before them are left out and the others reach further.
    """
    w = Window.partitionBy("customer_id").orderBy("run_start")
    starts = runs.withColumn("before", F.lag("subscription_count").over(w)).filter(~F.col("subscription_count").eqNullSafe(F.col("before")))
    end = F.coalesce(F.date_sub(F.lead("run_start").over(w), 1), F.lit(params.spine_end))
    found = starts.select("customer_id", F.col("run_start").alias("start_date"), end.alias("end_date"), "subscription_count")
    return found.withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int"))


def monthly_movements(periods: DataFrame, master: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Active customers at the start and end of each month, and who joined, returned or was lost in it, by segment.

    Each customer is looked at on month ends only, at most one row for each. A
    month end without the one before it is a joining or a return, a month end
    without the next one a loss in the month after. Months run from the calendar
    start to the last that ends by as_of.
    """
    before = params.spine_start - dt.timedelta(days=1)
    runs = panel.activity_runs(periods, None, replace(params, spine_start=before)).filter("subscription_count > 0")
    month_end = F.explode(F.sequence(F.trunc("run_start", "month"), F.trunc("run_end", "month"), panel.one_month()))
    ends = runs.select("customer_id", "run_start", "run_end", month_end.alias("month"))
    ends = ends.filter(F.last_day("month").between(F.col("run_start"), F.col("run_end"))).select("customer_id", "month")
    w = Window.partitionBy("customer_id").orderBy("month")
    next_month = F.add_months("month", 1)
    seen = ends.select("customer_id", "month", F.lag("month").over(w).alias("last"), F.lead("month").over(w).alias("next"))
    seen = seen.join(master.select("customer_id", "first_seen_date", "customer_country", "taxonomy_business_category_group"), "customer_id")
    joined = ~F.add_months("month", -1).eqNullSafe(F.col("last"))
    new = F.trunc("first_seen_date", "month") == F.col("month")

    def row(month: Column, **counts: Column) -> Column:
        names = ("opening_active", "new_customers", "returned_customers", "lost_customers", "closing_active")
        return F.struct(month.alias("month_start_date"), *(counts.get(n, F.lit(False)).cast("long").alias(n) for n in names))

    closing = row(F.col("month"), closing_active=F.lit(True), new_customers=joined & new, returned_customers=joined & ~new)
    opening = row(next_month, opening_active=F.lit(True), lost_customers=~F.coalesce(F.col("next") == next_month, F.lit(False)))
    events = seen.select(
        F.coalesce("customer_country", F.lit(params.unknown_label)).alias("customer_country"),
        F.col("taxonomy_business_category_group").alias("category"),
        F.inline(F.array(closing, opening)),
    ).filter((F.col("month_start_date") >= F.trunc(F.lit(params.spine_start), "month")) & (F.last_day("month_start_date") <= F.lit(params.as_of)))
    counts = ["opening_active", "new_customers", "returned_customers", "lost_customers", "closing_active"]
    total = events.groupBy("month_start_date", "customer_country", "category").agg(*(F.sum(c).alias(c) for c in counts))
    return total.withColumn("churn_rate", F.try_divide(F.col("lost_customers").cast("double"), F.col("opening_active").cast("double")))


def renewal_rates(valid: DataFrame, dim: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Outcome of ended terms by category and term number: renewed within a day, returned later, or lost.

    Terms are dealt by subscription once; removing exact repeats and looking at
    the next term both use that partitioning.
    """
    as_of = F.lit(params.as_of)
    terms = valid.select(*SUB_KEY, "from_date", "to_date").repartition(*SUB_KEY).distinct()
    w = Window.partitionBy(*SUB_KEY).orderBy(F.col("from_date").asc(), F.col("to_date").asc_nulls_last())
    following = terms.select("customer_id", "to_date", F.row_number().over(w).alias("term_number"), F.lead("from_date").over(w).alias("next_start"))
    due = following.filter(F.col("to_date") < as_of)
    renewed = F.coalesce(F.datediff("next_start", "to_date") <= 1, F.lit(False))
    returned = ~renewed & F.coalesce(F.col("next_start") <= as_of, F.lit(False))
    # Counted by customer first, so that one with very many terms joins as a few rows.
    per_customer = due.groupBy("customer_id", "term_number").agg(F.count(F.lit(1)).alias("due"), F.count_if(renewed).alias("renewed"), F.count_if(returned).alias("returned"))
    labels = dim.select("customer_id", F.col("taxonomy_business_category_group").alias("category"))
    total = per_customer.join(labels, "customer_id").groupBy("category", "term_number").agg(*(F.sum(c).alias(f"{c}_terms") for c in ("due", "renewed", "returned")))
    lost = F.col("due_terms") - F.col("renewed_terms") - F.col("returned_terms")
    rate = F.col("renewed_terms").cast("double") / F.col("due_terms").cast("double")
    return total.select("category", "term_number", "due_terms", "renewed_terms", "returned_terms", lost.alias("lost_terms"), rate.alias("renewal_rate"))


def outreach_due(periods: DataFrame, dim: DataFrame, params: RetentionParams = DEFAULT, milestones=(90, 180, 270), ahead: int = 15) -> DataFrame:
    """Continuous periods running on as_of that reach a milestone day within the next `ahead` days."""
    as_of = F.lit(params.as_of)
    running = periods.filter((F.col("start_date") <= as_of) & F.coalesce(F.col("end_date") >= as_of, F.lit(True)))
    tenure = F.datediff(as_of, F.col("start_date"))
    due = running.select(*SUB_KEY, "start_date", tenure.alias("tenure_days"), F.explode(F.array(*map(F.lit, milestones))).alias("milestone_day"))
    due = due.withColumn("days_left", F.col("milestone_day") - F.col("tenure_days")).filter(F.col("days_left").between(0, ahead))
    labels = dim.select("customer_id", "customer_country", "taxonomy_business_category_group")
    return due.join(labels, "customer_id").select(
        *SUB_KEY, "customer_country", "taxonomy_business_category_group", "start_date", "tenure_days", "milestone_day", F.date_add("start_date", F.col("milestone_day")).alias("milestone_date"), "days_left"
    )


def reactivation_rates(periods: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Share of each monthly cohort with a period that starts after a gap to all earlier ones of its subscription."""
    w = Window.partitionBy(*SUB_KEY).orderBy(F.col("start_date").asc(), F.col("end_date").asc_nulls_last())
    end = F.when(F.col("is_active"), F.lit(FAR_FUTURE)).otherwise(F.col("end_date"))
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    returned = periods.select("customer_id", F.col("start_date"), reach.alias("reach")).filter(F.datediff("start_date", "reach") > 1).select("customer_id").distinct()
    found = cohorts.join(returned.withColumn("returned", F.lit(1)), "customer_id", "left")
    total = found.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"), F.count("returned").alias("reactivated_customers"))
    return total.withColumn("reactivation_rate", ratio4(F.col("reactivated_customers"), F.col("cohort_size")))


def weekly_retention(master: DataFrame, runs_attr: DataFrame) -> DataFrame:
    """Retention of weekly cohorts (weeks start on Monday), by weeks since the first one."""
    week = lambda c: F.date_trunc("week", c).cast("date")
    cohort = week("first_seen_date").alias("cohort_week")
    sizes = master.filter("first_seen_date is not null").groupBy(cohort).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = panel.active_spans(runs_attr.withColumn("cohort_week", week("first_seen_date")), "week", week, F.expr("INTERVAL 7 DAYS"), ("cohort_week",))
    index = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_index")
    counts = active.groupBy("cohort_week", index).agg(F.count(F.lit(1)).alias("active_customers"))
    joined = counts.join(sizes, "cohort_week")
    return joined.select("cohort_week", "week_index", "cohort_size", "active_customers", ratio4(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate"))


def activity_changes(valid: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Days up to as_of on which a customer turns active or inactive: customer_id, day, active, next_day.

    next_day is that of the customer's next change, null if there is none. The
    first change of each customer is their first active day.
    """
    rows = valid.select("customer_id", F.col("from_date").alias("start_date"), F.col("to_date").alias("end_date"))
    # As text, since Python dates before the year 1000 don't convert.
    earliest = F.lit("0001-01-01").cast("date")
    runs = panel.activity_runs(rows, None, replace(params, spine_start=earliest, spine_end=params.as_of))
    states = runs.select("customer_id", F.col("run_start").alias("day"), (F.col("subscription_count") > 0).alias("active"))
    w = Window.partitionBy("customer_id").orderBy("day")
    changes = states.withColumn("before", F.lag("active").over(w)).filter(~F.col("active").eqNullSafe(F.col("before"))).drop("before")
    return changes.withColumn("next_day", F.lead("day").over(w))


def _by_day(counts: DataFrame, day: str, first: int, last: int) -> tuple[DataFrame, Window]:
    """counts with a row for each category and day from first to last, and a window over the days so far."""
    days = counts.select("category").distinct().select("category", F.explode(F.sequence(F.lit(first), F.lit(last))).alias(day))
    return days.join(counts, ["category", day], "left"), Window.partitionBy("category").orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def value_curve(valid: DataFrame, master: DataFrame, params: RetentionParams = DEFAULT, days: int = 365) -> DataFrame:
    """Active, lost and returned customers on each day since their first one, and expected active days so far, by category.

    A customer counts as long as the day isn't after as_of. Only changes of state
    are summed, so work grows with them and not with customers times days.
    """
    customers = master.filter(F.col("first_seen_date") <= F.lit(params.as_of)).select("customer_id", "first_seen_date", F.col("taxonomy_business_category_group").alias("category"))
    changes = activity_changes(valid, params).join(customers, "customer_id")
    offset, after = F.datediff("day", "first_seen_date"), F.datediff(F.lit(params.as_of), "first_seen_date") + 1
    names = ("observed", "active", "lost", "returned")

    def event(day: Column, **counts: Column) -> Column:
        return F.struct(day.alias("day_offset"), *(F.coalesce(counts.get(n, F.lit(0)).cast("long"), F.lit(0)).alias(n) for n in names))

    new, active = F.col("day") == F.col("first_seen_date"), F.col("active")
    change = event(offset, observed=new, active=F.when(active, 1).otherwise(-1), lost=~active, returned=active & ~new)
    # The customer's last state ends with the day after as_of.
    leaves = F.when(F.col("next_day").isNull(), event(after, observed=F.lit(-1), active=-active.cast("int")))
    events = changes.select("category", F.explode(F.array_compact(F.array(change, leaves))).alias("e")).select("category", "e.*").filter(F.col("day_offset") < days)
    filled, so_far = _by_day(events.groupBy("category", "day_offset").agg(*(F.sum(n).alias(n) for n in names)), "day_offset", 0, days - 1)
    on_day = lambda n: F.coalesce(n, F.lit(0)).alias(f"{n}_customers")
    total = filled.select("category", "day_offset", *(F.sum(n).over(so_far).alias(f"{n}_customers") for n in names[:2]), on_day("lost"), on_day("returned")).filter("observed_customers > 0")
    share = total.withColumn("active_share", F.col("active_customers").cast("double") / F.col("observed_customers"))
    return share.withColumn("expected_active_days", F.sum("active_share").over(so_far))


def return_curve(valid: DataFrame, master: DataFrame, params: RetentionParams = DEFAULT, days: int = 365) -> DataFrame:
    """How many lapsed customers return on each day after their last active one, and by then in all, by category.

    A lapse waits until the customer returns or as_of is reached, so those that
    can't be followed to the end still count for the days that are known.
    """
    lapses = activity_changes(valid, params).filter("not active")
    lapses = lapses.join(master.select("customer_id", F.col("taxonomy_business_category_group").alias("category")), "customer_id")
    waits = F.datediff(F.coalesce("next_day", F.lit(params.as_of)), "day") + 1
    ended = lapses.groupBy("category", F.least(waits, F.lit(days + 1)).alias("dormant_day")).agg(F.count(F.lit(1)).alias("ended"), F.count("next_day").alias("returned"))
    filled, so_far = _by_day(ended, "dormant_day", 1, days + 1)
    ahead = Window.partitionBy("category").orderBy("dormant_day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counts = filled.select("category", "dormant_day", F.sum("ended").over(ahead).alias("waiting_lapses"), F.coalesce("returned", F.lit(0)).alias("returned_lapses"))
    rates = counts.filter((F.col("waiting_lapses") > 0) & (F.col("dormant_day") <= days)).withColumn("return_rate", F.col("returned_lapses").cast("double") / F.col("waiting_lapses"))
    return rates.withColumn("cumulative_return_rate", 1 - F.product(1 - F.col("return_rate")).over(so_far))
