"""Lifespans and survival curves.

A customer's lifespan is the last active day's offset from first activity.
Survival at day d is the share of customers whose lifespan is at least d: a
histogram of lifespans capped at the horizon, accumulated from the horizon
down. This replaces a join of every customer against every day offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions import ratio4


def customer_lifespans(runs_attr: DataFrame) -> DataFrame:
    """Per customer with an active day: lifespan_days and active_days.

    Runs are partitioned by customer_id already, so this aggregation adds no
    exchange.
    """
    active = runs_attr.filter(F.col("subscription_count") > 0)
    return active.groupBy(
        "customer_id", "first_seen_date", "customer_country", "taxonomy_business_category_group"
    ).agg(
        F.max(F.datediff("run_end", "first_seen_date")).cast("int").alias("lifespan_days"),
        F.sum(F.datediff("run_end", "run_start") + 1).cast("long").alias("active_days"),
    )


def survival_curve(lifespans: DataFrame, horizon: int = 180, by: tuple = ()) -> DataFrame:
    """Per group and day_offset 0..horizon: surviving customers and the rate.

    Columns: *by, day_offset, total_customers, surviving_customers,
    survival_rate (rounded to 4 places).
    """
    by = list(by)
    hist = lifespans.groupBy(*by, F.least(F.col("lifespan_days"), F.lit(horizon)).alias("day_offset")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = lifespans.groupBy(*by).agg(F.count(F.lit(1)).alias("total_customers"))
    grid = totals.select(
        *by, "total_customers", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_offset")
    )
    joined = grid.join(hist, [*by, "day_offset"], "left")
    w = (Window.partitionBy(*by) if by else Window).orderBy(F.col("day_offset").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    surviving = F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long")
    return joined.select(*by, F.col("day_offset").cast("int").alias("day_offset"), "total_customers", surviving.alias("surviving_customers")).withColumn(
        "survival_rate", ratio4(F.col("surviving_customers"), F.col("total_customers"))
    )
