"""Tables behind the executive, marketing and product dashboards, made from a written build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.operators import intervals
from retentia.params import DEFAULT, RetentionParams
from retentia.plans import analysis, kpis
from retentia.plans.build import RetentionBuild
from retentia.plans.catalogue import MartCatalogue, read_parts, stored_build, write_models
from retentia.plans.store import write_table
from retentia.session import run_dir

#: (dashboard, table, how a build gives it, the column whose total is reported).
TABLES = [
    ("executive", "active_customers_daily", kpis.active_daily_frame, "active_customers"),
    ("executive", "cohort_retention", lambda b: b.cohort_retention, "active_customers"),
    ("executive", "segment_cohort_retention", kpis.segment_retention_frame, "active_customers"),
    ("marketing", "new_customers_by_segment", kpis.new_by_segment_frame, "new_customers"),
    ("marketing", "acquisition_category_performance", kpis.category_performance_frame, "new_customers"),
    ("product", "survival_curve", analysis.survival_frame, "surviving_customers"),
    ("product", "duration_by_category", analysis.by_category_frame, "total_subscriptions"),
    ("product", "period_reactivation_flags", lambda b: intervals.period_reactivation_flags(b.subscription_periods), "reactivation_flag"),
]
#: Written models that these tables are made from.
SOURCES = ["subscription_periods", "customer_master", "runs_attr", "dim_customer", "fct_subscription_period", "cohort_retention"]


def publish_dashboards(spark: SparkSession, marts: str, target: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """Write each dashboard table at `target` from the current build at `marts`; no raw table is read.

    All tables become current together, so no dashboard mixes two builds. Returns
    dashboard, table_name, row_count and measure_total, counted on the written tables.
    """
    source = MartCatalogue(spark, marts).current()
    if missing := set(SOURCES) - set(source):
        raise ValueError(f"the build at {marts} lacks {sorted(missing)}")
    b, catalogue = stored_build(spark, source, params), MartCatalogue(spark, target)
    folder = catalogue.new_folder()
    tables = {name: {"": write_table(frame(b), f"{folder}/{name}")} for _, name, frame, _ in TABLES}
    catalogue.publish(tables)
    rows = []
    for dashboard, name, _, measure in TABLES:
        counted = read_parts(spark, tables[name]).agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias("measure_total"))
        rows.append(counted.select(F.lit(dashboard).alias("dashboard"), F.lit(name).alias("table_name"), "row_count", "measure_total"))
    return reduce(DataFrame.unionByName, rows)


def publish_dashboard_tables(spark: SparkSession, base: str) -> DataFrame:
    """Write a build of the models behind the dashboards, then the dashboard tables from it."""
    root = run_dir(spark, "dashboards")
    catalogue = MartCatalogue(spark, f"{root}/marts")
    catalogue.publish(write_models(RetentionBuild.from_path(spark, base, DEFAULT), catalogue.new_folder(), SOURCES))
    return publish_dashboards(spark, f"{root}/marts", f"{root}/tables")
