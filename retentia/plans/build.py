"""The retention build: raw tables to staging, intermediate and mart models.

RetentionBuild holds the raw DataFrames and the parameters and exposes every
model as a lazily built DataFrame, each constructed once per build object so
that a plan using several models shares their subtrees (Spark then reuses the
identical exchanges instead of recomputing them).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from retentia.operators import cohorts, customers, intervals, panel, staging
from retentia.params import DEFAULT, RetentionParams
from retentia.plans.store import materialise
from retentia.session import bound_partitions, run_dir
from retentia.sources import read_raw_tables


class RetentionBuild:
    """Models of one build.

    With a work_dir (a folder on storage shared by the cluster), the two
    models every later step reads several times, the subscription periods
    and the customer master, are written there once and read back: later
    plans scan a compact table instead of re-running the activity shuffle and
    window in each branch, and the lineage is cut, so a lost executor never
    forces a recomputation from the raw tables. Without it every model stays
    lazy.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame],
        params: RetentionParams = DEFAULT,
        work_dir: str | None = None,
    ):
        self.spark = spark
        self.raw = raw
        self.params = params
        self.work_dir = work_dir
        bound_partitions(spark)

    @classmethod
    def from_path(
        cls,
        spark: SparkSession,
        base: str,
        params: RetentionParams = DEFAULT,
        fmt: str = "parquet",
        work_dir: str | None = None,
    ):
        return cls(spark, read_raw_tables(spark, base, fmt=fmt), params, work_dir)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if self.work_dir is None:
            return df
        return materialise(self.spark, df, f"{self.work_dir}/{name}")

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["customers"])

    @cached_property
    def stg_acq_orders(self) -> DataFrame:
        return staging.stg_acq_orders(self.raw["acq_orders"], self.params)

    @cached_property
    def stg_activity(self) -> DataFrame:
        return staging.stg_activity(self.raw["activity"])

    @cached_property
    def valid_activity(self) -> DataFrame:
        return staging.valid_activity(self.stg_activity)

    @cached_property
    def activity_quarantine(self) -> DataFrame:
        return staging.activity_quarantine(self.stg_activity)

    # intermediate
    @cached_property
    def subscription_periods(self) -> DataFrame:
        return self._keep(intervals.subscription_periods(self.valid_activity, self.params), "subscription_periods")

    @cached_property
    def customer_master(self) -> DataFrame:
        summary = customers.activity_summary_from_periods(self.subscription_periods, self.params)
        master = customers.master_from_summary(self.stg_customers, self.stg_acq_orders, summary, self.params)
        return self._keep(master, "customer_master")

    @cached_property
    def cohort_month(self) -> DataFrame:
        return customers.cohort_month(self.customer_master)

    @cached_property
    def date_spine(self) -> DataFrame:
        return panel.date_spine(self.spark, self.params)

    @cached_property
    def runs_attr(self) -> DataFrame:
        """Activity runs of master customers with their master attributes."""
        runs = panel.activity_runs(self.subscription_periods, None, self.params)
        return panel.runs_with_attributes(runs, self.customer_master)

    @property
    def activity_runs(self) -> DataFrame:
        return self.runs_attr

    @cached_property
    def customer_day_activity(self) -> DataFrame:
        return panel.customer_day_activity(self.runs_attr)

    # marts
    @cached_property
    def dim_customer(self) -> DataFrame:
        return customers.dim_customer(self.customer_master)

    @cached_property
    def dim_date(self) -> DataFrame:
        return panel.dim_date(self.date_spine)

    @cached_property
    def fct_customer_daily(self) -> DataFrame:
        return panel.fct_customer_daily(self.customer_day_activity)

    @cached_property
    def fct_subscription_period(self) -> DataFrame:
        return intervals.fct_subscription_period(self.subscription_periods)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return cohorts.cohort_retention(self.customer_master, self.runs_attr, self.params)

    # derived helpers used by several analyses
    @cached_property
    def daily_counts(self) -> DataFrame:
        return panel.daily_counts(self.activity_runs, self.params)

    @cached_property
    def daily_new(self) -> DataFrame:
        return panel.daily_new_customers(self.customer_master, self.params)

    def models(self) -> dict[str, DataFrame]:
        """The 14 published models by name."""
        return {
            "stg_customers": self.stg_customers,
            "stg_acq_orders": self.stg_acq_orders,
            "stg_activity": self.stg_activity,
            "activity_quarantine": self.activity_quarantine,
            "customer_master": self.customer_master,
            "subscription_periods": self.subscription_periods,
            "date_spine": self.date_spine,
            "customer_day_activity": self.customer_day_activity,
            "cohort_month": self.cohort_month,
            "dim_customer": self.dim_customer,
            "dim_date": self.dim_date,
            "fct_customer_daily": self.fct_customer_daily,
            "fct_subscription_period": self.fct_subscription_period,
            "cohort_retention": self.cohort_retention,
        }


def job_build(spark: SparkSession, base: str, params: RetentionParams = DEFAULT) -> RetentionBuild:
    """A build over the raw tables in `base`, keeping its shared models in a
    fresh folder under the session's shared folder (spark.checkpoint.dir)."""
    return RetentionBuild.from_path(spark, base, params, work_dir=run_dir(spark, "build"))
