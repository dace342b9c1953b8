"""Jobs on customers and terms over time: movements, renewals, returns, weekly cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentia.operators import intervals, lifecycle
from retentia.plans.build import job_build


def customer_activity_runs(spark: SparkSession, base: str) -> DataFrame:
    """Day ranges with a constant number of covering periods, the compact form of the customer-day panel."""
    b = job_build(spark, base)
    return lifecycle.constant_runs(b.runs_attr, b.params)


def customer_movements_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Who was active, joined, returned and was lost in each month, by country and category."""
    b = job_build(spark, base)
    return lifecycle.monthly_movements(b.subscription_periods, b.customer_master, b.params)


def term_renewal_rates(spark: SparkSession, base: str) -> DataFrame:
    """Shares of ended terms that renew directly, return later or are lost, by category and term number."""
    b = job_build(spark, base)
    return lifecycle.renewal_rates(b.valid_activity, b.dim_customer, b.params)


def renewal_outreach_due(spark: SparkSession, base: str) -> DataFrame:
    """Running subscriptions that soon reach day 90, 180 or 270, for a campaign."""
    b = job_build(spark, base)
    return lifecycle.outreach_due(intervals.continuous_periods(b.valid_activity, b.params), b.dim_customer, b.params)


def reactivation_rate_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Share of each monthly cohort that returns to a subscription after a gap."""
    b = job_build(spark, base)
    return lifecycle.reactivation_rates(b.subscription_periods, b.cohort_month)


def cohort_retention_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Weekly cohort retention, for reading early churn."""
    b = job_build(spark, base)
    return lifecycle.weekly_retention(b.customer_master, b.runs_attr)


def customer_value_curve(spark: SparkSession, base: str) -> DataFrame:
    """Active status by day since acquisition and expected active days so far, by category."""
    b = job_build(spark, base)
    return lifecycle.value_curve(b.valid_activity, b.customer_master, b.params)


def win_back_window(spark: SparkSession, base: str) -> DataFrame:
    """How likely lapsed customers are to return on each day, and by when most have, by category."""
    b = job_build(spark, base)
    return lifecycle.return_curve(b.valid_activity, b.customer_master, b.params)
