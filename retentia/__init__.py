"""retentia: customer retention analytics as plain Spark DataFrame jobs.

Raw customers, acquisition categories and subscription intervals are cleaned,
merged into subscription periods and turned into activity runs, a customer-day
fact, cohort retention, survival curves, duration distributions, KPIs, audits
and data tests. Every public function takes and returns DataFrames, so one lazy
plan runs from the parquet scan to the final table.
"""

from retentia.params import RetentionParams

__all__ = ["RetentionParams"]
