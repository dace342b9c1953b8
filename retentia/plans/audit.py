"""Raw-data audit: profiles, key grain, orphans, interval quality, hygiene.

Raw values are compared as stored unless trimming is named; dates are parsed
as in staging. Each check is one aggregation pass; several one-row checks are
combined without joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.functions import clean_trim, parse_date
from retentia.operators.frames import one_row, unpivot
from retentia.plans.store import materialise
from retentia.session import run_dir
from retentia.sources import read_raw_tables


def _raw(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, base)


def _blank_id():
    return F.col("customer_id").isNull() | (clean_trim("customer_id") == "")


def table_profile(raw: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name in ("customers", "acq_orders", "activity"):
        frames.append(
            raw[name].agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.countDistinct("customer_id").alias("distinct_customer_ids"),
                F.count_if(_blank_id()).alias("null_or_blank_customer_id"),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def _repeated_keys(df: DataFrame, alias: str) -> DataFrame:
    return (
        df.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias(alias))
    )


def duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    return one_row(
        _repeated_keys(raw["customers"], "duplicate_customer_keys"),
        _repeated_keys(raw["acq_orders"], "customers_with_multiple_acq_rows"),
    )


def _orphans(df: DataFrame, customers: DataFrame, alias: str) -> DataFrame:
    keys = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    rows = df.select("customer_id").filter(~_blank_id())
    return rows.join(keys, "customer_id", "left_anti").agg(F.count(F.lit(1)).alias(alias))


def orphans(raw: dict[str, DataFrame]) -> DataFrame:
    return one_row(
        _orphans(raw["acq_orders"], raw["customers"], "acq_orphan_rows"),
        _orphans(raw["activity"], raw["customers"], "activity_orphan_rows"),
    )


def interval_quality(raw: dict[str, DataFrame]) -> DataFrame:
    act = raw["activity"].select(
        clean_trim("subscription_id").alias("sid"),
        parse_date("from_date").alias("f"),
        parse_date("to_date").alias("t"),
    )
    both = F.col("f").isNotNull() & F.col("t").isNotNull()
    return act.agg(
        F.count(F.lit(1)).alias("total_activity_rows"),
        F.count_if(F.col("sid").isNull() | (F.col("sid") == "")).alias("null_or_blank_subscription_id"),
        F.count_if(F.col("f").isNull()).alias("null_from_date"),
        F.count_if(both & (F.col("t") < F.col("f"))).alias("inverted_intervals"),
        F.count_if(both & (F.col("t") == F.col("f"))).alias("zero_duration_intervals"),
        F.count_if(F.col("t").isNull()).alias("open_intervals"),
    )


def _hygiene(df: DataFrame, col: str, ws: str, distinct: str) -> DataFrame:
    c = F.col(col)
    return df.agg(
        F.count_if(c.isNotNull() & (c != clean_trim(c))).alias(ws),
        F.countDistinct(c).alias(distinct),
    )


def category_hygiene(raw: dict[str, DataFrame]) -> DataFrame:
    return one_row(
        _hygiene(raw["customers"], "customer_country", "country_with_outer_whitespace", "distinct_country_values"),
        _hygiene(
            raw["acq_orders"],
            "taxonomy_business_category_group",
            "category_with_outer_whitespace",
            "distinct_category_values",
        ),
    )


def inverted_sample(raw: dict[str, DataFrame], limit: int = 50) -> DataFrame:
    """The first `limit` raw rows (binary order, nulls first) ending before they start.

    A top-k: Spark keeps `limit` rows per task and merges them, it never
    sorts the whole table.
    """
    act = raw["activity"]
    f = parse_date("from_date")
    t = parse_date("to_date")
    keys = ["customer_id", "subscription_id", "from_date", "to_date"]
    return (
        act.filter(f.isNotNull() & t.isNotNull() & (t < f))
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
        .limit(limit)
        .select(*keys)
    )


CRITICAL_CHECKS = [
    "customers_blank_id",
    "acq_orders_blank_id",
    "activity_blank_id",
    "customers_duplicate_ids",
    "acq_orders_orphan_rows",
    "activity_orphan_rows",
    "activity_blank_subscription_id",
    "activity_null_from_date",
    "activity_inverted_intervals",
]


def audit_verdict(raw: dict[str, DataFrame]) -> DataFrame:
    """Nine critical checks with count and PASS / FAIL, plus an 'overall' row."""
    blanks = [
        raw[name].agg(F.count_if(_blank_id()).alias(f"{name}_blank_id"))
        for name in ("customers", "acq_orders", "activity")
    ]
    q = interval_quality(raw)
    metrics = one_row(
        *blanks,
        _repeated_keys(raw["customers"], "customers_duplicate_ids"),
        _orphans(raw["acq_orders"], raw["customers"], "acq_orders_orphan_rows"),
        _orphans(raw["activity"], raw["customers"], "activity_orphan_rows"),
        q.select(
            F.col("null_or_blank_subscription_id").alias("activity_blank_subscription_id"),
            F.col("null_from_date").alias("activity_null_from_date"),
            F.col("inverted_intervals").alias("activity_inverted_intervals"),
        ),
    )
    rows = unpivot(metrics, CRITICAL_CHECKS, "check", "count").select(
        "check",
        F.col("count").cast("long").alias("count"),
        F.when(F.col("count") > 0, "FAIL").otherwise("PASS").alias("status"),
    )
    overall = rows.agg(
        F.lit("overall").alias("check"),
        F.count_if(F.col("status") == "FAIL").alias("count"),
        F.when(F.bool_or(F.col("status") == "FAIL"), "FAIL").otherwise("PASS").alias("status"),
    )
    return rows.unionByName(overall)


def raw_data_audit_report(raw: dict[str, DataFrame], path: str, limit: int = 50) -> tuple[DataFrame, DataFrame | None]:
    """The verdict table, written at `path`, and a sample of inverted intervals when their check fails.

    The audit runs once; its ten written rows decide on the sample.
    """
    verdict = materialise(raw["activity"].sparkSession, audit_verdict(raw).coalesce(1), path)
    failing = verdict.filter((F.col("check") == "activity_inverted_intervals") & (F.col("status") == "FAIL"))
    sample = inverted_sample(raw, limit) if failing.limit(1).count() > 0 else None
    return verdict, sample


def audit_table_profile(spark: SparkSession, base: str) -> DataFrame:
    return table_profile(_raw(spark, base))


def audit_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_keys(_raw(spark, base))


def audit_orphans(spark: SparkSession, base: str) -> DataFrame:
    return orphans(_raw(spark, base))


def audit_interval_quality(spark: SparkSession, base: str) -> DataFrame:
    return interval_quality(_raw(spark, base))


def audit_category_hygiene(spark: SparkSession, base: str) -> DataFrame:
    return category_hygiene(_raw(spark, base))


def audit_inverted_sample(spark: SparkSession, base: str) -> DataFrame:
    return inverted_sample(_raw(spark, base))


def raw_data_audit(spark: SparkSession, base: str) -> DataFrame:
    """The verdict table; prints a sample of inverted intervals when their check fails."""
    verdict, sample = raw_data_audit_report(_raw(spark, base), run_dir(spark, "audit"))
    if sample is not None:
        sample.show(50, truncate=False)
    return verdict
