"""Staging: trimmed ids, typed dates, validity flags, one row per customer.

Deduplication is an aggregation (min of the trimmed value per trimmed id), not
a row_number window: min ignores NULL, so a real value beats a missing one and
ties break by binary string order, and the aggregation combines map-side, so a
key repeated many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.functions import blank_to_null, canonical_country, clean_trim, trimmed_date
from retentia.params import DEFAULT, RetentionParams


def stg_customers(customers: DataFrame) -> DataFrame:
    """One row per trimmed customer id with its canonical country.

    Among a key's rows the smallest non-null trimmed country (binary order) is
    kept, compared before the spelling map, then 'brazil' and 'united kingdom'
    in any case become 'Brazil' and 'United Kingdom'.
    """
    picked = customers.select(
        clean_trim("customer_id").alias("customer_id"),
        blank_to_null("customer_country").alias("country"),
    ).groupBy("customer_id").agg(F.min("country").alias("country"))
    return picked.select("customer_id", canonical_country(F.col("country")).alias("customer_country"))


def stg_acq_orders(acq_orders: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """One acquisition category per trimmed customer id, 'Unknown' when blank."""
    return (
        acq_orders.select(
            clean_trim("customer_id").alias("customer_id"),
            blank_to_null("taxonomy_business_category_group").alias("category"),
        )
        .groupBy("customer_id")
        .agg(F.min("category").alias("category"))
        .select(
            "customer_id",
            F.coalesce("category", F.lit(params.unknown_label)).alias("taxonomy_business_category_group"),
        )
    )


def stg_activity(activity: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type and flag every raw activity row; no row is dropped.

    is_valid_interval is 0 for a blank customer or subscription id, a missing
    or unparseable start, or an end before the start. An unparseable end date
    becomes NULL and so reads as an open term. Columns named in `keep` are
    passed through unchanged after the typed ones.
    """
    texts = ("customer_id", "subscription_id", "from_date", "to_date")
    trimmed = activity.select(*keep, *(clean_trim(c).alias(f"{c}_text") for c in texts))
    typed_once = F.struct(
        trimmed_date(F.col("from_date_text")).alias("from_date"),
        trimmed_date(F.col("to_date_text")).alias("to_date"),
    )
    # The typed values come out of a generator (inline of a one-element
    # array): filters on the flags below (such as is_valid_interval = 1) are
    # then evaluated on these columns instead of being pushed into the scan
    # with every date parse copied into the predicate. The texts are trimmed
    # in a step before it, once for all their uses.
    typed = trimmed.select("*", F.inline(F.array(typed_once)))
    typed = typed.withColumnsRenamed({"customer_id_text": "customer_id", "subscription_id_text": "subscription_id"})
    invalid = (
        F.col("customer_id").isNull()
        | (F.col("customer_id") == "")
        | F.col("subscription_id").isNull()
        | (F.col("subscription_id") == "")
        | F.col("from_date").isNull()
        | (F.col("to_date").isNotNull() & (F.col("to_date") < F.col("from_date")))
    )
    return typed.select(
        "customer_id",
        "subscription_id",
        "from_date",
        "to_date",
        F.when(invalid, 0).otherwise(1).alias("is_valid_interval"),
        F.when(F.col("to_date").isNotNull() & (F.col("to_date") == F.col("from_date")), 1)
        .otherwise(0)
        .alias("is_zero_duration"),
        F.when((F.col("from_date_text") != "") & F.col("from_date").isNull(), 1).otherwise(0).alias("is_from_date_parse_error"),
        *keep,
    )


def valid_activity(stg: DataFrame) -> DataFrame:
    """The valid rows of stg_activity, the only input of retention logic."""
    return stg.filter(F.col("is_valid_interval") == 1)


def activity_quarantine(stg: DataFrame) -> DataFrame:
    """Invalid activity rows, one per raw row, kept out of retention logic."""
    return stg.filter(F.col("is_valid_interval") == 0).select(
        "customer_id", "subscription_id", "from_date", "to_date", "is_valid_interval"
    )
