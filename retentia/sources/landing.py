"""Raw landing tables: declared all-string schemas, no inference.

Ids, dates and labels arrive as text exactly as the upstream systems export
them; typing happens in staging. Parquet and headered CSV deliveries are read
with the same declared schema, and a missing declared column fails the read
instead of silently landing NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentia.session import apply_recommended_conf


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


CUSTOMERS_SCHEMA = _strings("customer_id", "customer_country")
ACQ_ORDERS_SCHEMA = _strings("customer_id", "taxonomy_business_category_group")
ACTIVITY_SCHEMA = _strings("customer_id", "subscription_id", "from_date", "to_date")
ACTIVITY_FEED_SCHEMA = T.StructType(
    ACTIVITY_SCHEMA.fields
    + [
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)
CUSTOMER_FEED_SCHEMA = T.StructType(
    CUSTOMERS_SCHEMA.fields
    + [
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS_SCHEMA,
    "acq_orders": ACQ_ORDERS_SCHEMA,
    "activity": ACTIVITY_SCHEMA,
    "activity_feed": ACTIVITY_FEED_SCHEMA,
    "customer_feed": CUSTOMER_FEED_SCHEMA,
}


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{base.rstrip('/')}/{name}"


def _has_open_quotes(spark: SparkSession, path: str) -> bool:
    """Whether any line has an odd number of quote marks, as the first line of a value with a line break has."""
    marks = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).agg(F.bool_or(marks % 2 == 1)).first()[0])


def read_raw(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landing table with its declared schema.

    Parquet: the file schema is checked against the declaration (footer only),
    then read with the declared schema so column pruning and filter pushdown
    still reach the scan. CSV: headered text with every column as string;
    quoted values may hold quote marks (doubled), commas and line breaks. Large
    files are split over many tasks unless a quoted value may hold a line break,
    which a first pass over the lines finds out. An empty value is null unless
    it is quoted.
    Every job starts by reading its landing tables, so the session settings
    the jobs rely on (UTC dates, AQE) are applied here.
    """
    apply_recommended_conf(spark)
    schema = RAW_SCHEMAS[name]
    path = table_path(base, name, fmt)
    if fmt == "parquet":
        found = set(spark.read.parquet(path).schema.fieldNames())
        missing = [f.name for f in schema.fields if f.name not in found]
        if missing:
            raise ValueError(f"{name}: declared columns missing from {path}: {missing}")
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("escape", '"')
            .option("multiLine", _has_open_quotes(spark, path))
            .option("nullValue", "\0")
            .csv(path)
        )
    raise ValueError(f"unsupported landing format: {fmt}")


def read_raw_tables(
    spark: SparkSession, base: str, names=("customers", "acq_orders", "activity"), fmt: str = "parquet"
) -> dict[str, DataFrame]:
    return {n: read_raw(spark, base, n, fmt) for n in names}
