"""Landing-table schemas and readers."""

from retentia.sources.landing import (
    ACQ_ORDERS_SCHEMA,
    ACTIVITY_FEED_SCHEMA,
    ACTIVITY_SCHEMA,
    CUSTOMER_FEED_SCHEMA,
    CUSTOMERS_SCHEMA,
    RAW_SCHEMAS,
    read_raw,
    read_raw_tables,
)

__all__ = [
    "ACQ_ORDERS_SCHEMA",
    "ACTIVITY_FEED_SCHEMA",
    "ACTIVITY_SCHEMA",
    "CUSTOMER_FEED_SCHEMA",
    "CUSTOMERS_SCHEMA",
    "RAW_SCHEMAS",
    "read_raw",
    "read_raw_tables",
]
