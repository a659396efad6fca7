"""Profiling queries across the five order feeds and their master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.frames import union_with_label
from martwright.functions.dates import parse_date, parse_timestamp
from martwright.functions.numbers import (
    extract_numeric_string,
    plain_numeral,
    unitless_numeral,
)
from martwright.functions.text import trim_text
from martwright.operators import checks, profile
from martwright.plans.backoffice import validation as backoffice
from martwright.plans.stores import cleaning as stores
from martwright.plans.webshop import cleaning as webshop
from martwright.sources.feeds import (
    BATCH_SCHEMA,
    EXPORT_SCHEMA,
    POSITION_SCHEMA,
    read_table,
)

_TABLE = "table_name"

# The column that identifies a sale in each order feed.
BUSINESS_KEYS = {
    "web_orders": "order_id",
    "store_logs": "sale_id",
    "audit_transactions": "transaction_id",
    "erp_orders": "order_id",
    "order_batches": "order_id",
}

# The sale date column in each order feed.
DATE_COLUMNS = {
    "web_orders": "order_date",
    "store_logs": "sale_date",
    "audit_transactions": "order_date",
    "erp_orders": "order_date",
    "order_batches": "order_datetime",
}

# Maps each master table to the feed that references it and their join key.
LOOKUPS = {
    "crm_customers": ("erp_orders", "customer_id"),
    "catalog_products": ("erp_orders", "product_id"),
    "customer_master": ("order_batches", "customer_id"),
    "product_master": ("order_batches", "product_id"),
}


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile completeness: the data type and the row, null and blank counts of every column."""
    feeds = {
        name: read_table(spark, folder, name).drop(*POSITION_SCHEMA)
        for name in BUSINESS_KEYS
    }
    return union_with_label(
        _TABLE, {name: profile.null_profile(df) for name, df in feeds.items()}
    )


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile uniqueness: counts of exact duplicate rows, duplicate rows by business key, and duplicated keys."""

    def count_feed_duplicates(name: str) -> DataFrame:
        df = read_table(spark, folder, name).drop(
            *POSITION_SCHEMA, *EXPORT_SCHEMA, *BATCH_SCHEMA
        )
        return profile.duplicate_counts(df, BUSINESS_KEYS[name])

    return union_with_label(
        _TABLE, {name: count_feed_duplicates(name) for name in BUSINESS_KEYS}
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List every duplicated business key, including null, with its row count, for reporting to the source system."""

    def find_feed_duplicate_keys(name: str) -> DataFrame:
        keys_df = read_table(spark, folder, name).select(
            col(BUSINESS_KEYS[name]).alias("key_value")
        )
        return profile.find_duplicate_keys(keys_df, ["key_value"])

    return union_with_label(
        _TABLE, {name: find_feed_duplicate_keys(name) for name in BUSINESS_KEYS}
    )


def date_layout_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the date formats observed in each feed and their frequencies."""
    format_profiles = {
        name: profile.pattern_profile(read_table(spark, folder, name), column)
        for name, column in DATE_COLUMNS.items()
    }
    return union_with_label(_TABLE, format_profiles)


def parse_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the date and numeric values in each text feed that parse in that feed's formats, before any range checks."""
    parse_exprs_by_feed = {
        "web_orders": {
            "order_date": parse_date("order_date", webshop.DATE_LAYOUTS),
            "quantity": plain_numeral("quantity"),
            **{name: extract_numeric_string(name) for name in ("unit_price", "amount")},
        },
        "store_logs": {"sale_date": parse_date("sale_date", stores.DATE_LAYOUTS)},
        "erp_orders": {
            "order_date": parse_date("order_date", backoffice.DATE_FORMATS),
            **{
                name: extract_numeric_string(name)
                for name in ("qty", "unit_price", "discount_pct")
            },
        },
        "order_batches": {
            **{
                name: parse_timestamp(name) for name in ("order_datetime", "updated_at")
            },
            **{
                name: unitless_numeral(name)
                for name in ("quantity", "unit_price", "discount_pct")
            },
        },
    }
    parse_profiles = {
        name: profile.parse_outcomes(read_table(spark, folder, name), exprs)
        for name, exprs in parse_exprs_by_feed.items()
    }
    return union_with_label(_TABLE, parse_profiles)


def check_join_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each raw master table is unique on its join key, and how many extra rows a join would produce."""

    def read_join_keys(name: str, key: str) -> DataFrame:
        return read_table(spark, folder, name).select(trim_text(key).alias(key))

    results = {
        master: checks.join_cardinality(
            read_join_keys(master, key), read_join_keys(feed, key), key
        )
        for master, (feed, key) in LOOKUPS.items()
    }
    return union_with_label(_TABLE, results)
