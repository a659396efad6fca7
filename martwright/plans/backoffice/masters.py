"""Standardise the customer and product master data. Deduplication keeps the first row for each ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martwright.functions.numbers import parse_money
from martwright.functions.places import standard_province
from martwright.functions.text import (
    lower_text,
    markers_to_null,
    fill_null,
    strip,
    trim_text,
)
from martwright.operators.dedup import keep_first
from martwright.sources.json_files import flatten

# Placeholder strings that the catalogue uses for a missing category.
CATEGORY_NULL_MARKERS = ("None", "nan")


def normalize_id(id_col: Column | str) -> Column:
    """Trim an ID, preserving case. A missing ID becomes the empty string, which is treated as a regular key."""
    return fill_null(strip(id_col), "")


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Deduplicate customers by ID, standardise their attributes and fill blank ones with ``Unknown``."""
    return _deduplicate_by_id(raw_df, "customer_id").select(
        "customer_id",
        fill_null(trim_text("name")).alias("name"),
        fill_null(standard_province("province")).alias("province"),
        fill_null(lower_text("email")).alias("email"),
    )


def flatten_catalog(raw_df: DataFrame) -> DataFrame:
    """Flatten the catalogue's nested structs into ``category_name`` and a numeric ``pricing_price``."""
    return flatten(raw_df).withColumn("pricing_price", parse_money("pricing_price"))


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Flatten products and deduplicate them by ID. Products with an unparseable price are kept with a null price."""
    return _deduplicate_by_id(flatten_catalog(raw_df), "product_id").select(
        "product_id",
        trim_text("product_name").alias("product_name"),
        fill_null(markers_to_null(strip("category_name"), CATEGORY_NULL_MARKERS)).alias(
            "category"
        ),
        col("pricing_price").alias("price"),
    )


def _deduplicate_by_id(raw_df: DataFrame, key: str) -> DataFrame:
    return keep_first(raw_df.withColumn(key, normalize_id(key)), [key])
