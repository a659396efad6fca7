"""Queries over the ``store_logs`` feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.numbers import AMOUNT_TYPE, gross_amount
from martwright.operators.dedup import distinct_rows
from martwright.operators.sketches import approximate_quantiles
from martwright.plans.stores import reports, star
from martwright.plans.stores.cleaning import (
    LOCATION_COLUMNS,
    PRODUCT_COLUMNS,
    parse_sale_dates,
    first_sales,
    add_total_amount,
    normalize_labels,
    normalize_locations,
)
from martwright.sources.feeds import read_table


def store_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Build the location dimension, filling missing regions from the same province."""
    return star.build_dim_location(
        normalize_locations(
            distinct_rows(_read_clean_sales(spark, folder), LOCATION_COLUMNS)
        )
    )


def store_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension, merging labels that differ only in case or surrounding whitespace."""
    return star.build_dim_product(
        normalize_labels(
            distinct_rows(_read_clean_sales(spark, folder), PRODUCT_COLUMNS),
            PRODUCT_COLUMNS,
        )
    )


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension of the POS log, with calendar attributes."""
    raw_dates = (
        first_sales(read_table(spark, folder, "store_logs"))
        .select("sale_date")
        .distinct()
    )
    return star.build_dim_date(parse_sale_dates(raw_dates))


def days_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges within the POS log's period in which no store had a sale."""
    return reports.days_without_sales(build_date_dimension(spark, folder))


def region_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return provinces with conflicting or missing regions, along with the region used to fill nulls."""
    return reports.region_conflicts(_read_clean_sales(spark, folder))


def store_sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by store, province and region, including a grand total and weekend revenue."""
    return reports.compute_sales_subtotals(_read_clean_sales(spark, folder))


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three products by revenue for each store and month."""
    return reports.rank_top_products(_read_clean_sales(spark, folder))


def approx_store_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of raw sale values per store, in bounded memory even for the largest stores."""
    logs = read_table(spark, folder, "store_logs").filter("store_code IS NOT NULL")
    sale_values = logs.withColumn(
        "sale_value", gross_amount("quantity", "unit_price").cast(AMOUNT_TYPE)
    )
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return approximate_quantiles(
        sale_values, "sale_value", quantiles, by=["store_code"]
    )


def _read_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return add_total_amount(first_sales(read_table(spark, folder, "store_logs")))
