"""Queries over the ``web_orders`` feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import LINE_NO_COL
from martwright.functions.dates import calendar_attributes
from martwright.operators.profile import find_conflicting_duplicates
from martwright.plans.webshop import reports, star
from martwright.plans.webshop.cleaning import (
    filter_rejected_orders,
    fill_customer_identity,
    parse_orders,
    filter_valid_orders,
)
from martwright.scratch import materialize
from martwright.sources.feeds import WEB_ORDERS, read_table


def web_orders_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid orders, typed and deduplicated, with missing amounts filled in."""
    return filter_valid_orders(_read_parsed_orders(spark, folder)).drop(
        "customer_name", "email"
    )


def web_orders_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected orders with their rejection reason and any parsable values, such as refund amounts."""
    return filter_rejected_orders(_read_parsed_orders(spark, folder)).drop(
        "customer_name", "email", "product_name", "category"
    )


def cross_fill_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's customer, filling a missing name or email from other orders and recording its source."""
    return fill_customer_identity(
        materialize(
            _read_parsed_orders(spark, folder).select(
                LINE_NO_COL, "order_id", "customer_name", "email"
            )
        )
    )


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conflicts between duplicate orders, showing what keep-first deduplication discards."""
    orders_with_id = read_table(spark, folder, "web_orders").filter("order_id != ''")
    return find_conflicting_duplicates(
        orders_with_id, "order_id", [name for name in WEB_ORDERS if name != "order_id"]
    )


def web_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension: one row per email, with consecutive surrogate keys in name order."""
    return star.build_dim_customer(_read_valid_orders(spark, folder)).select(
        *star.DIM_CUSTOMER.columns
    )


def web_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension, preferring known categories, with consecutive surrogate keys in category order."""
    return star.build_dim_product(web_orders_clean(spark, folder))


def web_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension: one row per date with a valid order, including month name and quarter label."""
    return star.build_dim_date(web_orders_clean(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five customers by total spend."""
    return reports.rank_customers(
        star.build_dim_customer(
            _read_valid_orders(spark, folder), F.sum("amount").alias("revenue")
        )
    )


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold and revenue per product category, which may differ from the category on the order."""
    measures = F.sum("quantity").alias("units_sold"), F.sum("amount").alias("revenue")
    return reports.rank_categories(
        star.aggregate_products(web_orders_clean(spark, folder), *measures)
    )


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per calendar month, in chronological order."""
    daily_revenue = (
        web_orders_clean(spark, folder)
        .groupBy("order_date")
        .agg(F.sum("amount").alias("revenue"))
    )
    return reports.sum_revenue_by_month(
        daily_revenue.withColumns(calendar_attributes("order_date"))
    )


def _read_parsed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return parse_orders(read_table(spark, folder, "web_orders"))


def _read_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    orders = materialize(
        _read_parsed_orders(spark, folder).drop("order_id", "product_name", "category")
    )
    return filter_valid_orders(fill_customer_identity(orders))
