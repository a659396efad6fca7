"""Schemas of the raw feeds, and helpers for reading them from a folder of Parquet tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.frames import LINE_NO_COL, to_ddl, string_columns
from martwright.functions.numbers import PRICE_TYPE, RATE_TYPE

WEB_ORDERS = string_columns(
    "order_id",
    "customer_name",
    "email",
    "product",
    "category",
    "order_date",
    "quantity",
    "unit_price",
    "amount",
)
STORE_LOGS = {
    **string_columns(
        "sale_id",
        "store_code",
        "branch",
        "province",
        "region",
        "product_name",
        "category",
        "sale_date",
    ),
    "quantity": "int",
    "unit_price": PRICE_TYPE,
    "discount_percent": RATE_TYPE,
}
AUDIT_TRANSACTIONS = {
    **string_columns(
        "transaction_id",
        "customer_id",
        "customer_name",
        "customer_email",
        "gender",
        "province",
    ),
    "order_date": "string",
    "load_timestamp": "timestamp_ntz",
    **string_columns("payment_method", "order_status", "is_promotion"),
    "quantity": "int",
    "unit_price": PRICE_TYPE,
    "discount_rate": RATE_TYPE,
    "transaction_amount": PRICE_TYPE,
}
CRM_CUSTOMERS = string_columns("customer_id", "name", "province", "email")
CATALOG_PRODUCTS = {
    **string_columns("product_id", "product_name"),
    "category": "struct<name:string>",
    "pricing": "struct<price:string>",
}
ERP_ORDERS = string_columns(
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "qty",
    "unit_price",
    "discount_pct",
    "status",
)
STORE_MASTER = {"store_id": "bigint", **string_columns("store_name", "province")}
CUSTOMER_MASTER = string_columns(
    "customer_id", "customer_name", "province", "segment", "signup_date"
)
PRODUCT_MASTER = string_columns(
    "product_id", "product_name", "category", "unit_price", "active_flag"
)
ORDER_BATCHES = string_columns(
    "order_id",
    "order_datetime",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "payment_method",
    "sales_channel",
    "updated_at",
)

# Lineage metadata columns that record where each row came from.
POSITION_SCHEMA = {LINE_NO_COL: "bigint"}
EXPORT_SCHEMA = {"export_no": "int"}
BATCH_SCHEMA = {"batch_no": "int"}

TABLE_SCHEMAS = {
    "web_orders": POSITION_SCHEMA | WEB_ORDERS,
    "store_logs": POSITION_SCHEMA | STORE_LOGS,
    "audit_transactions": POSITION_SCHEMA | AUDIT_TRANSACTIONS,
    "crm_customers": POSITION_SCHEMA | CRM_CUSTOMERS,
    "catalog_products": POSITION_SCHEMA | CATALOG_PRODUCTS,
    "erp_orders": POSITION_SCHEMA | EXPORT_SCHEMA | ERP_ORDERS,
    "store_master": STORE_MASTER,
    "customer_master": POSITION_SCHEMA | EXPORT_SCHEMA | CUSTOMER_MASTER,
    "product_master": POSITION_SCHEMA | EXPORT_SCHEMA | PRODUCT_MASTER,
    "order_batches": POSITION_SCHEMA | BATCH_SCHEMA | ORDER_BATCHES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the feed ``name`` from ``<folder>/<name>.parquet``, a file or a folder of files."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def split_deliveries(df: DataFrame, delivery_col: str) -> dict[int, DataFrame]:
    """Split a feed by export or batch number, in ascending order. Only the distinct numbers are collected to the driver."""
    delivery_numbers = sorted(
        row[0] for row in df.select(delivery_col).distinct().collect()
    )
    return {
        number: df.filter(col(delivery_col) == number).drop(delivery_col)
        for number in delivery_numbers
    }


def parse_label_number(label: str) -> int | None:
    """Parse a delivery label as an integer, or return ``None`` if it is not one."""
    return int(label) if re.fullmatch("-?[0-9]+", label) else None


def label_order(label: str) -> tuple[bool, int, str]:
    """Return a sort key that orders integer labels numerically (9 before 10), then all others lexicographically."""
    number = parse_label_number(label)
    return number is None, number or 0, label
