"""Back-office star schema: SCD Type 1 dimensions and an insert-only fact table that keeps each order as first loaded."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.concurrency import run_concurrently
from martwright.frames import string_columns
from martwright.functions.numbers import AMOUNT_TYPE, PRICE_TYPE, RATE_TYPE
from martwright.operators.checks import Constraints, reconcile
from martwright.operators.dimensions import overwrite_members
from martwright.operators.insertion import InsertStats, insert_if_absent
from martwright.plans.backoffice.masters import clean_customers, clean_products
from martwright.plans.backoffice.validation import (
    ID_COLUMNS,
    deduplicate_orders_with_counts,
    validate_orders,
)
from martwright.sources.warehouse import StagedWrite, Table, Warehouse

log = logging.getLogger(__name__)

DIM_CUSTOMER = Table(
    "dim_customer",
    string_columns("customer_id", "name", "province", "email"),
    Constraints(required=["customer_id"], unique=["customer_id"]),
)
DIM_PRODUCT = Table(
    "dim_product",
    {**string_columns("product_id", "product_name", "category"), "price": PRICE_TYPE},
    Constraints(required=["product_id"], unique=["product_id"]),
)
SALE_COLUMNS = {
    **string_columns(*ID_COLUMNS),
    "order_date": "date",
    "qty": "int",
    "unit_price": PRICE_TYPE,
    "discount_pct": RATE_TYPE,
    "sales_amount": AMOUNT_TYPE,
}
ORDER_CONSTRAINTS = Constraints(
    required=[name for name in SALE_COLUMNS if name != "sales_amount"],
    unique=["order_id"],
    checks={
        "qty_positive": "qty > 0",
        "unit_price_positive": "unit_price > 0",
        "discount_pct_range": "discount_pct BETWEEN 0 AND 100",
    },
)
FACT_SALES = Table(
    "fact_sales",
    {**SALE_COLUMNS, "export_no": "int"},
    Constraints(
        required=list(SALE_COLUMNS),
        unique=ORDER_CONSTRAINTS.unique,
        checks={
            **ORDER_CONSTRAINTS.checks,
            "sales_amount_not_negative": "sales_amount >= 0",
        },
        foreign_keys={"customer_id": DIM_CUSTOMER.name, "product_id": DIM_PRODUCT.name},
    ),
    sorted_by=["order_date"],
)


def load_masters(
    warehouse: Warehouse, raw_customers: DataFrame, raw_products: DataFrame
) -> None:
    """Create missing tables and upsert both dimensions in one commit. Existing rows absent from the source are kept."""
    warehouse.ensure_tables(DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES)

    def stage_upsert(table: Table, updates_df: DataFrame, key: str) -> StagedWrite:
        return warehouse.stage(
            table, overwrite_members(warehouse.read(table), updates_df, key)
        )

    tasks = [
        partial(
            stage_upsert, DIM_CUSTOMER, clean_customers(raw_customers), "customer_id"
        ),
        partial(stage_upsert, DIM_PRODUCT, clean_products(raw_products), "product_id"),
    ]
    staged_customers, staged_products = run_concurrently(warehouse.spark, tasks)
    warehouse.publish(replace=[staged_customers, staged_products])
    log.info(
        "The dimensions hold %d customers and %d products",
        staged_customers.row_count,
        staged_products.row_count,
    )


def validate_delivery(warehouse: Warehouse, raw_orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the first row of each, and validate them against the stored dimensions."""
    customers = warehouse.read(DIM_CUSTOMER).select("customer_id")
    products = warehouse.read(DIM_PRODUCT).select("product_id")
    return validate_orders(
        deduplicate_orders_with_counts(raw_orders), customers, products
    )


def insert_sales(
    warehouse: Warehouse, sales: DataFrame, export_no: int | None = None
) -> InsertStats:
    """Insert valid sales with new order IDs. Nothing is inserted if any of them references an unknown customer or product."""
    incoming_df = sales.withColumn("export_no", lit(export_no))
    insert_stats = insert_if_absent(
        warehouse, FACT_SALES, incoming_df, parents=[DIM_CUSTOMER, DIM_PRODUCT]
    )
    log.log(
        logging.INFO if insert_stats.published else logging.ERROR,
        "Offered sales to the fact: %s",
        insert_stats,
    )
    return insert_stats


def reconcile_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Reconcile a delivery's sales with the current fact table."""
    return reconcile(sales, warehouse.read(FACT_SALES), "order_id", "sales_amount")
