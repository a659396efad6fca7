"""Web shop star schema. Surrogate keys are assigned in sort order, so rebuilds are deterministic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import min_by

from martwright.frames import LINE_NO_COL, conform_to_schema
from martwright.functions.dates import date_key
from martwright.functions.numbers import AMOUNT_TYPE, PRICE_TYPE
from martwright.functions.text import UNKNOWN
from martwright.operators.checks import Constraints
from martwright.operators.dedup import first_known_value
from martwright.operators.dimensions import build_date_dimension
from martwright.operators.lookups import lookup
from martwright.operators.numbering import add_row_number
from martwright.sources.warehouse import Table

DIM_CUSTOMER = Table(
    "dim_customer",
    {"customer_id": "bigint", "customer_name": "string", "email": "string"},
    Constraints(
        required=["customer_id", "customer_name", "email"],
        unique=["customer_id", "email"],
    ),
)
DIM_PRODUCT = Table(
    "dim_product",
    {"product_id": "bigint", "product_name": "string", "category": "string"},
    Constraints(
        required=["product_id", "product_name", "category"],
        unique=["product_id", "product_name"],
    ),
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "string",
        "year": "int",
    },
    Constraints(required=["date_id", "full_date"], unique=["date_id", "full_date"]),
)
_FACT_COLUMNS = {
    "transaction_id": "string",
    "customer_id": "bigint",
    "product_id": "bigint",
    "date_id": "int",
    "quantity": "int",
    "unit_price": PRICE_TYPE,
    "total_amount": AMOUNT_TYPE,
}
FACT_SALES = Table(
    "fact_sales",
    _FACT_COLUMNS,
    Constraints(
        required=list(_FACT_COLUMNS),
        unique=["transaction_id"],
        checks={
            "quantity_positive": "quantity > 0",
            "unit_price_not_negative": "unit_price >= 0",
            "total_amount_not_negative": "total_amount >= 0",
        },
        foreign_keys={
            "customer_id": DIM_CUSTOMER.name,
            "product_id": DIM_PRODUCT.name,
            "date_id": DIM_DATE.name,
        },
    ),
    sorted_by=["date_id"],
)


def build_dim_customer(sales: DataFrame, *measures: Column) -> DataFrame:
    """Build one row per email, using the name from its first sale. ``measures`` are aggregated in the same pass."""
    customers = sales.groupBy("email").agg(
        min_by("customer_name", LINE_NO_COL).alias("customer_name"), *measures
    )
    return add_row_number(customers, ["customer_name", "email"], "customer_id")


def aggregate_products(sales: DataFrame, *measures: Column) -> DataFrame:
    """Return one row per product name with its first known category. ``measures`` are aggregated in the same pass."""
    return sales.groupBy("product_name").agg(
        first_known_value("category", UNKNOWN), *measures
    )


def build_dim_product(sales: DataFrame) -> DataFrame:
    """Build the product dimension, with surrogate keys ordered by category and name."""
    return add_row_number(
        aggregate_products(sales), ["category", "product_name"], "product_id"
    )


def build_dim_date(sales: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct order dates."""
    return conform_to_schema(
        build_date_dimension(sales, "order_date"),
        DIM_DATE.columns,
        date_id="date_key",
        quarter="quarter_name",
    )


def build_fact(
    sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build the fact table of keys and measures. The date key is derived from the order date to avoid a join."""
    sales_with_keys = lookup(
        sales, dim_customer.select("email", "customer_id"), ["email"]
    )
    sales_with_keys = lookup(
        sales_with_keys,
        dim_product.select("product_name", "product_id"),
        ["product_name"],
    )
    return conform_to_schema(
        sales_with_keys,
        FACT_SALES.columns,
        transaction_id="order_id",
        date_id=date_key("order_date"),
        total_amount="amount",
    )
