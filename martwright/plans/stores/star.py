"""Store sales star schema. Surrogate keys are assigned in order of first appearance, so rebuilds are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.frames import LINE_NO_COL, conform_to_schema, string_columns
from martwright.functions.dates import date_key
from martwright.functions.numbers import AMOUNT_TYPE, PRICE_TYPE, RATE_TYPE
from martwright.operators.checks import Constraints
from martwright.operators.dimensions import build_date_dimension, build_dimension
from martwright.operators.lookups import lookup
from martwright.operators.numbering import add_row_number
from martwright.plans.stores.cleaning import LOCATION_COLUMNS, PRODUCT_COLUMNS
from martwright.sources.warehouse import Table

DIM_LOCATION = Table(
    "dim_location",
    {"location_key": "bigint", **string_columns(*LOCATION_COLUMNS)},
    Constraints(required=["location_key"], unique=["location_key"]),
)
DIM_PRODUCT = Table(
    "dim_product",
    {"product_key": "bigint", **string_columns(*PRODUCT_COLUMNS)},
    Constraints(required=["product_key"], unique=["product_key"]),
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    Constraints(required=["date_key"], unique=["date_key"]),
)
FACT_SALES = Table(
    "fact_sales",
    {
        "sale_key": "bigint",
        "sale_id": "string",
        "date_key": "int",
        "location_key": "bigint",
        "product_key": "bigint",
        "quantity": "int",
        "unit_price": PRICE_TYPE,
        "discount_percent": RATE_TYPE,
        "total_amount": AMOUNT_TYPE,
    },
    Constraints(
        required=["sale_key", "location_key", "product_key"],
        unique=["sale_key"],
        foreign_keys={
            "location_key": DIM_LOCATION.name,
            "product_key": DIM_PRODUCT.name,
            "date_key": DIM_DATE.name,
        },
    ),
)


def build_dim_location(sales: DataFrame) -> DataFrame:
    """Build the location dimension from the distinct normalized locations."""
    return build_dimension(sales, LOCATION_COLUMNS, "location_key")


def build_dim_product(sales: DataFrame) -> DataFrame:
    """Build the product dimension from the distinct normalized products. A name in two categories yields two rows."""
    return build_dimension(sales, PRODUCT_COLUMNS, "product_key")


def build_dim_date(sales: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct sale dates."""
    return conform_to_schema(build_date_dimension(sales, "sale_date"), DIM_DATE.columns)


def assign_sale_keys(sales: DataFrame) -> DataFrame:
    """Add the ``sale_key`` surrogate key. Call before the lookups, or range-partition sampling would recompute them."""
    return add_row_number(sales, [LINE_NO_COL], "sale_key")


def build_fact(
    keyed_sales: DataFrame, dim_location: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build the fact table with one row per keyed sale. Sales without a parseable date get a null date key."""
    joined_df = lookup(
        lookup(keyed_sales, dim_location, LOCATION_COLUMNS),
        dim_product,
        PRODUCT_COLUMNS,
    )
    return conform_to_schema(
        joined_df, FACT_SALES.columns, date_key=date_key("sale_date")
    )
