"""Web shop sales reports. The fact table is aggregated by key before each dimension join to avoid skew."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from martwright.frames import conform_to_schema
from martwright.functions.numbers import AMOUNT_TYPE
from martwright.operators.dedup import top_n_rows
from martwright.operators.numbering import add_row_number
from martwright.plans.webshop.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
)
from martwright.sources.warehouse import Table, Warehouse

TOP_CUSTOMERS = Table(
    "report_top_customers",
    {
        "position": "int",
        "customer_id": "bigint",
        "customer_name": "string",
        "total_spend": AMOUNT_TYPE,
    },
)
REVENUE_BY_CATEGORY = Table(
    "report_revenue_by_category",
    {
        "category": "string",
        "units_sold": "bigint",
        "revenue": AMOUNT_TYPE,
        "position": "int",
    },
)
REVENUE_BY_MONTH = Table(
    "report_revenue_by_month",
    {
        "year": "int",
        "month": "int",
        "month_name": "string",
        "revenue": AMOUNT_TYPE,
        "position": "int",
    },
)


def rank_customers(customers: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` customers by ``revenue``, breaking ties by lowest ID."""
    top_customers = top_n_rows(customers, [desc("revenue"), "customer_id"], limit)
    return conform_to_schema(
        top_customers, TOP_CUSTOMERS.columns, total_spend="revenue"
    )


def rank_categories(products: DataFrame) -> DataFrame:
    """Sum ``units_sold`` and ``revenue`` per category and rank the categories by descending revenue."""
    totals = products.groupBy("category").agg(
        F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue")
    )
    return conform_to_schema(
        add_row_number(totals, [desc("revenue"), "category"], "position"),
        REVENUE_BY_CATEGORY.columns,
    )


def sum_revenue_by_month(daily_revenue: DataFrame) -> DataFrame:
    """Roll up daily ``revenue`` to monthly totals, numbered in chronological order."""
    totals = daily_revenue.groupBy("year", "month", "month_name").agg(
        F.sum("revenue").alias("revenue")
    )
    return conform_to_schema(
        add_row_number(totals, ["year", "month"], "position"), REVENUE_BY_MONTH.columns
    )


def get_report_builders(warehouse: Warehouse) -> dict[Table, Callable[[], DataFrame]]:
    """Map each report table to a function that builds it from the stored star schema."""

    def aggregate_sales_by(dimension: Table, join_key: str) -> DataFrame:
        measures = F.sum("quantity").alias("units_sold"), F.sum("total_amount").alias(
            "revenue"
        )
        return (
            warehouse.read(FACT_SALES)
            .groupBy(join_key)
            .agg(*measures)
            .join(warehouse.read(dimension), join_key)
        )

    return {
        TOP_CUSTOMERS: lambda: rank_customers(
            aggregate_sales_by(DIM_CUSTOMER, "customer_id")
        ),
        REVENUE_BY_CATEGORY: lambda: rank_categories(
            aggregate_sales_by(DIM_PRODUCT, "product_id")
        ),
        REVENUE_BY_MONTH: lambda: sum_revenue_by_month(
            aggregate_sales_by(DIM_DATE, "date_id")
        ),
    }
