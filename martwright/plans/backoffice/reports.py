"""Reports on back-office loads: row outcomes, sales totals, and orders or updates that were not loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, min_by, when

from martwright.frames import LINE_NO_COL
from martwright.functions.numbers import AMOUNT_TYPE

_OUTCOMES = ("rejected", "filtered", "orphaned", "loaded")


def build_row_funnel(validated_df: DataFrame) -> DataFrame:
    """Return one row that counts all raw rows by outcome. Expects deduplicated, validated orders with a ``copies`` count."""
    return validated_df.selectExpr(
        "coalesce(sum(copies), 0) AS rows_read",
        "coalesce(sum(copies - 1), 0) AS rows_duplicated",
        *(
            f"count_if(outcome = '{outcome}') AS rows_{outcome}"
            for outcome in _OUTCOMES
        ),
        f"CAST(coalesce(sum(sales_amount) FILTER (WHERE outcome = 'loaded'), 0) AS {AMOUNT_TYPE}) AS total_sales",
    )


def hidden_valid_orders(validated_df: DataFrame) -> DataFrame:
    """Find orders whose first row is unloadable but a later duplicate is loadable. The input must not be deduplicated."""
    loadable_line_no = when(col("outcome") == "loaded", col(LINE_NO_COL))
    return (
        validated_df.groupBy("order_id")
        .agg(
            F.min(LINE_NO_COL).alias("first_line_no"),
            min_by("outcome", LINE_NO_COL).alias("first_outcome"),
            F.min(loadable_line_no).alias("valid_line_no"),
            min_by("sales_amount", loadable_line_no).alias("sales_amount"),
        )
        .filter("valid_line_no > first_line_no")
    )


def find_orders_changed_since_load(validated_exports: DataFrame) -> DataFrame:
    """Find orders that, in their latest export, are no longer loadable or differ in amount from when first loaded."""
    is_loadable = col("outcome") == "loaded"
    loadable_export_no = when(is_loadable, col("export_no"))
    orders = validated_exports.groupBy("order_id").agg(
        F.min(loadable_export_no).alias("loaded_export"),
        F.max("export_no").alias("current_export"),
        min_by("sales_amount", loadable_export_no).alias("warehouse_amount"),
        max_by(when(is_loadable, col("sales_amount")), "export_no").alias(
            "source_amount"
        ),
    )
    change_type = when(col("source_amount").isNull(), "no_longer_loadable").otherwise(
        "amount_differs"
    )
    changed_df = orders.filter(
        "loaded_export IS NOT NULL AND warehouse_amount IS DISTINCT FROM source_amount"
    )
    return changed_df.select(
        "order_id", change_type.alias("difference"), *orders.columns[1:]
    )


def sales_by_province_category(sales: DataFrame) -> DataFrame:
    """Aggregate order count, distinct customers, units and total sales by province and category."""
    return sales.groupBy("province", "category").agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("qty").alias("units"),
        F.sum("sales_amount").alias("total_sales"),
    )
