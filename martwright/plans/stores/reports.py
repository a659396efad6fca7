"""Store sales reports.

Sales are pre-aggregated by their raw labels, so normalization runs once per distinct label instead of once per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from martwright.frames import (
    LINE_NO_COL,
    conform_to_schema,
    create_literal_df,
    unpivot_entries,
    string_columns,
    union_all,
)
from martwright.functions.dates import is_weekend, year_month
from martwright.functions.numbers import AMOUNT_TYPE
from martwright.functions.text import fill_null, strip
from martwright.operators.dedup import first_known_value, top_n_per_group
from martwright.operators.lookups import lookup
from martwright.operators.numbering import add_row_number
from martwright.plans.stores.cleaning import (
    LOCATION_COLUMNS,
    normalize_labels,
    normalize_locations,
)

_HIERARCHY = ("region", "province", "store_code")
_GRAINS = ("total", "region", "province", "store")
_MEASURES = {
    "sale_count": "bigint",
    "units": "bigint",
    "revenue": AMOUNT_TYPE,
    "weekend_revenue": AMOUNT_TYPE,
}


def compute_sales_subtotals(sales: DataFrame) -> DataFrame:
    """Roll up priced sales by store, province and region, including a grand total and weekend revenue.

    ``grain`` distinguishes a subtotal from a group with a null label. The total row is present even for empty input.
    """
    pre_aggregated_df = sales.groupBy(*LOCATION_COLUMNS).agg(
        F.min(LINE_NO_COL).alias(LINE_NO_COL),
        count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
        F.sum(when(is_weekend("sale_date"), col("total_amount"))).alias(
            "weekend_revenue"
        ),
    )
    grouping_sets = {
        grain: {
            name: col(name) if name in _HIERARCHY[:depth] else lit(None)
            for name in _HIERARCHY
        }
        for depth, grain in enumerate(_GRAINS)
    }
    grouped = union_all(
        [
            unpivot_entries(
                normalize_locations(pre_aggregated_df),
                list(_MEASURES),
                "grain",
                grouping_sets,
            ),
            create_literal_df(sales.sparkSession, {"grain": "string"}, [("total",)]),
        ]
    ).groupBy("grain", *_HIERARCHY)
    totals = grouped.agg(*(fill_null(F.sum(name), 0).alias(name) for name in _MEASURES))
    return conform_to_schema(totals, string_columns("grain", *_HIERARCHY) | _MEASURES)


def rank_top_products(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` products by revenue for each store and month. Ties are broken by ascending product name."""
    group_cols = ["store_code", "year_month", "product_name"]
    has_date_and_amount = expr("sale_date IS NOT NULL AND total_amount IS NOT NULL")
    filtered_df = sales.filter(
        (col("store_code") != "") & (strip("product_name") != "")
    )
    pre_aggregated_df = (
        filtered_df.withColumn("year_month", year_month("sale_date"))
        .groupBy(*group_cols)
        .agg(
            F.sum(when(has_date_and_amount, col("quantity"))).alias("units"),
            F.sum(when(has_date_and_amount, col("total_amount"))).alias("revenue"),
        )
    )
    normalized_df = normalize_labels(
        pre_aggregated_df.filter("revenue IS NOT NULL"), ["product_name"]
    )
    totals = normalized_df.groupBy(*group_cols).agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    top_products = top_n_per_group(
        totals, ["store_code", "year_month"], [desc("revenue"), "product_name"], top_n
    )
    return top_products.select(
        "store_code", "year_month", "position", "product_name", "units", "revenue"
    )


def region_conflicts(sales: DataFrame) -> DataFrame:
    """List the regions of each province with conflicting or missing regions, along with the one used to fill nulls.

    Nulls are filled with the first non-null region, so this report shows where an early error has propagated.
    """
    group_cols = ["province", "region"]
    pre_aggregated_df = sales.groupBy(*group_cols).agg(
        F.min(LINE_NO_COL).alias(LINE_NO_COL), count("*").alias("sale_count")
    )
    normalized_df = normalize_labels(
        pre_aggregated_df.filter(strip("province") != ""), group_cols
    )
    region_counts = normalized_df.groupBy(*group_cols).agg(
        F.min(LINE_NO_COL).alias(LINE_NO_COL), F.sum("sale_count").alias("sale_count")
    )
    provinces = region_counts.groupBy("province").agg(
        first_known_value("region").alias("filled_region"),
        count("*").alias("_variants"),
    )
    conflicts = lookup(region_counts, provinces, ["province"]).filter(
        "_variants > 1 OR filled_region IS NULL"
    )
    return conflicts.select(
        *group_cols,
        "sale_count",
        col(LINE_NO_COL).alias("first_line_no"),
        "filled_region",
    )


def days_without_sales(dim_date: DataFrame) -> DataFrame:
    """Return the gaps in a date dimension, which indicate store closures or missing logs."""
    sale_dates = add_row_number(dim_date.select("full_date"), ["full_date"], "position")
    gap_ends = sale_dates.selectExpr(
        "position - 1 AS position", "date_sub(full_date, 1) AS last_day"
    )
    gaps = sale_dates.join(gap_ends, "position").filter("last_day > full_date")
    return gaps.selectExpr(
        "date_add(full_date, 1) AS first_day",
        "last_day",
        "datediff(last_day, full_date) AS day_count",
    )
