"""Validate back-office orders: value rules first, then the status filter, then foreign keys against master data.

Because of this order, a cancelled order can be rejected but is never classified as orphaned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from martwright.frames import LINE_NO_COL
from martwright.functions.dates import parse_date
from martwright.functions.numbers import (
    AMOUNT_TYPE,
    RATE_TYPE,
    extract_numeric_string,
    gross_amount,
    integer_part,
    is_whole,
    parse_money,
    percent_of,
)
from martwright.functions.text import empty_to_null, lower_text
from martwright.operators.dedup import keep_first, keep_first_with_count
from martwright.operators.lookups import lookup
from martwright.operators.rules import first_failing_rule, is_satisfied
from martwright.plans.backoffice.masters import normalize_id

# Date formats used in the order exports.
DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "d/M/yyyy", "d-MMM-yyyy")

# Order statuses that count as sales.
SOLD_STATUSES = ("paid", "completed")

# Maps each reject reason, in priority order, to the condition that a valid order must satisfy.
VALUE_RULES = {
    "invalid order_date": "order_date IS NOT NULL",
    "qty <= 0": "qty > 0",
    "unit_price <= 0": "unit_price > 0",
    "discount_pct out of range 0-100": "discount_pct BETWEEN 0 AND 100",
    "qty not an integer": "qty_is_whole",
}
FOREIGN_KEY_RULES = {
    "customer_id not in master": "customer_matched",
    "product_id not in master": "product_matched",
}

ID_COLUMNS = ("order_id", "customer_id", "product_id")
VALUE_COLUMNS = ("order_date", "qty", "unit_price", "discount_pct")


def trim_ids(raw_df: DataFrame) -> DataFrame:
    """Trim the order, customer and product IDs, replacing nulls with empty strings."""
    return raw_df.withColumns({name: normalize_id(name) for name in ID_COLUMNS})


def deduplicate_orders(
    raw_df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row of each order, before validation. Pass ``partition_cols`` to deduplicate within each delivery."""
    return keep_first(trim_ids(raw_df), ["order_id", *partition_cols])


def deduplicate_orders_with_counts(raw_df: DataFrame) -> DataFrame:
    """Like ``deduplicate_orders``, but add a ``copies`` column with each order's original row count."""
    return keep_first_with_count(trim_ids(raw_df), ["order_id"], "copies")


def parse_values(orders: DataFrame) -> DataFrame:
    """Parse the date and numeric columns, keeping the original strings as ``<column>_raw``. ``qty`` is not truncated."""
    staged_df = orders.withColumns(
        {
            **{f"{name}_raw": col(name) for name in VALUE_COLUMNS},
            "qty": extract_numeric_string("qty"),
        }
    )
    return staged_df.withColumns(
        {
            "order_date": parse_date("order_date", DATE_FORMATS),
            "qty": when(integer_part("qty").isNotNull(), col("qty").cast("double")),
            "qty_is_whole": is_whole("qty"),
            "unit_price": parse_money("unit_price"),
            "discount_pct": parse_money("discount_pct", "decimal(7,2)").cast(RATE_TYPE),
            "status": lower_text("status"),
        }
    )


def validate_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Assign each order an ``outcome`` (rejected, filtered, orphaned or loaded) and compute amounts from valid values.

    ``customers`` and ``products`` must be unique on their join keys. Their other columns are included in the result.
    """
    checked_df = parse_values(orders).withColumn(
        "reject_reason", first_failing_rule(VALUE_RULES)
    )
    joined_df = lookup(
        checked_df, customers, ["customer_id"], matched="customer_matched"
    )
    joined_df = lookup(joined_df, products, ["product_id"], matched="product_matched")
    outcome = (
        when(col("reject_reason").isNotNull(), "rejected")
        .when(~is_satisfied(col("status").isin(*SOLD_STATUSES)), "filtered")
        .when(col("customer_matched") & col("product_matched"), "loaded")
        .otherwise("orphaned")
    )
    return _add_amounts(joined_df.withColumn("outcome", outcome))


def build_unvalidated_sales(orders: DataFrame) -> DataFrame:
    """Parse sold orders and compute amounts without validation. Unparseable values and fractional quantities become null."""
    sold_df = parse_values(orders).filter(col("status").isin(*SOLD_STATUSES))
    return _add_amounts(
        sold_df.withColumn("qty", when(col("qty_is_whole"), col("qty").try_cast("int")))
    )


def filter_loadable(validated_df: DataFrame) -> DataFrame:
    """Return the orders with outcome ``loaded``, casting ``qty`` to an integer."""
    return validated_df.filter("outcome = 'loaded'").withColumn(
        "qty", col("qty").cast("int")
    )


def rejects(validated_df: DataFrame) -> DataFrame:
    """Return rejected and orphaned orders with their raw values, reject stage and first failed rule."""
    return validated_df.filter("outcome IN ('rejected', 'orphaned')").select(
        LINE_NO_COL,
        *(empty_to_null(name).alias(name) for name in ID_COLUMNS),
        *(empty_to_null(f"{name}_raw").alias(name) for name in VALUE_COLUMNS),
        "status",
        when(col("outcome") == "rejected", "orders_rule")
        .otherwise("merge_master")
        .alias("reject_stage"),
        coalesce("reject_reason", first_failing_rule(FOREIGN_KEY_RULES)).alias(
            "reject_reason"
        ),
    )


def _add_amounts(orders: DataFrame) -> DataFrame:
    gross = gross_amount(col("qty").try_cast("int"), "unit_price")
    amounts = {
        "gross_amount": gross.cast(AMOUNT_TYPE),
        "discount_amount": percent_of(gross, "discount_pct"),
    }
    return orders.withColumns(amounts).withColumn(
        "sales_amount", col("gross_amount") - col("discount_amount")
    )
