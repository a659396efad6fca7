"""Validate order rows. Each row is validated independently, so an invalid duplicate never displaces a valid row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from martwright.functions.dates import cut_to_seconds, date_key, parse_timestamp
from martwright.functions.numbers import (
    PRICE_TYPE,
    RATE_TYPE,
    gross_amount,
    integer_part,
    is_whole,
    apply_percent_discount,
    unitless_numeral,
)
from martwright.functions.text import empty_to_null, map_labels, trim_text
from martwright.operators.lookups import lookup
from martwright.operators.rules import first_failing_rule
from martwright.sources.feeds import ORDER_BATCHES

# Canonical labels mapped to their accepted spellings.
PAYMENT_METHODS = {
    "Cash": ["cash"],
    "Credit Card": ["credit card"],
    "Bank Transfer": ["bank transfer"],
    "PromptPay": ["promptpay"],
}
SALES_CHANNELS = {
    "Store": ["store"],
    "Online": ["online", "e-commerce"],
    "Marketplace": ["marketplace"],
}
LABEL_MAPPINGS = {"payment_method": PAYMENT_METHODS, "sales_channel": SALES_CHANNELS}

# Sentinel value that the source system writes for an unknown customer or product.
ID_NULL_MARKER = "nan"

# Reason codes in priority order, each mapped to the condition a valid row must satisfy.
VALIDATION_RULES = {
    "MISSING_ORDER_ID": "order_id IS NOT NULL",
    "INVALID_ORDER_DATETIME": "order_datetime IS NOT NULL",
    "MISSING_CUSTOMER_ID": f"customer_id != '{ID_NULL_MARKER}'",
    "CUSTOMER_NOT_FOUND": "_customer_found",
    "MISSING_PRODUCT_ID": f"product_id != '{ID_NULL_MARKER}'",
    "PRODUCT_NOT_FOUND": "_product_found",
    "INVALID_QUANTITY_TYPE": "_quantity_is_whole",
    "QUANTITY_OUT_OF_RANGE": "quantity BETWEEN 1 AND 20",
    "INVALID_UNIT_PRICE": "unit_price > 0",
    "INVALID_DISCOUNT_PCT": "discount_pct BETWEEN 0 AND 100",
    "INVALID_PAYMENT_METHOD": "payment_method IS NOT NULL",
    "INVALID_SALES_CHANNEL": "sales_channel IS NOT NULL",
    "INVALID_UPDATED_AT": "updated_at IS NOT NULL",
}

ID_COLUMNS = ("order_id", "customer_id", "product_id")
VALUE_COLUMNS = tuple(name for name in ORDER_BATCHES if name not in ID_COLUMNS)


def trim_ids(raw: DataFrame) -> DataFrame:
    """Trim the order, customer and product ids. Blank ids become null."""
    return raw.withColumns({name: trim_text(name) for name in ID_COLUMNS})


def validate_orders(
    raw: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Parse the order values and add ``reason_code``, which is null for valid rows.

    ``customers`` and ``products`` must be unique by id; their other columns are joined onto the result. Rejected rows
    keep their raw strings in the ``unparsed`` struct.
    """
    cleaned_df = trim_ids(raw).withColumns(
        {"unparsed": struct(*VALUE_COLUMNS), "quantity": unitless_numeral("quantity")}
    )
    typed_df = cleaned_df.withColumns(
        {
            **{
                name: map_labels(name, mapping)
                for name, mapping in LABEL_MAPPINGS.items()
            },
            "order_datetime": parse_timestamp("order_datetime"),
            "updated_at": parse_timestamp("updated_at"),
            "quantity": integer_part("quantity"),
            "_quantity_is_whole": is_whole("quantity"),
            "unit_price": unitless_numeral("unit_price").try_cast(PRICE_TYPE),
            "discount_pct": unitless_numeral("discount_pct").try_cast(RATE_TYPE),
        }
    )
    joined_df = lookup(typed_df, customers, ["customer_id"], matched="_customer_found")
    joined_df = lookup(joined_df, products, ["product_id"], matched="_product_found")
    return (
        joined_df.withColumn("reason_code", first_failing_rule(VALIDATION_RULES))
        .withColumn("unparsed", when(col("reason_code").isNotNull(), col("unparsed")))
        .drop("_customer_found", "_product_found", "_quantity_is_whole")
    )


def restore_raw_values(rejected_df: DataFrame) -> DataFrame:
    """Replace the parsed values of rejected rows with their raw strings. The ids stay trimmed."""
    return rejected_df.withColumns(
        {name: empty_to_null(f"unparsed.{name}") for name in VALUE_COLUMNS}
    ).drop("unparsed")


def to_fact_rows(valid_df: DataFrame) -> DataFrame:
    """Add the date key and amounts, and truncate ``updated_at`` to seconds, the precision used to compare versions."""
    gross = gross_amount("quantity", "unit_price")
    return valid_df.withColumns(
        {
            "date_key": date_key("order_datetime"),
            "gross_amount": gross,
            "net_amount": apply_percent_discount(gross, "discount_pct"),
            "updated_at": cut_to_seconds("updated_at"),
        }
    )
