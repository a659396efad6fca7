"""Clean web orders. Deduplication runs first, so an invalid first row takes precedence over a later valid duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from martwright.frames import LINE_NO_COL
from martwright.functions.dates import parse_date
from martwright.functions.numbers import (
    AMOUNT_TYPE,
    gross_amount,
    integer_part,
    parse_money,
    plain_numeral,
)
from martwright.functions.text import (
    UNKNOWN,
    acronym_title_case,
    lower_text,
    markers_to_null,
    fill_null,
    placeholder_email,
)
from martwright.operators.dedup import keep_first
from martwright.operators.lookups import cross_fill
from martwright.operators.rules import first_failing_rule
from martwright.sources.feeds import WEB_ORDERS

# Date formats used in the order file.
DATE_LAYOUTS = ("yyyy-M-d", "d/M/yyyy", "MMM d, yyyy")

# Acronyms that stay uppercase when names and product labels are title-cased.
ACRONYMS = ("USB", "HD", "SSD", "TB", "GB", "PC", "TV", "LED", "HDMI")

# Drop reasons, each mapped to the condition a valid order must satisfy.
COMPLETENESS_RULES = {
    "no date": "order_date IS NOT NULL",
    "no price": "unit_price IS NOT NULL",
}
RANGE_RULES = {
    "no positive quantity": "quantity > 0",
    "negative price": "unit_price >= 0",
}

IS_COMPLETE = " AND ".join(COMPLETENESS_RULES.values())
IS_IN_RANGE = " AND ".join(RANGE_RULES.values())


def parse_orders(raw: DataFrame) -> DataFrame:
    """Keep the first row of each order, parse its values and normalize its labels.

    A missing amount defaults to quantity times unit price.
    """
    deduplicated_df = keep_first(
        raw.withColumns({name: markers_to_null(name) for name in WEB_ORDERS}),
        ["order_id"],
    )
    typed_df = deduplicated_df.select(
        LINE_NO_COL,
        "order_id",
        nullif(acronym_title_case("customer_name", ACRONYMS), lit(UNKNOWN)).alias(
            "customer_name"
        ),
        lower_text("email").alias("email"),
        fill_null(acronym_title_case("product", ACRONYMS)).alias("product_name"),
        fill_null(acronym_title_case("category", ACRONYMS)).alias("category"),
        parse_date("order_date", DATE_LAYOUTS).alias("order_date"),
        integer_part(plain_numeral("quantity")).alias("quantity"),
        parse_money("unit_price").alias("unit_price"),
        parse_money("amount", AMOUNT_TYPE).alias("amount"),
    )
    return typed_df.withColumn(
        "amount", coalesce("amount", gross_amount("quantity", "unit_price"))
    )


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Return the parsed orders that have a date, a positive quantity and a non-negative price."""
    return orders.filter(IS_COMPLETE).filter(IS_IN_RANGE)


def filter_rejected_orders(orders: DataFrame) -> DataFrame:
    """Return the parsed orders that fail validation, with the first failing rule as ``drop_reason``."""
    drop_reason = first_failing_rule(COMPLETENESS_RULES | RANGE_RULES)
    return orders.withColumn("drop_reason", drop_reason).filter(
        "drop_reason IS NOT NULL"
    )


def fill_customer_identity(orders: DataFrame) -> DataFrame:
    """Fill missing names and emails in parsed orders from the customer's other orders, or else with a placeholder.

    Invalid orders also supply fill values. ``orders`` is scanned several times, so it should be materialized.
    """
    filled_df = cross_fill(orders, "customer_name", "email")
    customer_name = fill_null("customer_name")
    email_source = (
        when(col("email").isNull(), "placeholder")
        .when(col("email_filled"), "donor")
        .otherwise("given")
    )
    imputed_df = filled_df.withColumns(
        {
            "customer_name": customer_name,
            "email": coalesce("email", placeholder_email(customer_name)),
            "email_source": email_source,
        }
    )
    return imputed_df.select(
        *orders.columns,
        "email_source",
        col("customer_name_filled").alias("name_filled"),
    )
