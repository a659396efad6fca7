"""Cleaning steps for the audit. Only exact duplicates are removed; all other rows are kept, with quality flags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from martwright.frames import conform_to_schema
from martwright.functions.numbers import (
    AMOUNT_TYPE,
    PRICE_TYPE,
    gross_amount,
    apply_rate_discount,
)
from martwright.functions.text import (
    PLACEHOLDER_DOMAIN,
    UNKNOWN,
    empty_to_null,
    map_labels,
    fill_null,
)
from martwright.operators.dedup import distinct_rows
from martwright.operators.outliers import Fences, cap_outliers, exact_fences
from martwright.operators.repair import flag_late_loads, impute_with_flag, resolve_dates
from martwright.operators.rules import (
    exceeds_tolerance,
    standardize_and_flag_labels,
    out_of_range,
)
from martwright.scratch import materialize
from martwright.sources.feeds import AUDIT_TRANSACTIONS, POSITION_SCHEMA

# Standard labels, mapped to their spelling variants in the source.
GENDERS = {"M": ["m", "male"], "F": ["f", "female"]}
PAYMENT_METHODS = {
    "Credit Card": ["cc", "card", "credit card"],
    "PromptPay": ["pp", "promptpay", "prompt pay"],
    "Cash on Delivery": ["cod", "cash", "cash on delivery"],
    "Bank Transfer": ["transfer", "bank_transfer", "bank transfer"],
}
ORDER_STATUSES = {
    "Completed": ["completed", "done"],
    "Processing": ["processing"],
    "Cancelled": ["cancelled", "cancel"],
    "Returned": ["returned"],
}

# Business rule thresholds: units per transaction, amount tolerance in baht, and maximum load delay in hours.
QUANTITY_RANGE = (1, 20)
AMOUNT_TOLERANCE = 1
LATE_AFTER_HOURS = 24

# Promotions have intentionally unusual amounts, so they are excluded from both the outlier fences and capping.
IS_PROMOTION = "is_promotion <=> 'Y'"

CLEAN_SCHEMA = {
    **POSITION_SCHEMA,
    **AUDIT_TRANSACTIONS,
    "order_date": "date",
    "transaction_amount": "double",
    "customer_email_was_missing": "boolean",
    "province_was_missing": "boolean",
    "order_date_parse_method": "string",
    "order_date_was_imputed": "boolean",
    "quantity_was_invalid": "boolean",
    "expected_amount": AMOUNT_TYPE,
    "amount_diff": AMOUNT_TYPE,
    "accuracy_flag": "boolean",
    "order_status_raw": "string",
    "order_status_was_invalid": "boolean",
    "outlier_flag_before_capping": "boolean",
    "transaction_amount_before_capping": PRICE_TYPE,
    "load_delay_hours": "double",
    "late_load": "boolean",
}
FLAG_COLUMNS = [name for name, dtype in CLEAN_SCHEMA.items() if dtype == "boolean"]


@dataclass(frozen=True)
class AuditResult:
    """Audited rows, with capped amounts still as exact decimals, and the outlier fences used for capping."""

    rows: DataFrame
    fences: Fences

    def clean_rows(self) -> DataFrame:
        """Return the rows conformed to the output schema, ``CLEAN_SCHEMA``."""
        return conform_to_schema(self.rows, CLEAN_SCHEMA)


def replace_empty_with_null(raw_df: DataFrame) -> DataFrame:
    """Replace empty strings with null, as a CSV reader does. Whitespace-only strings are preserved."""
    return raw_df.withColumns(
        {
            name: empty_to_null(name)
            for name, dtype in raw_df.dtypes
            if dtype == "string"
        }
    )


def standardize(df: DataFrame) -> DataFrame:
    """Impute and flag missing emails and provinces, and map gender and payment method to standard labels."""
    placeholder_email = concat(
        lit("unknown_"), fill_null("customer_id", "nan"), lit(PLACEHOLDER_DOMAIN)
    )
    return impute_with_flag(
        df, {"customer_email": placeholder_email, "province": lit(UNKNOWN)}
    ).withColumns(
        {
            "gender": fill_null(map_labels("gender", GENDERS)),
            "payment_method": fill_null(map_labels("payment_method", PAYMENT_METHODS)),
        }
    )


def resolve_order_dates(df: DataFrame) -> DataFrame:
    """Resolve the order date using the load timestamp, and flag late loads."""
    resolved_df = resolve_dates(df, "order_date", "load_timestamp")
    return flag_late_loads(
        resolved_df, "order_date", "load_timestamp", LATE_AFTER_HOURS
    )


def quantity_is_invalid() -> Column:
    """Return whether a transaction's quantity is null or outside ``QUANTITY_RANGE``."""
    return out_of_range("quantity", *QUANTITY_RANGE)


def flag_business_rules(df: DataFrame) -> DataFrame:
    """Flag invalid quantities, amounts that do not match the price formula, and unknown statuses."""
    return (
        standardize_and_flag_labels(df, "order_status", ORDER_STATUSES)
        .withColumn(
            "expected_amount",
            apply_rate_discount(
                gross_amount("quantity", "unit_price"), "discount_rate"
            ),
        )
        .withColumn("amount_diff", col("transaction_amount") - col("expected_amount"))
        .withColumns(
            {
                "quantity_was_invalid": quantity_is_invalid(),
                "accuracy_flag": exceeds_tolerance("amount_diff", AMOUNT_TOLERANCE),
            }
        )
    )


def flag_transactions(raw_df: DataFrame) -> DataFrame:
    """Run every audit step except capping. Deduplication follows standardization so it catches spelling variants."""
    return flag_business_rules(
        distinct_rows(resolve_order_dates(standardize(replace_empty_with_null(raw_df))))
    )


def filter_regular_sales(df: DataFrame) -> DataFrame:
    """Return the rows that are not promotions."""
    return df.filter(~expr(IS_PROMOTION))


def cap_amounts(flagged_df: DataFrame) -> AuditResult:
    """Cap non-promotion amounts to the outlier fences. The input is read twice, so pass only the columns you need."""
    df = materialize(flagged_df)
    fences = exact_fences(filter_regular_sales(df), "transaction_amount")
    capped_df = cap_outliers(
        df,
        "transaction_amount",
        fences,
        expr(IS_PROMOTION),
        "outlier_flag_before_capping",
    )
    return AuditResult(capped_df, fences)


def audit_transactions(raw_df: DataFrame) -> AuditResult:
    """Run the full audit."""
    return cap_amounts(flag_transactions(raw_df))
