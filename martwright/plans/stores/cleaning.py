"""Clean the point-of-sale (POS) log. Only duplicates are dropped; returns and incomplete sales are kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.functions.dates import parse_date
from martwright.functions.numbers import RATE_TYPE, gross_amount, apply_percent_discount
from martwright.functions.text import empty_to_null, fill_null, title_case
from martwright.operators.dedup import keep_first, keep_first_with_count
from martwright.operators.lookups import fill_from_group
from martwright.scratch import materialize

# Date formats used in the POS log.
DATE_LAYOUTS = ("yyyy-M-d", "d-MMM-yyyy", "d/M/yyyy")

LOCATION_COLUMNS = ("store_code", "branch", "province", "region")
PRODUCT_COLUMNS = ("product_name", "category")


def first_sales(raw: DataFrame) -> DataFrame:
    """Deduplicate by ``sale_id``, keeping the first row. All rows without an id are treated as one sale."""
    return keep_first(raw.withColumn("sale_id", empty_to_null("sale_id")), ["sale_id"])


def deduplicate_sales_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate like ``first_sales`` and add each sale's original row count as ``copies``."""
    return keep_first_with_count(
        raw.withColumn("sale_id", empty_to_null("sale_id")), ["sale_id"], "copies"
    )


def parse_sale_dates(sales: DataFrame) -> DataFrame:
    """Parse ``sale_date``."""
    return sales.withColumn("sale_date", parse_date("sale_date", DATE_LAYOUTS))


def add_total_amount(sales: DataFrame) -> DataFrame:
    """Parse ``sale_date`` and add ``total_amount``. A missing discount defaults to zero."""
    typed_df = parse_sale_dates(sales).withColumn(
        "discount_percent", fill_null("discount_percent", 0).cast(RATE_TYPE)
    )
    return typed_df.withColumn(
        "total_amount",
        apply_percent_discount(
            gross_amount("quantity", "unit_price"), "discount_percent"
        ),
    )


def normalize_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Title-case the given location or product columns. Store codes are identifiers, so their case is preserved."""
    normalized_cols = {
        name: empty_to_null(name) if name == "store_code" else title_case(name)
        for name in columns
    }
    return df.withColumns(normalized_cols)


def normalize_locations(df: DataFrame) -> DataFrame:
    """Normalize the location columns and fill missing regions with the province's first non-null region."""
    return fill_regions(materialize(normalize_labels(df, LOCATION_COLUMNS)))


def fill_regions(normalized_df: DataFrame) -> DataFrame:
    """Fill missing regions as ``normalize_locations`` does, for input whose labels are already normalized."""
    return fill_from_group(normalized_df, "region", by="province")
