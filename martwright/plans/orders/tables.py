"""Table definitions for the order warehouse."""

from __future__ import annotations

from martwright.frames import LINE_NO_COL, string_columns
from martwright.functions.numbers import AMOUNT_TYPE, PRICE_TYPE, RATE_TYPE
from martwright.operators.checks import Constraints
from martwright.operators.dimensions import HISTORY_COLUMNS
from martwright.operators.versions import REPLACES
from martwright.sources.feeds import ORDER_BATCHES
from martwright.sources.warehouse import Table, VersioningSpec

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": "bigint",
        **string_columns("customer_id", "customer_name", "province", "segment"),
    }
    | HISTORY_COLUMNS,
    Constraints(
        required=["customer_key", "customer_id"], unique=["customer_key", "customer_id"]
    ),
)
DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": "bigint",
        **string_columns("product_id", "product_name", "category"),
    }
    | HISTORY_COLUMNS,
    Constraints(
        required=["product_key", "product_id"], unique=["product_key", "product_id"]
    ),
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "quarter": "int",
        "year": "int",
    },
    Constraints(required=["date_key", "full_date"], unique=["date_key", "full_date"]),
)

_MEASURES = {
    "quantity": "int",
    "unit_price": PRICE_TYPE,
    "discount_pct": RATE_TYPE,
    "gross_amount": AMOUNT_TYPE,
    "net_amount": AMOUNT_TYPE,
    "payment_method": "string",
    "sales_channel": "string",
    "updated_at": "timestamp_ntz",
}
_FACT_COLUMNS = {
    "order_id": "string",
    "date_key": "int",
    "customer_key": "bigint",
    "product_key": "bigint",
    **_MEASURES,
    "source_batch": "string",
}

# The fact table is stored as one base row per order, plus newer versions (corrections) awaiting compaction.
BASE_VERSIONS = Table("order_base_versions", _FACT_COLUMNS, sorted_by=["date_key"])
CORRECTIONS = Table("order_corrections", {**_FACT_COLUMNS, REPLACES: "timestamp_ntz"})
FACT_SALES = Table(
    "fact_sales",
    _FACT_COLUMNS,
    Constraints(
        required=list(_FACT_COLUMNS),
        unique=["order_id"],
        checks={"net_amount_not_negative": "net_amount >= 0"},
        foreign_keys={
            "date_key": DIM_DATE.name,
            "customer_key": DIM_CUSTOMER.name,
            "product_key": DIM_PRODUCT.name,
        },
    ),
    versioned=VersioningSpec(
        BASE_VERSIONS.name, CORRECTIONS.name, key="order_id", version="updated_at"
    ),
)

# Reporting schema of the fact table for numbered batches, with business keys in place of surrogate keys.
SALE_COLUMNS = {
    "order_id": "string",
    "date_key": "int",
    **string_columns("customer_id", "product_id"),
    **_MEASURES,
    "source_batch": "int",
}

QUARANTINE = Table(
    "quarantine",
    {
        "quarantine_id": "bigint",
        "run_id": "bigint",
        "source_batch": "string",
        LINE_NO_COL: "bigint",
        **ORDER_BATCHES,
        "reason_code": "string",
    },
    Constraints(
        required=["quarantine_id", "run_id", "reason_code"],
        unique=["quarantine_id"],
        foreign_keys={"run_id": "run_log"},
    ),
)

# Quarantined rows that passed validation in a later run and are therefore excluded from further retries.
RECOVERED = Table(
    "quarantine_recovered",
    {"quarantine_id": "bigint", "run_id": "bigint"},
    Constraints(
        unique=["quarantine_id"],
        foreign_keys={"quarantine_id": QUARANTINE.name, "run_id": "run_log"},
    ),
)

COUNTERS = (
    "rows_read",
    "rows_valid",
    "rows_rejected",
    "rows_duplicated",
    "rows_loaded",
)
RUN_LOG = Table(
    "run_log",
    {
        "run_id": "bigint",
        "batch": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "fact_rows_after": "bigint",
        "quarantine_rows_after": "bigint",
        **dict.fromkeys(COUNTERS, "bigint"),
        "rows_stale": "bigint",
        **string_columns("status", "error_message"),
    },
    Constraints(
        required=["run_id", "batch", "status"],
        unique=["run_id"],
        checks={
            "rows_accounted_for": "rows_read = rows_valid + rows_rejected",
            "valid_accounted_for": "rows_valid = rows_duplicated + rows_loaded + rows_stale",
        },
    ),
)
