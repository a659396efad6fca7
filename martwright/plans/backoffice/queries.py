"""Queries over the ``erp_orders``, ``crm_customers`` and ``catalog_products`` feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.concurrency import run_concurrently
from martwright.frames import (
    LINE_NO_COL,
    create_literal_df,
    create_empty_df,
    union_with_label,
)
from martwright.functions.numbers import AMOUNT_TYPE
from martwright.functions.text import trim_text
from martwright.operators import checks
from martwright.operators.lookups import with_match
from martwright.plans.backoffice import reports, star
from martwright.plans.backoffice.categories import fill_categories
from martwright.plans.backoffice.masters import clean_customers, clean_products
from martwright.plans.backoffice.validation import (
    ID_COLUMNS,
    deduplicate_orders_with_counts,
    deduplicate_orders,
    validate_orders,
    filter_loadable,
    rejects,
    trim_ids,
    parse_values,
    build_unvalidated_sales,
)
from martwright.scratch import materialize, new_scratch_path
from martwright.sources.exports import export_csv, export_json
from martwright.sources.feeds import read_table, split_deliveries
from martwright.sources.warehouse import Warehouse

_ATTEMPT_COUNTS = ("rows_invalid", "rows_present", "rows_orphaned", "rows_new")
_ATTEMPT_COLUMNS = {
    "export_no": "int",
    "attempt_no": "int",
    **dict.fromkeys(_ATTEMPT_COUNTS, "bigint"),
    "published": "boolean",
    "stored_rows": "bigint",
    "stored_sales": AMOUNT_TYPE,
}


def clean_customer_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer, with English, Thai and abbreviated province names standardised."""
    return clean_customers(read_table(spark, folder, "crm_customers"))


def clean_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return one flattened row per product, with a numeric price and a category."""
    return clean_products(read_table(spark, folder, "catalog_products"))


def learned_category_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's known and predicted category, imputing missing categories with the prediction."""
    return fill_categories(clean_product_catalog(spark, folder))


def order_rejects(
    spark: SparkSession, folder: str, export_path: str | None = None
) -> DataFrame:
    """Return rejected orders with their reject reasons and export them as CSV, by default to a scratch path."""
    rejects_df = materialize(
        rejects(
            _validate_against_masters(
                spark, folder, deduplicate_orders(_read_orders(spark, folder))
            )
        )
    )
    export_csv(rejects_df, export_path or new_scratch_path(spark, "rejects"))
    return rejects_df


def row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count order rows by outcome and sum the sales amount of the loaded orders."""
    return reports.build_row_funnel(
        _validate_against_masters(
            spark, folder, deduplicate_orders_with_counts(_read_orders(spark, folder))
        )
    )


def enrich_with_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich sales with customer and product attributes and amounts. Orphans are kept; match flags show which lookup failed."""
    customers, products = run_concurrently(
        spark,
        [
            lambda: materialize(clean_customer_list(spark, folder)),
            lambda: materialize(clean_product_catalog(spark, folder)),
        ],
    )
    checks.require_unique_keys(
        {"customers": (customers, "customer_id"), "products": (products, "product_id")}
    )
    validated_df = validate_orders(
        deduplicate_orders(_read_orders(spark, folder)), customers, products
    )
    return validated_df.filter("outcome IN ('loaded', 'orphaned')").select(
        *ID_COLUMNS,
        "customer_matched",
        col("name").alias("customer_name"),
        "province",
        "email",
        "product_matched",
        "product_name",
        "category",
        col("price").alias("product_price"),
        "gross_amount",
        "discount_amount",
        "sales_amount",
    )


def hidden_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales lost because deduplication keeps an unloadable first row and drops a valid later one."""
    return reports.hidden_valid_orders(
        _validate_against_masters(spark, folder, trim_ids(_read_orders(spark, folder)))
    )


def sales_by_province_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate loaded sales by standardised customer province and product category."""
    return reports.sales_by_province_category(
        filter_loadable(
            _validate_against_masters(
                spark, folder, deduplicate_orders(_read_orders(spark, folder))
            )
        )
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each fact table constraint that would occur if orders were loaded unfiltered."""
    staged_df = parse_values(
        _read_orders(spark, folder).withColumns(
            {name: trim_text(name) for name in ID_COLUMNS}
        )
    )
    return checks.check_constraints(staged_df, star.ORDER_CONSTRAINTS)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load each export and return the insert-only fact table. The last export is reloaded to verify idempotency."""
    warehouse, exports = _init_warehouse(spark, folder)

    def load_export(export_no: int) -> star.InsertStats:
        return star.insert_sales(
            warehouse,
            _materialize_valid_sales(warehouse, exports[export_no]),
            export_no,
        )

    for export_no in exports:
        load_export(export_no)
    if exports and load_export(max(exports)).rows_inserted:
        raise checks.CheckFailed("Loading an export again added rows to the fact")
    return warehouse.read(star.FACT_SALES)


def guarded_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the fact table's constraints handle loads that bypass validation.

    Each export is attempted twice: first with all unvalidated sales, then without those that reference unknown customers
    or products. Each attempt reports its row counts, whether it was published, and the resulting fact table totals.
    """
    warehouse, exports = _init_warehouse(spark, folder)
    attempts = []
    for export_no, orders in exports.items():
        sales = materialize(
            build_unvalidated_sales(deduplicate_orders(orders)).select(
                LINE_NO_COL, *star.SALE_COLUMNS
            )
        )
        matched_df = with_match(
            sales, warehouse.read(star.DIM_CUSTOMER), ["customer_id"]
        )
        matched_df = with_match(
            matched_df, warehouse.read(star.DIM_PRODUCT), ["product_id"]
        )
        for attempt_no, incoming_df in enumerate([sales, matched_df], start=1):
            insert_stats = star.insert_sales(warehouse, incoming_df, export_no)
            fact_totals = (
                warehouse.read(star.FACT_SALES)
                .selectExpr("count(*)", "coalesce(sum(sales_amount), 0)")
                .first()
            )
            counts = (getattr(insert_stats, name) for name in _ATTEMPT_COUNTS)
            attempts.append(
                (export_no, attempt_no, *counts, insert_stats.published, *fact_totals)
            )
    return create_literal_df(spark, _ATTEMPT_COLUMNS, attempts)


def reconcile(
    spark: SparkSession, folder: str, export_path: str | None = None
) -> DataFrame:
    """Reconcile the source with the warehouse after loading each export. The results are also exported as JSON."""
    warehouse, exports = _init_warehouse(spark, folder)
    results = {}
    for export_no, orders in exports.items():
        sales = _materialize_valid_sales(warehouse, orders)
        star.insert_sales(warehouse, sales, export_no)
        results[export_no] = star.reconcile_sales(warehouse, sales)
    results = results or {
        0: star.reconcile_sales(
            warehouse, create_empty_df(spark, star.SALE_COLUMNS)
        ).filter("false")
    }
    reconciliation_df = materialize(union_with_label("export_no", results))
    export_json(
        reconciliation_df, export_path or new_scratch_path(spark, "reconciliation")
    )
    return reconciliation_df


def reconcile_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Explain reconciliation failures by listing loaded orders that have since changed amount or become unloadable."""
    return reports.find_orders_changed_since_load(
        _validate_against_masters(
            spark,
            folder,
            deduplicate_orders(_read_orders(spark, folder), ["export_no"]),
        )
    )


def _read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "erp_orders")


def _validate_against_masters(
    spark: SparkSession, folder: str, orders: DataFrame
) -> DataFrame:
    return validate_orders(
        orders, clean_customer_list(spark, folder), clean_product_catalog(spark, folder)
    )


def _materialize_valid_sales(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    return materialize(
        filter_loadable(star.validate_delivery(warehouse, orders)).select(
            LINE_NO_COL, *star.SALE_COLUMNS
        )
    )


def _init_warehouse(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, dict[int, DataFrame]]:
    """Return a temporary warehouse with both dimensions loaded, and the orders split by export number."""
    warehouse = Warehouse.temporary(spark)
    masters = read_table(spark, folder, "crm_customers"), read_table(
        spark, folder, "catalog_products"
    )
    exports, _ = run_concurrently(
        spark,
        [
            lambda: split_deliveries(_read_orders(spark, folder), "export_no"),
            lambda: star.load_masters(warehouse, *masters),
        ],
    )
    return warehouse, exports
