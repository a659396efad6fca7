"""Queries over the ``order_batches``, ``customer_master`` and ``product_master`` feeds.

Queries that report stored state load a temporary warehouse batch by batch. The others compute their result from
the whole feed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from martwright.concurrency import run_concurrently
from martwright.frames import (
    LINE_NO_COL,
    conform_to_schema,
    union_all,
    union_with_label,
)
from martwright.functions.text import trim_text
from martwright.operators import profile, sketches
from martwright.operators.checks import CheckFailed, find_orphans
from martwright.plans.orders import history, id_counts, reports, tables
from martwright.plans.orders.masters import (
    CUSTOMERS,
    PRODUCTS,
    MasterSpec,
    check_data_dictionary,
)
from martwright.plans.orders.recovery import reprocess_quarantine
from martwright.plans.orders.star import OrderStar
from martwright.plans.orders.validation import (
    ID_NULL_MARKER,
    LABEL_MAPPINGS,
    validate_orders,
    trim_ids,
)
from martwright.scratch import new_scratch_path
from martwright.sources.exports import export_csv
from martwright.sources.feeds import read_table, split_deliveries
from martwright.sources.warehouse import Warehouse


def reason_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first of the thirteen validation rules that each order row fails, or null if the row is valid."""
    return _read_validated_orders(spark, folder).select(
        LINE_NO_COL, "batch_no", "reason_code"
    )


def reject_rates_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reject rate per reason code and batch, to detect declining source data quality."""
    return reports.compute_reject_rates(_read_validated_orders(spark, folder))


def unmapped_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment and channel labels that have no mapping, and the batches in which they appeared."""
    return profile.unmapped_labels(
        _read_orders(spark, folder), LABEL_MAPPINGS, "batch_no"
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer or product ID on an order row that appears in no export of its master data."""
    orders_df = _read_orders(spark, folder)

    def find_orphan_keys(master: MasterSpec, raw_df: DataFrame) -> DataFrame:
        normalized_df = orders_df.withColumn(
            master.member, nullif(trim_text(master.member), lit(ID_NULL_MARKER))
        )
        return find_orphans(normalized_df, master.ids(raw_df), master.member).select(
            LINE_NO_COL,
            "batch_no",
            lit(master.member).alias("key_name"),
            col(master.member).alias("key_value"),
        )

    return union_all(
        map(find_orphan_keys, (CUSTOMERS, PRODUCTS), _read_masters(spark, folder))
    )


def check_data_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Count data dictionary violations in the customer and product master data."""
    return check_data_dictionary(*_read_masters(spark, folder))


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers and products that account for at least 1% of the feed, with estimated row counts."""
    return sketches.find_frequent_values(
        trim_ids(_read_orders(spark, folder)), ["customer_id", "product_id"], share=0.01
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct orders, customers and products from one stored sketch for each."""
    warehouse = Warehouse.temporary(spark)
    id_counts.store_new_batch_sketches(warehouse, _read_orders(spark, folder))
    return id_counts.estimate_distinct_ids(warehouse)


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each valid row by its upsert outcome: inserted, updated, or skipped as stale or duplicate."""
    return history.classify_rows(_valid(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each batch changes monthly net sales through new, late-arriving and corrected orders."""
    return history.compute_restatements(_valid(spark, folder))


def segment_channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly sales by customer segment, product category and sales channel."""
    customers_df, products_df = _read_masters(spark, folder)
    dimension_dfs = CUSTOMERS.members(customers_df), PRODUCTS.members(products_df)
    return reports.segment_channel_sales(
        _read_latest_sales(spark, folder), *dimension_dfs
    )


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the current orders of every customer, including customers with no orders."""
    return reports.summarize_customers(
        _read_latest_sales(spark, folder),
        CUSTOMERS.ids(read_table(spark, folder, "customer_master")),
    )


def price_outliers_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loaded orders whose price is outside the interquartile range (IQR) fences for their product."""
    return reports.find_price_outliers(_read_latest_sales(spark, folder))


def dedup_policy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare net sales when orders are deduplicated by keeping the first, last or latest row."""
    return reports.dedup_policy_totals(_valid(spark, folder))


def rounding_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly net sales when rounding the net amount versus rounding the discount."""
    return reports.rounding_differences(_read_latest_sales(spark, folder))


def master_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every customer and product attribute that a later export overwrote, with its old and new value."""
    customers_df, products_df = _read_masters(spark, folder)
    changes_by_table = {
        "customer_master": CUSTOMERS.changes(customers_df),
        "product_master": PRODUCTS.changes(products_df),
    }
    return union_with_label("table_name", changes_by_table)


def scd1_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after upserting all exports. The last is applied twice to show idempotency."""
    warehouse = Warehouse.temporary(spark)
    exports = list(
        split_deliveries(
            read_table(spark, folder, "customer_master"), "export_no"
        ).items()
    )
    for export_no, export_df in exports + exports[-1:]:
        CUSTOMERS.load_export(warehouse, export_df, export_no)
    return warehouse.read(tables.DIM_CUSTOMER).drop("first_export", "change_count")


def keys_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the product dimension after each export. Existing products keep their key; new ones get higher keys."""
    warehouse = Warehouse.temporary(spark)
    snapshots = [warehouse.read(tables.DIM_PRODUCT).withColumn("export_no", lit(0))]
    for export_no, export_df in split_deliveries(
        read_table(spark, folder, "product_master"), "export_no"
    ).items():
        PRODUCTS.load_export(warehouse, export_df, export_no)
        snapshots.append(
            warehouse.read(tables.DIM_PRODUCT).withColumn("export_no", lit(export_no))
        )
    return union_all(snapshots).select(
        "export_no", "product_id", "product_key", *PRODUCTS.attributes
    )


def incremental_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension incrementally from the dates of each batch's upsert candidates, including stale ones."""
    star, batches = _init_star(spark, folder)
    star.load_batches(batches, batches.get)
    return star.warehouse.read(tables.DIM_DATE)


def backfill_out_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored orders after loading batches in reverse order. Older batches never overwrite newer versions."""
    star, batches = _init_star(spark, folder)
    star.load_batches(reversed(batches), batches.get)
    return star.sales()


def run_log_replay(
    spark: SparkSession, folder: str, export_path: str | None = None
) -> DataFrame:
    """Load the first batch twice, then the rest, and return the run log with the fact row count after each run."""
    run_log_df = _load_with_replay(spark, folder).warehouse.read(tables.RUN_LOG)
    export_csv(run_log_df, export_path or new_scratch_path(spark, "run-log"))
    return run_log_df.selectExpr(
        "run_id",
        "CAST(batch AS int) AS batch_no",
        "status",
        *tables.COUNTERS,
        "fact_rows_after",
    )


def quarantine_append(
    spark: SparkSession, folder: str, export_path: str | None = None
) -> DataFrame:
    """Return the quarantine after the ``run_log_replay`` loads. It is an audit trail, so replayed rejects repeat."""
    quarantine_df = _load_with_replay(spark, folder).warehouse.read(tables.QUARANTINE)
    export_csv(quarantine_df, export_path or new_scratch_path(spark, "quarantine"))
    return conform_to_schema(
        quarantine_df, {**tables.QUARANTINE.columns, "source_batch": "int"}
    )


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse KPIs after the ``run_log_replay`` loads."""
    return reports.summarize_kpis(_load_with_replay(spark, folder))


def check_load_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Check every key, foreign key and counter invariant of the stored tables after the ``run_log_replay`` loads."""
    return _load_with_replay(spark, folder).check()


def quarantine_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess orders quarantined when only the first export of each master was loaded, and return their outcomes."""
    masters = _read_masters(spark, folder)
    star, batches = _init_star(
        spark, folder, [_filter_first_export(master) for master in masters]
    )
    star.load_batches(batches, batches.get)
    star.load_masters(*masters)
    return reprocess_quarantine(star)


def _read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_batches")


def _read_masters(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        read_table(spark, folder, "customer_master"),
        read_table(spark, folder, "product_master"),
    ]


def _filter_first_export(master: DataFrame) -> DataFrame:
    return master.filter(col("export_no") == master.agg(F.min("export_no")).first()[0])


def _read_validated_orders(spark: SparkSession, folder: str) -> DataFrame:
    customers_df, products_df = _read_masters(spark, folder)
    return validate_orders(
        _read_orders(spark, folder),
        CUSTOMERS.ids(customers_df),
        PRODUCTS.ids(products_df),
    )


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return _read_validated_orders(spark, folder).filter("reason_code IS NULL")


def _read_latest_sales(spark: SparkSession, folder: str) -> DataFrame:
    return history.get_latest_sales(_valid(spark, folder))


def _init_star(
    spark: SparkSession, folder: str, masters: list[DataFrame] | None = None
) -> tuple[OrderStar, dict[int, DataFrame]]:
    """Return a new star schema with customer and product master data loaded, and the batches to load into it."""
    star = OrderStar(Warehouse.temporary(spark))
    batches, _ = run_concurrently(
        spark,
        [
            lambda: split_deliveries(_read_orders(spark, folder), "batch_no"),
            lambda: star.load_masters(*(masters or _read_masters(spark, folder))),
        ],
    )
    return star, batches


def _load_with_replay(spark: SparkSession, folder: str) -> OrderStar:
    """Load the first batch twice, then the rest, and verify that the replay left the fact table unchanged."""
    star, batches = _init_star(spark, folder)
    runs = star.load_batches([*batches][:1] + [*batches], batches.get)
    if runs and (
        runs[1].rows_loaded or runs[1].fact_rows_after != runs[0].fact_rows_after
    ):
        raise CheckFailed(f"Replaying batch {runs[1].batch} changed the fact")
    return star
