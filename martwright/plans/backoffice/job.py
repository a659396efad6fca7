"""Load one delivery of back-office orders, customers and products, and reconcile the result."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_concurrently
from martwright.plans.backoffice import reports, star
from martwright.plans.backoffice.validation import filter_loadable, rejects
from martwright.scratch import materialize, scratch_scope
from martwright.sources.csv_files import read_csv_feed
from martwright.sources.database import read_database_table
from martwright.sources.exports import export_csv, export_json, new_export_folder
from martwright.sources.feeds import CATALOG_PRODUCTS, CRM_CUSTOMERS, ERP_ORDERS
from martwright.sources.json_files import Layout, read_json_feed
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Load summary: row counts per source and stage, fact table insert stats, reconciliation results and export paths."""

    source_rows: dict[str, int]
    funnel: dict[str, object]
    insertion: star.InsertStats
    reconciliation: dict[str, dict[str, object]]
    exports: dict[str, str]


def run(
    spark: SparkSession,
    source_path: str,
    warehouse_path: str,
    output_path: str,
    *,
    stores: str | None = None,
    json_layout: Layout = "array",
    multiline: bool = True,
) -> LoadResult:
    """Load ``orders.csv``, ``customers.csv`` and ``products.json`` from the folder ``source_path``.

    ``stores`` is the JDBC URL of a database with a ``stores`` table, or the path of a Parquet copy of that table. No
    order refers to a store, so the table is only counted. Exports go to a new subfolder of ``output_path``.
    """
    read_csv = partial(read_csv_feed, spark, multiline=multiline)
    readers = {
        "orders": lambda: read_csv(f"{source_path}/orders.csv", ERP_ORDERS),
        "customers": lambda: read_csv(
            f"{source_path}/customers.csv", CRM_CUSTOMERS, landed=True
        ),
        "products": lambda: read_json_feed(
            spark, f"{source_path}/products.json", CATALOG_PRODUCTS, json_layout
        ),
    }
    if stores:
        readers["stores"] = lambda: _read_stores(spark, stores)
    with scratch_scope(spark):
        sources = dict(zip(readers, run_concurrently(spark, readers.values())))
        return load_delivery(sources, Warehouse(spark, warehouse_path), output_path)


def load_delivery(
    sources: dict[str, DataFrame], warehouse: Warehouse, output_path: str
) -> LoadResult:
    """Upsert the dimensions, insert new sales, and export the rejected rows and reconciliation results."""
    spark = warehouse.spark
    folder = new_export_folder(output_path)
    master_sources = {name: df for name, df in sources.items() if name != "orders"}
    *master_counts, _ = run_concurrently(
        spark,
        [
            *(df.count for df in master_sources.values()),
            lambda: star.load_masters(
                warehouse, sources["customers"], sources["products"]
            ),
        ],
    )

    validated_df = materialize(star.validate_delivery(warehouse, sources["orders"]))
    funnel, rejects_path, insert_stats = run_concurrently(
        spark,
        [
            lambda: reports.build_row_funnel(validated_df).first().asDict(),
            lambda: export_csv(rejects(validated_df), f"{folder}/rejects.csv"),
            lambda: star.insert_sales(warehouse, filter_loadable(validated_df)),
        ],
    )
    source_counts = {
        "orders": funnel["rows_read"],
        **dict(zip(master_sources, master_counts)),
    }
    log.info("Rows per source: %s", source_counts)
    log.info("Rows per stage: %s", funnel)
    warehouse.compact()

    reconciliation_df = materialize(
        star.reconcile_sales(warehouse, filter_loadable(validated_df))
    )
    export_paths = {
        "rejects": rejects_path,
        "reconciliation": export_json(
            reconciliation_df, f"{folder}/reconciliation.json"
        ),
    }
    reconciliation = {row.scope: row.asDict() for row in reconciliation_df.collect()}
    for result in reconciliation.values():
        log.log(
            logging.INFO if result["status"] == "PASS" else logging.WARNING,
            "Reconciliation: %s",
            result,
        )
    return LoadResult(source_counts, funnel, insert_stats, reconciliation, export_paths)


def _read_stores(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith("jdbc:"):
        return read_database_table(spark, location, "stores")
    return spark.read.parquet(location)
