"""Rebuild the store sales star schema from the raw point-of-sale (POS) log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from martwright.concurrency import run_concurrently
from martwright.operators.refresh import Refresh, validate_and_refresh
from martwright.plans.stores import cleaning, star
from martwright.scratch import materialize, materialize_with_metrics
from martwright.sources.csv_files import read_csv_feed
from martwright.sources.feeds import STORE_LOGS
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run(
    spark: SparkSession, input_path: str, warehouse_path: str, *, multiline: bool = True
) -> Refresh:
    """Rebuild the warehouse from the CSV POS log at ``input_path``."""
    raw = read_csv_feed(spark, input_path, STORE_LOGS, multiline=multiline)
    return refresh_star(raw, Warehouse(spark, warehouse_path))


def refresh_star(raw: DataFrame, warehouse: Warehouse) -> Refresh:
    """Build the star schema from the raw log and replace the stored tables if it passes validation."""
    priced_df = cleaning.add_total_amount(cleaning.deduplicate_sales_with_counts(raw))
    normalized_df, metrics = materialize_with_metrics(
        cleaning.normalize_labels(
            priced_df, cleaning.PRODUCT_COLUMNS + cleaning.LOCATION_COLUMNS
        ),
        read=coalesce(F.sum("copies"), lit(0)),
        kept=count("*"),
        dated=count("sale_date"),
    )
    sales = cleaning.fill_regions(normalized_df.drop("copies"))
    keyed_sales, dim_location, dim_product, dim_date = run_concurrently(
        warehouse.spark,
        [
            lambda: star.assign_sale_keys(sales),
            lambda: star.build_dim_location(sales),
            lambda: star.build_dim_product(normalized_df),
            lambda: materialize(star.build_dim_date(normalized_df)),
        ],
    )
    fact = star.build_fact(keyed_sales, dim_location, dim_product)

    rows_read, rows_unique, rows_with_date = (
        metrics[name] for name in ("read", "kept", "dated")
    )
    counts = {
        "rows_read": rows_read,
        "rows_repeated": rows_read - rows_unique,
        "rows_undated": rows_unique - rows_with_date,
    }
    log.info("Till log: %s", counts)
    if rows_unique > rows_with_date:
        log.warning(
            "%d sales have no readable date and will have a null date key",
            rows_unique - rows_with_date,
        )

    table_dfs = {
        star.DIM_LOCATION: dim_location,
        star.DIM_PRODUCT: dim_product,
        star.DIM_DATE: dim_date,
        star.FACT_SALES: fact,
    }
    return Refresh(fact, counts, validate_and_refresh(warehouse, table_dfs))
