"""Rebuild the web shop's star schema and its reports from the raw order file."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from martwright.concurrency import run_concurrently
from martwright.operators.refresh import Refresh, publish_if_valid, stage_star_schema
from martwright.plans.webshop import star
from martwright.plans.webshop.cleaning import (
    IS_COMPLETE,
    IS_IN_RANGE,
    fill_customer_identity,
    parse_orders,
    filter_valid_orders,
)
from martwright.plans.webshop.reports import get_report_builders
from martwright.scratch import materialize_with_metrics, scratch_scope
from martwright.sources.csv_files import read_csv_feed
from martwright.sources.feeds import WEB_ORDERS
from martwright.sources.warehouse import StagedWrite, Table, Warehouse

log = logging.getLogger(__name__)


def run(
    spark: SparkSession, input_path: str, warehouse_path: str, *, multiline: bool = True
) -> Refresh:
    """Rebuild the warehouse from the CSV order feed at ``input_path``."""
    with scratch_scope(spark):
        raw = read_csv_feed(
            spark, input_path, WEB_ORDERS, multiline=multiline, landed=True
        )
        return refresh_star(raw, Warehouse(spark, warehouse_path))


def refresh_star(raw: DataFrame, warehouse: Warehouse) -> Refresh:
    """Build the star schema from raw orders and replace the stored tables and reports if it passes validation."""
    spark = warehouse.spark
    orders, counts = _parse_and_count(raw)
    log.info("Web orders: %s", counts)

    valid_orders = filter_valid_orders(orders)
    sales = filter_valid_orders(fill_customer_identity(orders))
    dim_customer, dim_product = run_concurrently(
        spark,
        [
            lambda: star.build_dim_customer(sales),
            lambda: star.build_dim_product(valid_orders),
        ],
    )
    staged_writes = stage_star_schema(
        warehouse,
        {
            star.DIM_CUSTOMER: dim_customer,
            star.DIM_PRODUCT: dim_product,
            star.DIM_DATE: star.build_dim_date(valid_orders),
            star.FACT_SALES: star.build_fact(sales, dim_customer, dim_product),
        },
    )
    violations = publish_if_valid(warehouse, staged_writes)
    if not violations:
        refresh_reports(warehouse)
    return Refresh(
        warehouse.read_staged(staged_writes[star.FACT_SALES]), counts, violations
    )


def refresh_reports(warehouse: Warehouse) -> None:
    """Rebuild the customer, category and monthly reports from the stored star schema and publish them alongside it."""
    report_builders = get_report_builders(warehouse)

    def stage_report(table: Table) -> StagedWrite:
        return warehouse.stage(table, report_builders[table]())

    warehouse.publish(
        replace=run_concurrently(
            warehouse.spark, (partial(stage_report, table) for table in report_builders)
        )
    )


def _parse_and_count(raw: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    metric_exprs = {
        "kept": count("*"),
        "complete": count_if(expr(IS_COMPLETE)),
        "usable": count_if(expr(IS_COMPLETE) & expr(IS_IN_RANGE)),
    }
    rows_read, (orders, metrics) = run_concurrently(
        raw.sparkSession,
        [
            raw.count,
            lambda: materialize_with_metrics(parse_orders(raw), **metric_exprs),
        ],
    )
    return orders, {
        "rows_read": rows_read,
        "rows_repeated": rows_read - metrics["kept"],
        "rows_incomplete": metrics["kept"] - metrics["complete"],
        "rows_out_of_range": metrics["complete"] - metrics["usable"],
        "rows_dropped": metrics["kept"] - metrics["usable"],
        "rows_clean": metrics["usable"],
    }
