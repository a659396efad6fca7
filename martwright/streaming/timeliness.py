"""Streaming metrics on transaction load latency, per load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.audit.cleaning import resolve_order_dates
from martwright.sources.feeds import AUDIT_TRANSACTIONS
from martwright.sources.warehouse import Table, Warehouse
from martwright.streaming.deliveries import (
    Delivery,
    FileFormat,
    Inbox,
    for_each_delivery,
)

TRANSACTIONS_PREFIX = "transactions_"

_COUNT_COLUMNS = ("row_count", "late_count", "negative_count", "imputed_count")
LOAD_DAYS = Table(
    "load_days",
    {
        "load_date": "date",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "max_delay_hours": "double",
    },
)


def run(
    spark: SparkSession,
    input_path: str,
    warehouse_path: str,
    progress_path: str,
    *,
    file_format: FileFormat = "csv",
    multiline: bool = True,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Update the daily load metrics from each ``transactions_<label>.csv``. Files may arrive in any order.

    The target table has one row per load date. A delivery's metrics are merged in the same commit that records the
    delivery, so a restart never double-counts.
    """
    warehouse = Warehouse(spark, warehouse_path)

    def merge_metrics(delivery: Delivery) -> None:
        by_load_date = (
            warehouse.read(LOAD_DAYS)
            .unionByName(aggregate_daily_load_metrics(delivery.rows))
            .groupBy("load_date")
        )
        agg_exprs = [
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("max_delay_hours").alias("max_delay_hours"),
        ]
        warehouse.replace(LOAD_DAYS, by_load_date.agg(*agg_exprs), delivery.token)

    inbox = Inbox(
        input_path, TRANSACTIONS_PREFIX, AUDIT_TRANSACTIONS, file_format, multiline
    )
    return for_each_delivery(
        inbox, warehouse, progress_path, merge_metrics, poll_interval
    )


def aggregate_daily_load_metrics(transactions_df: DataFrame) -> DataFrame:
    """Count late loads, negative delays and imputed order dates per load date, for a batch or streaming DataFrame."""
    resolved_df = resolve_order_dates(
        transactions_df.filter("load_timestamp IS NOT NULL")
    )
    return resolved_df.groupBy(
        col("load_timestamp").cast("date").alias("load_date")
    ).agg(
        count("*").alias("row_count"),
        count_if("late_load").alias("late_count"),
        count_if(col("load_delay_hours") < 0).alias("negative_count"),
        count_if("order_date_was_imputed").alias("imputed_count"),
        F.max("load_delay_hours").alias("max_delay_hours"),
    )
