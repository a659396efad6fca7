"""Streaming upserts into the customer dimension from customer master exports."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.orders.masters import CUSTOMERS
from martwright.sources.feeds import CUSTOMER_MASTER, parse_label_number
from martwright.sources.warehouse import Warehouse
from martwright.streaming.deliveries import (
    Delivery,
    FileFormat,
    Inbox,
    for_each_delivery,
)

EXPORT_PREFIX = "customers_"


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
    """Upsert each ``customers_<export number>.csv`` that arrives in ``input_path`` into the customer dimension.

    The dimension records which export inserted each customer and how many later exports changed that customer's data.
    """
    warehouse = Warehouse(spark, warehouse_path)

    def upsert_customers(delivery: Delivery) -> None:
        CUSTOMERS.load_export(
            warehouse, delivery.rows, parse_label_number(delivery.label), delivery.token
        )

    inbox = Inbox(input_path, EXPORT_PREFIX, CUSTOMER_MASTER, file_format, multiline)
    return for_each_delivery(
        inbox, warehouse, progress_path, upsert_customers, poll_interval
    )
