"""Streaming deduplication of point-of-sale logs. Each sale is written exactly once, however late duplicates arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.lookups import bloom_prefilter, without_match
from martwright.plans.stores.cleaning import first_sales
from martwright.scratch import materialize
from martwright.sources.feeds import POSITION_SCHEMA, STORE_LOGS
from martwright.sources.warehouse import Table, Warehouse
from martwright.streaming.deliveries import (
    Delivery,
    FileFormat,
    Inbox,
    for_each_delivery,
)

LOG_PREFIX = "till_log_"

UNIQUE_SALES = Table("unique_sales", POSITION_SCHEMA | STORE_LOGS)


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
    """Append the sales from each arriving ``till_log_<label>.csv``, keeping the first occurrence of each ``sale_id``.

    The target table serves as the deduplication state. Spark's streaming ``dropDuplicates`` would store a second copy
    of every ID indefinitely, and would keep an arbitrary row when a sale is duplicated within one delivery.
    """
    warehouse = Warehouse(spark, warehouse_path)

    def append_new_sales(delivery: Delivery) -> None:
        sales_df = materialize(first_sales(delivery.rows))
        existing_ids_df = bloom_prefilter(
            warehouse.read(UNIQUE_SALES).select("sale_id"), sales_df, "sale_id"
        )
        warehouse.append(
            UNIQUE_SALES,
            without_match(sales_df, existing_ids_df, ["sale_id"]),
            delivery.token,
        )

    inbox = Inbox(input_path, LOG_PREFIX, STORE_LOGS, file_format, multiline)
    return for_each_delivery(
        inbox, warehouse, progress_path, append_new_sales, poll_interval
    )
