"""Estimate distinct order, customer and product counts incrementally, without rereading earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.operators.sketches import build_hll_sketches, running_distinct
from martwright.plans.orders.validation import ID_COLUMNS, trim_ids
from martwright.sources.warehouse import Table, Warehouse

ID_SKETCHES = Table(
    "id_summaries",
    {
        "batch_no": "int",
        "column_name": "string",
        "value_count": "bigint",
        "sketch": "binary",
    },
)


def store_new_batch_sketches(warehouse: Warehouse, orders_df: DataFrame) -> None:
    """Store one HyperLogLog sketch per ID column for each batch that has no sketches yet."""
    if warehouse.row_count(ID_SKETCHES):
        existing_batches = [
            row.batch_no
            for row in warehouse.read(ID_SKETCHES)
            .select("batch_no")
            .distinct()
            .collect()
        ]
        orders_df = orders_df.filter(~col("batch_no").isin(existing_batches))
    warehouse.append(
        ID_SKETCHES, build_hll_sketches(trim_ids(orders_df), ID_COLUMNS, "batch_no")
    )


def estimate_distinct_ids(warehouse: Warehouse) -> DataFrame:
    """Estimate per-batch and cumulative distinct ID counts from the stored sketches."""
    return running_distinct(warehouse.read(ID_SKETCHES), "batch_no")
