"""Distributed row numbers and running totals over a whole table.

An unpartitioned window would run in a single task. Instead, the table is range-partitioned and sorted. Each partition
is numbered independently and offset by the size of the preceding partitions, so only one value per partition is
collected. Spark resamples range boundaries for every query, so the partitions are materialized to a scratch table.
This keeps the numbers stable across repeated reads and executor loss.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from martwright.frames import ROW_ID_BITS, nested_literal
from martwright.operators.dedup import SortOrder
from martwright.operators.lookups import lookup
from martwright.scratch import materialize_with_metrics

_PARTITION_ID_COL = "_slice"


def add_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers from ``start``. ``order_by`` must not have ties."""
    local_index = monotonically_increasing_id().bitwiseAND(2**ROW_ID_BITS - 1)
    partitioned = _range_partition_and_sort(df, order_by).withColumn(
        output_col, local_index
    )
    materialized, partition_offset, _ = _materialize_with_offsets(partitioned, lit(1))
    return materialized.select(
        (partition_offset + col(output_col) + start).alias(output_col), *df.columns
    )


def add_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    count_col: str,
) -> DataFrame:
    """Number each key's rows from 1 and add its row count as ``count_col``. A key may span any number of tasks."""
    numbered = add_row_number(df, [*keys, *order_by], output_col)
    key_stats = numbered.groupBy(*keys).agg(
        F.min(output_col).alias("_first"), count("*").alias(count_col)
    )
    return (
        lookup(numbered, key_stats, keys)
        .withColumn(output_col, col(output_col) - col("_first") + 1)
        .drop("_first")
    )


def running_total(
    df: DataFrame, order_by: SortOrder, weight_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add the cumulative sum of the integer ``weight_col``, excluding the current row. Also return the grand total."""
    materialized, partition_offset, total = _materialize_with_offsets(
        _range_partition_and_sort(df, order_by), col(weight_col)
    )
    window = (
        Window.partitionBy(_PARTITION_ID_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_sum = partition_offset + F.sum(weight_col).over(window) - col(weight_col)
    return (
        materialized.withColumn(output_col, preceding_sum).drop(_PARTITION_ID_COL),
        total,
    )


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PARTITION_ID_COL, spark_partition_id())
    )


def _materialize_with_offsets(
    partitioned: DataFrame, weight: Column
) -> tuple[DataFrame, Column, int]:
    """Return the materialized DataFrame, each row's offset (the weight of earlier partitions) and the total weight."""
    materialized, metrics = materialize_with_metrics(
        partitioned, last=F.max(_PARTITION_ID_COL), total=F.sum(weight)
    )
    max_partition_id = metrics["last"] or 0
    weights: Mapping[int, int] = (
        dict(materialized.groupBy(_PARTITION_ID_COL).agg(F.sum(weight)).collect())
        if max_partition_id
        else {}
    )
    offsets = list(
        accumulate(
            (weights.get(partition_id, 0) for partition_id in range(max_partition_id)),
            initial=0,
        )
    )
    partition_offset = nested_literal(offsets, "array<bigint>")[col(_PARTITION_ID_COL)]
    return materialized, partition_offset, metrics["total"] or 0
