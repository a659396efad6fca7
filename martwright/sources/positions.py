"""Recover the order of records in text files, which Spark reads in no particular order.

Each file block is read sequentially by one task, which assigns consecutive IDs to its records. The records are
materialized in a scratch table, so the IDs are stable and the text is parsed only once. Each block's IDs are then
offset by the number of preceding records. The records are never sorted.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from martwright.frames import LINE_NO_COL, ROW_ID_BITS, nested_literal, quoted
from martwright.operators.numbering import running_total
from martwright.scratch import materialize, materialize_with_metrics

FILE = "_file"
BLOCK = "_block"
RECORD_ID = "_id"

# Up to this many blocks, offsets are inlined in the plan as a literal. Above it, they are joined from a table.
MAX_INLINE_BLOCKS = 2_000

# The offset table holds two numbers per block. It is broadcast up to this many rows, about 250 TB of input text.
MAX_BROADCAST_BLOCKS = 2_000_000


def add_source_metadata(df: DataFrame) -> DataFrame:
    """Add each record's file path, block start, and an ID that increases within the block. ``df`` must be a file scan."""
    with_metadata = df.selectExpr(
        "*", f"_metadata.file_path AS {FILE}", f"_metadata.file_block_start AS {BLOCK}"
    )
    return with_metadata.withColumn(RECORD_ID, monotonically_increasing_id())


def number_records(df: DataFrame, name: str = LINE_NO_COL) -> DataFrame:
    """Number the records of a file scan 1..N, ordered by file name and then by position in the file."""
    partition_id = shiftright(RECORD_ID, ROW_ID_BITS).cast("int")
    staged_df = materialize(add_source_metadata(df)).withColumns(
        {"_task": partition_id, "_key": xxhash64(FILE, BLOCK)}
    )
    blocks = staged_df.groupBy(FILE, BLOCK, "_task", "_key").agg(
        F.min(RECORD_ID).alias("_first"), count("*").alias("_size")
    )
    first_blocks = blocks.orderBy(FILE, BLOCK).take(MAX_INLINE_BLOCKS + 1)
    if len(first_blocks) <= MAX_INLINE_BLOCKS:
        with_offsets = staged_df.withColumn(
            "_shift", _build_inline_offset(first_blocks)
        )
    else:
        with_offsets = staged_df.join(_build_offset_table(blocks), "_key")
    return with_offsets.select(
        (col(RECORD_ID) + col("_shift")).alias(name), *map(quoted, df.columns)
    )


def _build_inline_offset(blocks: list[Row]) -> Column:
    offsets, next_line_no = defaultdict(dict), 1
    for *_, partition_id, block_key, first_id, record_count in blocks:
        offsets[partition_id][block_key] = next_line_no - first_id
        next_line_no += record_count
    offsets_by_partition = nested_literal(
        [offsets[i] for i in range(max(offsets, default=0) + 1)],
        "array<map<string,bigint>>",
    )
    return get(offsets_by_partition, "_task")[col("_key").cast("string")]


def _build_offset_table(blocks: DataFrame) -> DataFrame:
    with_running_total, _ = running_total(blocks, [FILE, BLOCK], "_size", "_before")
    offsets, metric_values = materialize_with_metrics(
        with_running_total.selectExpr("_key", "_before + 1 - _first AS _shift"),
        blocks=count("*"),
    )
    return (
        broadcast(offsets)
        if metric_values["blocks"] <= MAX_BROADCAST_BLOCKS
        else offsets
    )
