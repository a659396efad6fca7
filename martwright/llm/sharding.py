"""Sharding that preserves the corpus's source distribution in every shard, using proportional stratified interleaving.

The rows of each source are ranked in seeded random order. Row ``r`` of ``n`` gets the fraction ``(r + 1/2) / n``, so
sorting by fraction spreads every source evenly and any contiguous range matches the overall distribution. Both sorts
are range-partitioned and operate only on keys, so a large source is split across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from martwright.llm.corpus import (
    ROW_KEY_COL,
    join_decisions_to_docs,
    row_key,
    seeded_shuffle_key,
)
from martwright.operators.numbering import add_row_number, add_row_number_per_key
from martwright.scratch import materialize_with_metrics


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both numbered consecutively from 0.

    Shard sizes differ by at most one row, and some shards are empty if there are fewer rows than shards. A null source
    is its own stratum, and the text is not used. Duplicate rows and rows with a null id are each shuffled
    independently. Ties on fraction are broken by source. The result does not depend on partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key_counts = (
        docs.select(row_key(docs).alias(ROW_KEY_COL), col(source_col).alias("source"))
        .groupBy(ROW_KEY_COL, "source")
        .count()
    )
    copies = key_counts.select(
        ROW_KEY_COL, "source", explode(sequence(lit(1), "count")).alias("copy")
    )
    with_shuffle_key, metrics = materialize_with_metrics(
        copies.withColumn("draw", seeded_shuffle_key(seed, "copy")), rows=count("*")
    )

    ranked = add_row_number_per_key(
        with_shuffle_key,
        ["source"],
        ["draw", ROW_KEY_COL, "copy"],
        "rank",
        "source_rows",
    )
    fractions = ranked.selectExpr(
        ROW_KEY_COL, "source", "(rank - 0.5D) / source_rows AS fraction"
    )
    interleaved = add_row_number(fractions, ["fraction", "source"], "position", start=0)

    total_rows = max(metrics["rows"], 1)
    sharded = interleaved.withColumn(
        "shard", expr(f"position * {num_shards} DIV {total_rows}")
    )
    slot_expr = f"position - (shard * {total_rows} + {num_shards - 1}) DIV {num_shards}"
    return join_decisions_to_docs(
        docs,
        sharded.selectExpr(ROW_KEY_COL, "int(shard) AS shard", f"{slot_expr} AS slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard.

    A shard may be written by multiple tasks. Reading its files in name order yields the rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
