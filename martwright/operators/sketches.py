"""Approximate aggregations using bounded-size sketches, for inputs where exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from martwright.frames import aggregate_entries, quoted

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
HLL_PRECISION = 14

# Tracking this many items keeps the sketch's count error below 0.04% of the total count.
MAX_TRACKED_ITEMS = 10_000


def build_hll_sketches(
    df: DataFrame, columns: Sequence[str], batch_col: str
) -> DataFrame:
    """Return the non-null count and a HyperLogLog ``sketch`` for each batch and column."""
    aggregations = {
        name: {
            "value_count": count(name),
            "sketch": hll_sketch_agg(name, HLL_PRECISION),
        }
        for name in columns
    }
    return aggregate_entries(df, "column_name", aggregations, by=[batch_col])


def running_distinct(sketches_df: DataFrame, batch_col: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts using only the output of ``build_hll_sketches``."""
    running_window = (
        Window.partitionBy("column_name")
        .orderBy(batch_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sketches_df.select(
        batch_col,
        "column_name",
        "value_count",
        hll_sketch_estimate("sketch").alias("batch_distinct"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "running_distinct"
        ),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find the values that make up at least ``share`` of a column's non-null values, in one pass without grouping.

    The threshold is 75% of ``share`` to allow for sketch error: no value above ``share`` is missed, and none below
    half of it is returned.
    """
    if not 0.002 <= share <= 1:
        raise ValueError(
            "The summary is only accurate enough for shares from 0.002 to 1"
        )
    threshold = 0.75 * share
    # At most 1 / threshold values can reach the threshold. Add one because the sketch also counts null as a value.
    top_k = math.ceil(1 / threshold) + 1
    aggregations = {
        name: {
            "value_count": count(name),
            "top": expr(f"approx_top_k({quoted(name)}, {top_k}, {MAX_TRACKED_ITEMS})"),
        }
        for name in columns
    }
    candidates_df = aggregate_entries(df, "column_name", aggregations).select(
        "column_name", inline("top").alias("key_value", "estimated_rows"), "value_count"
    )
    return candidates_df.filter(
        f"key_value IS NOT NULL AND estimated_rows >= {threshold} * value_count"
    )


def approximate_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    by: Sequence[str],
    accuracy: int = 2_000,
) -> DataFrame:
    """Return each group's exact count, min and max, and quantiles with a rank error of at most ``n / accuracy``."""
    estimates = percentile_approx(
        col(column).cast("double"), list(quantiles.values()), accuracy
    )
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("value_count"),
            F.min(column).alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(column).alias("max_value"),
        )
    )
