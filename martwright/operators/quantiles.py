"""Distributed exact quantiles.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module instead counts each
value, computes a distributed cumulative sum of the counts in sorted order, and selects the values at the target ranks.
Quantiles of decimal columns stay decimals, so they can be compared with the data without rounding error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from martwright.operators.lookups import lookup
from martwright.operators.numbering import running_total

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def rank_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the distribution of a column's non-null values within each ``by`` group.

    Return one row per distinct ``value``, with its ``frequency``, the zero-based ``first_rank`` of its first
    occurrence in sorted order, and the group's ``value_count``.
    """
    values = df.select(*by, col(column).alias("value")).filter("value IS NOT NULL")
    counts = values.groupBy(*by, "value").agg(count("*").alias("frequency"))
    ranked, total = running_total(counts, [*by, "value"], "frequency", "first_rank")
    if not by:
        return ranked.withColumn("value_count", lit(total).cast("bigint"))
    group_stats = ranked.groupBy(*by).agg(
        F.min("first_rank").alias("_start"), F.sum("frequency").alias("value_count")
    )
    return (
        lookup(ranked, group_stats, by)
        .withColumn("first_rank", expr("first_rank - _start"))
        .drop("_start")
    )


def quantiles_from_ranks(
    ranked: DataFrame, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_count`` and the named quantiles of ``rank_values`` output, interpolated at rank ``(n - 1) * p``."""
    return ranked.groupBy(*by).agg(
        coalesce(F.max("value_count"), lit(0)).alias("value_count"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return a column's ``value_count`` and named quantiles: one row per group with values, or one row if ungrouped."""
    return quantiles_from_ranks(rank_values(df, column, by), quantiles, by)


def _interpolate_quantile(probability: float) -> Column:
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {probability}")
    rank = f"((value_count - 1) * {Decimal(str(probability)):f}BD)"
    lower, upper = (
        f"max(CASE WHEN {round_fn}({rank}) BETWEEN first_rank AND first_rank + frequency - 1 THEN value END)"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({rank} % 1)")
