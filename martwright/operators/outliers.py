"""Outliers by Tukey's rule: values more than 1.5 interquartile ranges beyond a quartile. A fence itself is inside."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from martwright.frames import as_column, create_literal_df
from martwright.operators.lookups import lookup
from martwright.operators.quantiles import QUARTILES, exact_quantiles, rank_values
from martwright.operators.rules import is_satisfied, out_of_range
from martwright.scratch import materialize, materialize_with_metrics

FENCE_FACTOR = Decimal("1.5")

_TRIM_COLUMNS = {
    "round_no": "int",
    "value_count": "bigint",
    "lower_fence": "double",
    "upper_fence": "double",
    "removed_count": "bigint",
}


@dataclass(frozen=True)
class Fences:
    """The quartiles and fences of one column as typed literals, which are null if it has no values."""

    q1: Column
    q2: Column
    q3: Column
    lower: Column
    upper: Column

    @classmethod
    def of(cls, quartiles: DataFrame) -> Fences:
        """Collect the fences that follow from one row of quartiles."""
        figures = with_fences(quartiles).select(
            *QUARTILES, "lower_fence", "upper_fence"
        )
        (row,) = figures.collect()
        return cls(
            *(lit(value).cast(kind) for value, (_, kind) in zip(row, figures.dtypes))
        )

    def excludes(self, value: Column | str) -> Column:
        """Whether a value is known and strictly outside."""
        return is_satisfied(~as_column(value).between(self.lower, self.upper))


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` to rows with ``q1`` and ``q3``."""
    reach = (col("q3") - col("q1")) * lit(FENCE_FACTOR)
    return quartiles.withColumns(
        {"lower_fence": col("q1") - reach, "upper_fence": col("q3") + reach}
    )


def exact_fences(rows: DataFrame, column: str) -> Fences:
    """The fences from exact, interpolated quartiles."""
    return Fences.of(exact_quantiles(rows, column))


def approximate_fences(rows: DataFrame, column: str, accuracy: int = 10_000) -> Fences:
    """The fences from one pass in bounded memory. Each quartile is off by at most ``n / accuracy`` ranks."""
    estimates = percentile_approx(
        col(column).cast("double"), list(QUARTILES.values()), accuracy
    )
    return Fences.of(
        rows.agg(
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES))
        )
    )


def cap_outliers(
    rows: DataFrame, column: str, fences: Fences, exempt: Column, flag: str
) -> DataFrame:
    """Clamp a column to the fences, except on ``exempt`` rows, and keep it as ``<column>_before_capping``.

    ``flag`` marks the values that were outside or missing. A missing value stays missing.
    """
    value = col(column)
    checked = ~is_satisfied(exempt)
    capped = (
        when(checked & (value < fences.lower), fences.lower)
        .when(checked & (value > fences.upper), fences.upper)
        .otherwise(value)
    )
    flagged = checked & out_of_range(value, fences.lower, fences.upper)
    return rows.withColumns(
        {column: capped, flag: flagged, f"{column}_before_capping": value}
    )


def outliers_by_group(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """The rows outside the fences of their own group, with those fences and the ``side``, low or high."""
    fences = with_fences(exact_quantiles(rows, column, by=by)).select(
        *by, "lower_fence", "upper_fence"
    )
    value = col(column)
    side = when(value < col("lower_fence"), "low").when(
        value > col("upper_fence"), "high"
    )
    return (
        lookup(rows, materialize(fences), by)
        .withColumn("side", side)
        .filter("side IS NOT NULL")
    )


def boxplot_stats(rows: DataFrame, column: str) -> DataFrame:
    """The figures of a box plot in one row. The whiskers end at the outermost values within the fences."""
    fences = exact_fences(rows, column)
    inside = when(~fences.excludes(column), col(column))
    figures = {
        "q1": fences.q1,
        "q2": fences.q2,
        "q3": fences.q3,
        "whisker_low": least(F.min(inside), fences.q1),
        "whisker_high": greatest(F.max(inside), fences.q3),
    }
    return rows.agg(
        count(column).alias("value_count"),
        *(figure.cast("double").alias(name) for name, figure in figures.items()),
        count_if(fences.excludes(column)).alias("outlier_count"),
    )


def trim_outliers(rows: DataFrame, column: str) -> DataFrame:
    """Remove outliers and recompute the fences until none is left. One row per pass over a decimal or integer column.

    The data is read and ranked once. What remains is always one range of ranks, so a pass only looks up the values
    at its quartiles and counts the tails, and Parquet statistics skip the rest of the sorted table.
    """
    ranked, measured = materialize_with_metrics(
        rank_values(rows, column), values=F.sum("frequency")
    )
    start, end = 0, measured["values"] or 0
    passes = []
    while start < end:
        q1, q3 = _interpolate_at_ranks(
            ranked,
            [start + (end - start - 1) * Decimal(share) for share in ("0.25", "0.75")],
        )
        lower = q1 - FENCE_FACTOR * (q3 - q1)
        upper = q3 + FENCE_FACTOR * (q3 - q1)
        below, above = _count_tail_values(
            ranked.filter(col("first_rank").between(start, end - 1)), lower, upper
        )
        passes.append(
            (len(passes) + 1, end - start, float(lower), float(upper), below + above)
        )
        if not below and not above:
            break
        start, end = start + below, end - above
    return create_literal_df(rows.sparkSession, _TRIM_COLUMNS, passes)


def _interpolate_at_ranks(ranked: DataFrame, ranks: Sequence[Decimal]) -> list[Decimal]:
    """The interpolated values at fractional ranks. At most two rows per rank are collected."""
    whole_ranks = {side(rank) for rank in ranks for side in (math.floor, math.ceil)}
    wanted = " OR ".join(
        f"(first_rank <= {rank} AND {rank} < first_rank + frequency)"
        for rank in whole_ranks
    )
    found = ranked.filter(wanted).collect()
    at = {
        rank: row.value
        for row in found
        for rank in whole_ranks
        if 0 <= rank - row.first_rank < row.frequency
    }
    return [
        at[math.floor(rank)] + (at[math.ceil(rank)] - at[math.floor(rank)]) * (rank % 1)
        for rank in ranks
    ]


def _count_tail_values(
    ranked: DataFrame, lower: Decimal, upper: Decimal
) -> tuple[int, int]:
    below = col("value") < lit(lower)
    above = col("value") > lit(upper)
    sizes = dict(ranked.filter(below | above).groupBy(below).sum("frequency").collect())
    return sizes.get(True, 0), sizes.get(False, 0)
