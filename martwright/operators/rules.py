"""Row validation with ordered rules, and quality flags for invalid rows that are kept. Flags are never null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from martwright.frames import as_column
from martwright.functions.text import UNKNOWN, map_labels, fill_null

# A boolean Column or a SQL expression string.
Condition = Column | str


def is_satisfied(condition: Condition) -> Column:
    """Return true where the condition is true, and false where it is false or null."""
    return (expr(condition) if isinstance(condition, str) else condition).eqNullSafe(
        True
    )


def first_failing_rule(rules: Mapping[str, Condition]) -> Column:
    """Return the name of the first rule that a row fails, or null for a valid row."""
    reason = when(lit(False), lit(None).cast("string"))
    for name, condition in rules.items():
        reason = reason.when(~is_satisfied(condition), name)
    return reason


def split_rejects(df: DataFrame, reason_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and rejected rows, where a non-null ``reason_col`` marks a reject."""
    return df.filter(col(reason_col).isNull()).drop(reason_col), df.filter(
        col(reason_col).isNotNull()
    )


def out_of_range(
    value: Column | str, lower_bound: object, upper_bound: object
) -> Column:
    """Return whether a value is null or outside an inclusive range."""
    return ~is_satisfied(as_column(value).between(lower_bound, upper_bound))


def exceeds_tolerance(difference: Column | str, tolerance: object) -> Column:
    """Return whether the absolute difference exceeds the tolerance. A null difference gives false."""
    return is_satisfied(F.abs(difference) > tolerance)


def standardize_and_flag_labels(
    df: DataFrame, column: str, vocabulary: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Map a column to its standard labels, keeping ``<column>_raw`` and flagging ``<column>_was_invalid``."""
    mapped_df = df.withColumns(
        {f"{column}_raw": col(column), column: map_labels(column, vocabulary)}
    )
    return mapped_df.withColumns(
        {
            column: fill_null(column, UNKNOWN),
            f"{column}_was_invalid": col(column).isNull(),
        }
    )
