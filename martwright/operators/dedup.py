"""Deduplication and top-N selection with an explicit sort order.

The ranking windows are filtered on their rank, so Spark pushes the limit into each map task before the shuffle.
Even a heavily skewed key therefore shuffles only its top rows from each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from martwright.frames import LINE_NO_COL, quoted

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, ranked from 1. Null keys compare equal."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder = (LINE_NO_COL,)
) -> DataFrame:
    """Keep the first row per key. Unlike ``dropDuplicates``, the result does not depend on partitioning."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_first_with_count(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Keep the first row per key and add the key's row count as ``count_col``, avoiding a second scan."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), LINE_NO_COL).alias("_first"),
        count("*").alias(count_col),
    )
    return first_rows.select(*keys, "_first.*", count_col)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (LINE_NO_COL,)
) -> DataFrame:
    """Keep the last row per key."""
    return keep_first(df, keys, [desc(column) for column in order_by])


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    order_by: Sequence[str] = (LINE_NO_COL,),
) -> DataFrame:
    """Keep the row with the highest ``version_col`` per key. Ties go to the last row by ``order_by``."""
    return keep_last(df, keys, [version_col, *order_by])


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct values of ``columns`` (default: all but ``line_no``), each with its lowest ``line_no``."""
    columns = columns or [name for name in df.columns if name != LINE_NO_COL]
    return (
        df.groupBy(*columns)
        .agg(F.min(LINE_NO_COL).alias(LINE_NO_COL))
        .select(LINE_NO_COL, *columns)
    )


def first_known_value(column: str, placeholder: str | None = None) -> Column:
    """Aggregate a group to its first value that is neither null nor ``placeholder``, defaulting to ``placeholder``."""
    is_known = (
        col(column).isNotNull() if placeholder is None else col(column) != placeholder
    )
    return coalesce(
        min_by(column, when(is_known, col(LINE_NO_COL))), lit(placeholder)
    ).alias(column)


def top_n_rows(
    df: DataFrame, order_by: SortOrder, n: int, rank_col: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1.

    Each task keeps only its top rows, avoiding a global sort. The limit yields a single partition, so IDs start at 0.
    """
    top_rows = df.orderBy(*order_by).limit(n).sortWithinPartitions(*order_by)
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias(rank_col), "*"
    )


def seeded_sample(
    df: DataFrame, n: int, seed: int, key: str = LINE_NO_COL
) -> DataFrame:
    """Randomly sample exactly ``n`` rows. The sample depends only on the seed and the unique ``key`` column."""
    return df.orderBy(xxhash64(lit(seed), key), key).limit(n)
