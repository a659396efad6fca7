"""Build dimension tables from transactions and upsert them from master data exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from martwright.frames import LINE_NO_COL, as_column
from martwright.functions.dates import calendar_attributes
from martwright.operators.dedup import distinct_rows
from martwright.operators.lookups import lookup, without_match
from martwright.operators.numbering import add_row_number

# Audit columns that an upserted dimension stores for each member, alongside its keys and attributes.
HISTORY_COLUMNS = {"first_export": "int", "last_export": "int", "change_count": "int"}


def build_dimension(
    df: DataFrame, attributes: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Return the distinct ``attributes`` with a ``surrogate_key`` of 1..N, assigned in order of first appearance."""
    return add_row_number(
        distinct_rows(df, attributes), [LINE_NO_COL], surrogate_key
    ).drop(LINE_NO_COL)


def build_date_dimension(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Return each distinct date as ``full_date`` with all calendar attributes. Missing dates are not filled in."""
    dates = (
        df.select(as_column(date_col).cast("date").alias("full_date"))
        .distinct()
        .filter("full_date IS NOT NULL")
    )
    return dates.withColumns(calendar_attributes("full_date"))


def upsert_members(
    target: DataFrame,
    source: DataFrame,
    natural_key: str,
    surrogate_key: str,
    next_key: int,
    export_no: int | None = None,
) -> DataFrame:
    """Upsert an export into a dimension (SCD Type 1). ``source`` must be unique on ``natural_key``.

    Matched members keep their ``surrogate_key`` and take the source attributes, including nulls. Members missing from
    the source are retained. New members get keys starting at ``next_key``, in line order. The upsert is idempotent.
    """
    current_export = lit(export_no).cast("int")
    attributes = [
        name for name in source.columns if name not in (LINE_NO_COL, natural_key)
    ]
    inserts = add_row_number(
        without_match(source, target, [natural_key]),
        [LINE_NO_COL],
        surrogate_key,
        start=next_key,
    )
    inserts = inserts.withColumns(
        {
            "first_export": current_export,
            "last_export": current_export,
            "change_count": lit(0),
        }
    )

    incoming = col("_sent")
    is_matched = col("_sent").isNotNull()
    is_changed = is_matched & ~incoming.eqNullSafe(struct(*attributes))
    existing = lookup(
        target,
        source.select(natural_key, struct(*attributes).alias("_sent")),
        [natural_key],
    ).withColumns(
        {
            **{
                name: when(is_matched, incoming[name]).otherwise(col(name))
                for name in attributes
            },
            "last_export": when(is_matched, current_export).otherwise(
                col("last_export")
            ),
            "change_count": col("change_count") + is_changed.cast("int"),
        }
    )
    columns = [surrogate_key, natural_key, *attributes, *HISTORY_COLUMNS]
    return existing.select(*columns).unionByName(inserts.select(*columns))


def overwrite_members(
    target: DataFrame, source: DataFrame, natural_key: str
) -> DataFrame:
    """Like ``upsert_members``, for a dimension without surrogate keys: source rows replace matching target rows."""
    return without_match(target, source.select(natural_key), [natural_key]).unionByName(
        source
    )
