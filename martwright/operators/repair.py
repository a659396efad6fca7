"""Null imputation and date resolution, with audit columns that record each repair."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, when

from martwright.functions.dates import parse_date, seconds_since_day_start
from martwright.operators.rules import is_satisfied


def impute_with_flag(df: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    """Replace nulls in each column with its fill value, and flag the imputed rows in ``<column>_was_missing``."""
    flags = {f"{column}_was_missing": col(column).isNull() for column in fill_values}
    return df.withColumns(
        {
            **flags,
            **{
                column: coalesce(column, value) for column, value in fill_values.items()
            },
        }
    )


def resolve_dates(df: DataFrame, column: str, load_time_col: str) -> DataFrame:
    """Parse a column of year-first, day-first and month-first dates, separated by ``-`` or ``/``.

    Ambiguous values such as ``02/01/2026`` resolve to the date closest to ``load_time_col``, with ties going to
    day-first. Unparseable values fall back to the load date. ``<column>_parse_method`` and ``<column>_was_imputed``
    record how each value was resolved.
    """
    formats = {"_iso": "yyyy-MM-dd", "_dmy": "dd-MM-yyyy", "_mdy": "MM-dd-yyyy"}
    parsed_df = df.withColumn(column, replace(column, lit("/"), lit("-"))).withColumns(
        {name: parse_date(column, [fmt]) for name, fmt in formats.items()}
    )
    iso, day_first, month_first = map(col, formats)
    load_time = col(load_time_col)
    is_unparseable = coalesce(iso, day_first, month_first).isNull()
    month_first_is_closer = F.abs(
        seconds_since_day_start(month_first, load_time)
    ) < F.abs(seconds_since_day_start(day_first, load_time))
    parse_method = (
        when(is_unparseable, "imputed_from_load_timestamp")
        .when(iso.isNotNull(), "iso_format")
        .when(month_first.isNull(), "dmy_unambiguous")
        .when(day_first.isNull(), "mdy_unambiguous")
        .when(load_time.isNull(), "dmy_resolved_by_load_ts_no_load_ts")
        .when(month_first_is_closer, "mdy_resolved_by_load_ts")
        .otherwise("dmy_resolved_by_load_ts")
    )
    date = coalesce(
        iso,
        when(month_first_is_closer, month_first),
        day_first,
        month_first,
        load_time.cast("date"),
    )
    output_cols = {
        column: date,
        f"{column}_parse_method": parse_method,
        f"{column}_was_imputed": is_unparseable,
    }
    return parsed_df.withColumns(output_cols).drop(*formats)


def flag_late_loads(
    df: DataFrame, date_col: str, load_time_col: str, max_delay_hours: float
) -> DataFrame:
    """Add ``load_delay_hours``, measured from the start of ``date_col``, and flag excess delays in ``late_load``."""
    delay_df = df.withColumn(
        "load_delay_hours",
        seconds_since_day_start(date_col, load_time_col).cast("double") / 3600,
    )
    return delay_df.withColumn(
        "late_load", is_satisfied(col("load_delay_hours") > max_delay_hours)
    )
