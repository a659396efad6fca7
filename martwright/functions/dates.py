"""Mixed-format date parsing, NTZ timestamps and calendar attributes, all independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    dayofmonth,
    extract,
    lit,
    make_date,
    make_dt_interval,
    month,
    quarter,
    regexp_extract,
    second,
    try_to_date,
    weekday,
    when,
    year,
)

from martwright.frames import as_column
from martwright.functions.text import strip, repair_unless_matches

# Regex for each supported date format field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "M": "(?:0?[1-9]|1[0-2])",
    "MM": "(?:0[1-9]|1[0-2])",
    "MMM": "[A-Za-z]{3}",
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
}

_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def parse_date(text: Column | str, formats: Iterable[str]) -> Column:
    """Parse trimmed text with the first matching format, returning null if it is not a valid date.

    Formats consist of ``yyyy``, ``M``, ``MM``, ``MMM``, ``d``, ``dd`` and punctuation. A format is only tried on
    values that match its regex, because every failed parse incurs the cost of an exception.
    """
    text, trimmed = as_column(text), strip(text)
    return coalesce(
        *(
            when(text.rlike(_date_format_to_regex(fmt)), try_to_date(trimmed, fmt))
            for fmt in formats
        )
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse trimmed ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``. Allows a ``T`` and up to six fractional digits."""
    trimmed = regexp_extract(strip(text), _TIMESTAMP_PATTERN, 0)
    return repair_unless_matches(text, _TIMESTAMP_PATTERN, trimmed).try_cast(
        "timestamp_ntz"
    )


def cut_to_seconds(moment: Column | str) -> Column:
    """Truncate a timestamp to whole seconds. ``date_trunc`` would convert it through the session time zone."""
    moment = as_column(moment)
    return moment - make_dt_interval(
        secs=extract(lit("SECOND"), moment) - second(moment)
    )


def seconds_since_day_start(date: Column | str, moment: Column | str) -> Column:
    """Return the exact seconds from the start of ``date`` to ``moment``, negative if ``moment`` is earlier."""
    return (as_column(moment) - as_column(date).cast("timestamp_ntz")).cast(
        "decimal(20,6)"
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year_month(date) * 100 + dayofmonth(date)


def year_month(date: Column | str) -> Column:
    """Convert a date to a ``yyyyMM`` integer."""
    return year(date) * 100 + month(date)


def date_of_key(key: Column | str) -> Column:
    """Convert a ``yyyyMMdd`` key to a date, so that reports can avoid joining the date dimension."""
    key = as_column(key)
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def is_weekend(date: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return all supported date dimension attributes, keyed by column name."""
    return {
        "date_key": date_key(date),
        "year": year(date),
        "quarter": quarter(date),
        "quarter_name": concat(lit("Q"), quarter(date).cast("string")),
        "month": month(date),
        "month_name": date_format(date, "MMMM"),
        "day": dayofmonth(date),
        "day_name": date_format(date, "EEEE"),
        "is_weekend": is_weekend(date),
    }


def format_iso(moment: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``, or a timestamp as ``yyyy-MM-dd HH:mm:ss`` with any fractional seconds."""
    return as_column(moment).cast("string")


def _date_format_to_regex(fmt: str) -> str:
    tokens = [match[0] for match in re.finditer(r"([A-Za-z])\1*|.", fmt)]
    if unsupported := [
        token for token in tokens if token.isalpha() and token not in _FIELD_PATTERNS
    ]:
        raise ValueError(f"Date layout {fmt!r} has unsupported fields: {unsupported}")
    return (
        r"(?U)^\s*+"
        + "".join(_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)
        + r"\s*+\z"
    )
