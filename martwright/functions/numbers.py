"""Numeric parsing for dirty text, and sales amount calculations.

Monetary values use decimal types throughout, and ties round away from zero (HALF_UP). A value that is malformed
or overflows its type becomes null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace, substring_index

from martwright.frames import as_column
from martwright.functions.text import null_unless_matches, strip, repair_unless_matches

PRICE_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(9,4)"
AMOUNT_TYPE = "decimal(38,2)"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)\z"


def plain_numeral(text: Column | str) -> Column:
    """Return the trimmed text if it is ASCII digits with an optional sign and decimal point, else null.

    A cast alone would also accept exponents, ``NaN`` and non-ASCII digits. The result remains a string, so that it
    can be checked for a fractional part before a cast rounds it.
    """
    return _clean_numeric_string(text, strip(text))


def extract_numeric_string(text: Column | str) -> Column:
    """Extract a numeric string by keeping only digits, ``.`` and ``-``: ``฿25,160.00`` gives ``25160.00``.

    This is lenient and can change the value: ``1e3`` gives ``13`` and ``(5)`` gives ``5``.
    """
    return _clean_numeric_string(text, regexp_replace(text, "[^0-9.-]+", ""))


def unitless_numeral(text: Column | str) -> Column:
    """Extract a numeric string by removing ASCII letters and ``฿``.

    ``THB 12.5`` and ``2 pcs`` are accepted, but ``1,250.00`` gives null.
    """
    return _clean_numeric_string(text, strip(regexp_replace(text, "[A-Za-z฿]+", "")))


def parse_money(text: Column | str, kind: str = PRICE_TYPE) -> Column:
    """Parse an amount as a decimal of type ``kind``, ignoring currency symbols and thousands separators."""
    return extract_numeric_string(text).try_cast(kind)


def is_whole(numeral: Column | str) -> Column:
    """Return whether a numeric string of any length is a whole number."""
    return ~as_column(numeral).rlike(r"\.0*+[1-9]")


def integer_part(numeral: Column | str) -> Column:
    """Truncate a numeric string toward zero and cast it to ``int``."""
    return (
        concat(substring_index(numeral, ".", 1), lit(".0"))
        .try_cast("decimal(10,0)")
        .try_cast("int")
    )


def gross_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Multiply quantity by unit price, without rounding."""
    return as_column(quantity) * as_column(unit_price)


def percent_of(amount: Column | str, percent: Column | str) -> Column:
    """Return ``percent`` percent of an amount, rounded once to cents.

    ``amount * percent`` is the result in cents. Rounding it before scaling avoids a division, for which Spark would
    reduce the decimal scale and round a second time.
    """
    return (
        F.round(as_column(amount) * as_column(percent), 0) * lit(Decimal("0.01"))
    ).cast(AMOUNT_TYPE)


def apply_percent_discount(amount: Column | str, percent: Column | str) -> Column:
    """Apply a percentage discount (10 means 10%), rounding once to cents.

    On a half-cent tie the result is 0.01 more than subtracting ``percent_of``, which rounds the discount instead.
    """
    return percent_of(amount, 100 - as_column(percent))


def apply_rate_discount(amount: Column | str, rate: Column | str) -> Column:
    """Apply a fractional discount (0.1 means 10%), rounding once to cents."""
    return F.round(as_column(amount) * (1 - as_column(rate)), 2).cast(AMOUNT_TYPE)


def _clean_numeric_string(text: Column | str, cleaned: Column) -> Column:
    return repair_unless_matches(
        text,
        r"^[0-9]++\.?[0-9]*+\z",
        null_unless_matches(cleaned, PLAIN_DECIMAL_PATTERN),
    )
