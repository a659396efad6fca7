"""Spark expressions for tokenizing text and working with token arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

from martwright.functions.text import to_lower

# A run of anything but ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A run of letters, marks, digits and underscores in any script. One character class is much faster than their union.
TERM_PATTERN = r"\p{javaUnicodeIdentifierPart}+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation. Null text gives an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def extract_terms(text: Column | str) -> Column:
    """Extract lowercase words without punctuation. Null text gives an empty array."""
    return regexp_extract_all(to_lower(text_or_empty(text)), lit(TERM_PATTERN), 0)


def strided_offsets(last: Column, step: Column | int = 1) -> Column:
    """Return 0, ``step``, ... up to ``last``. Empty if ``last`` is negative, where ``sequence`` would count down."""
    return when(last >= 0, sequence(lit(0), last, lit(step))).otherwise(
        array().cast("array<int>")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside an array lambda it would be re-evaluated per element."""
    return get(transform(array(value), lambda x: func(x)), 0)
