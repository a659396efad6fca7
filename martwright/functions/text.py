"""String trimming, case normalization and label mapping."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    collate,
    concat,
    create_map,
    get,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from martwright.frames import as_column

UNKNOWN = "Unknown"

# Domain of the placeholder addresses generated for missing emails.
PLACEHOLDER_DOMAIN = "@unknown.local"

# Characters with the Unicode White_Space property. Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Capitalized ASCII words separated by spaces, digits or punctuation, with no leading or trailing whitespace.
_ASCII_TITLE_CASE = r"^(?:[A-Z][a-z]*+(?:[ -@]++|\z))++(?<! )\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Blank text becomes an empty string, not null."""
    return btrim(text, lit(WHITE_SPACE))


def to_lower(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules. Without a collation, Spark uses the executor's locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def to_upper(text: Column | str) -> Column:
    """Convert to uppercase using Unicode rules."""
    return F.upper(collate(text, "UNICODE")).cast("string")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are kept."""
    return nullif(text, lit(""))


def markers_to_null(
    text: Column | str, markers: Iterable[str] = MISSING_MARKERS
) -> Column:
    """Replace empty strings and exact matches of the missing-value ``markers`` with null."""
    text = as_column(text)
    return when(~text.isin("", *markers), text)


def trim_text(text: Column | str) -> Column:
    """Trim text, returning null if it is blank."""
    return empty_to_null(strip(text))


def lower_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if it is blank."""
    return to_lower(trim_text(text))


def collapse_spaces(text: Column | str) -> Column:
    """Trim text and collapse each run of whitespace to one space, returning null if it is blank."""
    return regexp_replace(trim_text(text), r"(?U)\s+", " ")


def fill_null(value: Column | str, default: object = UNKNOWN) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))


def repair_unless_matches(text: Column | str, pattern: str, repaired: Column) -> Column:
    """Return the text unchanged if it matches ``pattern``, else ``repaired``.

    This is a fast path: most values are already clean, and a regex match is several times cheaper than a repair.
    """
    text = as_column(text)
    return when(text.rlike(pattern), text).otherwise(repaired)


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it matches the anchored ``pattern``, else null.

    ``regexp_substr`` would generate the code for ``text`` twice, pushing a stage that parses a whole row past the
    JVM's method size limit for JIT compilation.
    """
    return get(regexp_extract_all(text, lit(pattern), 0), 0)


def title_case(text: Column | str) -> Column:
    """Trim, then capitalize every run of letters: ``usb-c lead 3m`` gives ``Usb-C Lead 3M``. Blank gives null."""
    tokens = regexp_extract_all(trim_text(text), lit(r"\p{L}+|\P{L}+"), 0)
    recased = transform(
        tokens,
        lambda token: when(token.rlike(r"^\p{L}"), _capitalize(token)).otherwise(token),
    )
    return repair_unless_matches(text, _ASCII_TITLE_CASE, array_join(recased, ""))


def acronym_title_case(text: Column | str, acronyms: Iterable[str]) -> Column:
    """Capitalize each space- or hyphen-delimited token, but uppercase acronyms and tokens that contain a digit.

    ``portable  ssd 1tb`` gives ``Portable SSD 1TB``. Whitespace is collapsed, and blank gives null.
    """
    acronym_re = "|".join(re.escape(acronym.upper()) for acronym in acronyms) or "(?!)"
    uppercase_re = rf"^(?:(?:{acronym_re})[ -]?\z|\P{{Nd}}*+\p{{Nd}})"

    def recase(token: Column) -> Column:
        upper = to_upper(token)
        return when(upper.rlike(uppercase_re), upper).otherwise(_capitalize(token))

    word_re = rf"(?!(?i:{acronym_re})\b)[A-Z][a-z]*+"
    code_re = "[A-Z]*+[0-9][A-Z0-9]*+"
    clean_re = rf"^(?:(?:{word_re}|{code_re}|{acronym_re})(?:[ -](?!\z)|\z))++\z"
    return repair_unless_matches(
        text,
        clean_re,
        array_join(transform(split(collapse_spaces(text), "(?<=[ -])"), recase), ""),
    )


def map_labels(
    text: Column | str, label_aliases: Mapping[str, Iterable[str]]
) -> Column:
    """Map an alias to its canonical label, ignoring case and surrounding whitespace. Unknown values become null.

    ``label_aliases`` lists the accepted spellings of each label.
    """
    pairs = [
        item
        for label, aliases in label_aliases.items()
        for alias in aliases
        for item in (alias.lower(), label)
    ]
    return try_element_at(create_map(*map(lit, pairs)), to_lower(strip(text)))


def placeholder_email(name: Column | str) -> Column:
    """Build a placeholder email address from a name: ``Ann Lee`` gives ``ann.lee@unknown.local``.

    A name without ASCII letters or digits is hashed instead, so that such buyers are not merged into one customer.
    """
    slug = btrim(regexp_replace(to_lower(name), "[^a-z0-9]+", "."), lit("."))
    return concat(coalesce(empty_to_null(slug), md5(name)), lit(PLACEHOLDER_DOMAIN))


def text_layout(text: Column | str) -> Column:
    """Return the format mask of trimmed text, with ``9`` for each ASCII digit and ``A`` for each ASCII letter."""
    return fill_null(
        regexp_replace(regexp_replace(strip(text), "[0-9]", "9"), "[A-Za-z]", "A"), ""
    )


def _capitalize(word: Column) -> Column:
    return concat(to_upper(substring(word, 1, 1)), to_lower(substr(word, lit(2))))
