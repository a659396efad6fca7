"""Many-to-one joins and null imputation from related rows.

Lookup tables have no broadcast hint because they grow with the data. Spark broadcasts them while they are below the
session's threshold. Above it, both sides are shuffled and skewed keys, including null, are salted to spread them
across tasks. Detecting skewed keys takes one eager scan of the key columns when the join is defined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, xxhash64

from martwright.frames import union_all
from martwright.operators import skew
from martwright.operators.dedup import first_known_value
from martwright.scratch import materialize

JoinKeys = Sequence[str] | Mapping[str, str]

# Maximum size of a batch's Bloom filter in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**22


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a fact-sized input. Spark can mistake a narrow projection of one for a small table."""
    return rows.hint("merge")


def lookup(
    rows: DataFrame, dimension: DataFrame, on: JoinKeys, matched: str | None = None
) -> DataFrame:
    """Give every row the other columns of its one ``dimension`` row, or nulls. Null keys match each other.

    ``on`` lists the key columns, or maps the rows' names for them to the dimension's. ``matched`` names a flag, never
    null, that tells a missing member from one with null attributes.
    """
    if matched is None:
        return _null_safe_join(rows, dimension, on, "left")
    joined = _null_safe_join(rows, dimension.withColumn(matched, lit(True)), on, "left")
    return joined.withColumn(matched, col(matched).isNotNull())


def without_match(rows: DataFrame, others: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key is not in ``others`` (null-safe anti join)."""
    return _null_safe_join(rows, others, on, "left_anti")


def with_match(rows: DataFrame, others: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key is in ``others`` (null-safe semi join)."""
    return _null_safe_join(rows, others, on, "left_semi")


def bloom_prefilter(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the ``target`` rows whose key is in ``batch``, plus a few false positives, without shuffling ``target``.

    Joining the result instead of the full table makes a load's shuffle scale with the batch rather than the history.
    The keys are broadcast as a size-bounded Bloom filter with a 1% false positive rate at 20 million keys.
    """
    word_index = xxhash64(key).bitwiseAND(BLOOM_FILTER_WORDS - 1)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return disable_broadcast(
        target.join(broadcast(bloom_filter), might_contain, "left_semi")
    )


def fill_from_group(rows: DataFrame, column: str, by: str) -> DataFrame:
    """Fill nulls in ``column`` with the first non-null value among rows with the same non-null ``by``.

    Only rows that need filling are joined and written. ``rows`` is scanned three times, so it should be materialized.
    """
    needs_fill = col(column).isNull() & col(by).isNotNull()
    return rows.filter(~needs_fill).unionByName(
        materialize(_fill_null_rows(rows, column, by))
    )


def cross_fill(rows: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Fill nulls in each of two columns by looking up the other, and flag filled values as ``<column>_filled``.

    Each fill value comes from the first matching row that originally had both values, never from a filled row.
    """
    flag_cols = {first_col: f"{first_col}_filled", second_col: f"{second_col}_filled"}
    unchanged = rows.filter(col(first_col).isNull() == col(second_col).isNull())
    filled = [
        _fill_null_rows(rows, column, by).withColumn(
            flag_cols[column], col(column).isNotNull()
        )
        for column, by in ((first_col, second_col), (second_col, first_col))
    ]
    return union_all([unchanged, materialize(union_all(filled))]).fillna(
        False, list(flag_cols.values())
    )


def _fill_null_rows(rows: DataFrame, column: str, by: str) -> DataFrame:
    keyed_rows = rows.filter(col(by).isNotNull())
    fill_values = (
        keyed_rows.filter(col(column).isNotNull())
        .groupBy(by)
        .agg(first_known_value(column))
    )
    return lookup(
        keyed_rows.filter(col(column).isNull()).drop(column), fill_values, [by]
    )


def _null_safe_join(
    rows: DataFrame, others: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    """Join on null-safe equality, salting skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not the case for a side just
    grouped by the join key. Null-safe keys hash differently from plain keys, so each side gets its own shuffle.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    if skew.may_be_skewed(rows, others) and _key_types_match(rows, others, key_map):
        if salts := skew.salts_by_key(rows, list(key_map)):
            rows = skew.add_salt(rows, list(key_map), salts)
            others = skew.replicate_for_salts(others, list(key_map.values()), salts)
            key_map[skew.SALT] = skew.SALT
    right_aliases = {key: f"_other_{key}" for key in key_map.values()}
    condition = [
        col(left_key).eqNullSafe(col(right_aliases[right_key]))
        for left_key, right_key in key_map.items()
    ]
    return rows.join(others.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values(), skew.SALT
    )


def _key_types_match(
    rows: DataFrame, others: DataFrame, key_map: Mapping[str, str]
) -> bool:
    """Check that the join key types match, ignoring nullability. Mixed types hash differently and cannot be salted."""
    left_types = dict(rows.dtypes)
    right_types = dict(others.dtypes)
    return all(
        left_types[left_key] == right_types[right_key]
        for left_key, right_key in key_map.items()
    )
