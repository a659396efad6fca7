"""Similarity self-join that finds all strings at edit distance 1 without a pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    desc,
    expr,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
)

from martwright.operators.lookups import lookup, disable_broadcast
from martwright.scratch import materialize


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return every pair of strings that differ by one inserted, deleted or substituted code point.

    The values of ``column`` must be unique and non-empty. All columns of ``df`` are returned twice, with the suffix
    ``_a`` for the string that sorts first and ``_b`` for the other.

    Two distinct strings are one edit apart if and only if they match the same single-wildcard pattern: ``an_a``
    matches ``anna``, ``anya`` and, with the wildcard left empty, ``ana``. The pattern is the join key, so every
    joined row is a match, and the number of strings per key is bounded by the alphabet rather than the data size.
    """
    indexed_df = materialize(df.withColumn("_id", monotonically_increasing_id()))
    patterns_df = _hash_wildcard_patterns(indexed_df, column)
    substitutions_df = patterns_df.filter("_fills_hole").select(
        "_pattern", col("_id").alias("_other")
    )
    pairs_df = (
        patterns_df.join(disable_broadcast(substitutions_df), "_pattern")
        .filter("_id != _other")
        .selectExpr("least(_id, _other) AS _first", "greatest(_id, _other) AS _second")
        .distinct()
    )
    record = struct(column, *(name for name in df.columns if name != column))
    for side in ("_first", "_second"):
        pairs_df = lookup(
            pairs_df,
            indexed_df.select("_id", record.alias(f"{side}_text")),
            {side: "_id"},
        )
    ordered_df = pairs_df.selectExpr(
        "least(_first_text, _second_text) AS a",
        "greatest(_first_text, _second_text) AS b",
    )
    verified_df = ordered_df.filter(
        levenshtein(col("a")[column], col("b")[column], 1) == 1
    )
    return verified_df.select(
        *(
            col(side)[name].alias(f"{name}_{side}")
            for name in df.columns
            for side in "ab"
        )
    )


def _hash_wildcard_patterns(df: DataFrame, column: str) -> DataFrame:
    """Hash each string's patterns, with a wildcard substituted for each character or inserted at each position.

    A pattern's hash is the XOR of one hash per (character, position). A substitution removes that character's
    term; an insertion shifts all later characters by one position. One cumulative XOR yields every hash, so the
    cost is linear rather than quadratic in the string length.
    """
    chars = concat(split(column, ""), array(lit("")))
    exploded_df = df.repartition("_id").select(
        "_id", posexplode(chars).alias("_at", "_character")
    )
    char_hashes_df = exploded_df.selectExpr(
        "_id",
        "_at",
        "_character = '' AS _is_end",
        "if(_character = '', 0, xxhash64(_character, _at)) AS _in_place",
        "if(_character = '', 0, xxhash64(_character, _at + 1)) AS _moved",
    )
    desc_window = Window.partitionBy("_id").orderBy(desc("_at"))
    full_hash = bit_xor("_in_place").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    suffix_shift = expr("bit_xor(_in_place ^ _moved)").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    patterns_expr = "stack(2, _whole ^ _in_place, true, _whole ^ _rest_moved, false) AS (_pattern, _fills_hole)"
    hashed_df = char_hashes_df.select(
        "*", full_hash.alias("_whole"), suffix_shift.alias("_rest_moved")
    )
    return (
        hashed_df.selectExpr("_id", "_is_end", patterns_expr)
        .filter("NOT (_is_end AND _fills_hole)")
        .drop("_is_end")
    )
