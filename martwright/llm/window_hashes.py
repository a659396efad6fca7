"""SimHash fingerprints of sliding word windows, using only native Spark expressions.

Each fingerprint bit is the majority value of that bit across the window's word hashes. All 64 bit counts are computed
in parallel using bit planes: plane ``p`` is one integer that holds binary digit ``p`` of every count, so adding two
sets of counts takes a few bitwise operations. Adjacent words are summed into tiles of 2, those into tiles of 4, and so
on. A window is then the sum of a few tiles as wide as its stride, regardless of how many words it spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    least,
    lit,
    size,
    transform,
    xxhash64,
)

from martwright.llm.words import strided_offsets, extract_terms

FINGERPRINT_BITS = 64

# A multiple of every stride, so that windows stay evenly spaced across segment boundaries.
SEGMENT_WORDS = 2048


def hash_words(text: Column | str) -> Column:
    """Return the 64-bit hash of each word in a text, ignoring case and punctuation."""
    return transform(extract_terms(text), lambda word: xxhash64(word))


def split_into_segments(df: DataFrame, margin: int) -> DataFrame:
    """Split the ``words`` array into overlapping segments, so that row size is bounded for any text length.

    In each row, ``words`` holds the segment plus up to ``margin`` words on either side, ``first`` is the offset of
    that slice in the text, and ``lead`` is the number of margin words before the segment.
    """
    segments = df.withColumn(
        "first", explode(strided_offsets(size("words") - 1, SEGMENT_WORDS))
    )
    left_margin = least("first", lit(margin))
    words = F.slice(
        "words", col("first") - left_margin + 1, left_margin + SEGMENT_WORDS + margin
    )
    return segments.withColumns(
        {"words": words, "first": col("first") - left_margin, "lead": left_margin}
    )


def window_fingerprints(
    segments: DataFrame, shapes: Column, levels: int, max_tiles: int
) -> DataFrame:
    """Return one row per window of each segment, adding its ``width``, ``start`` in ``words`` and ``fingerprint``.

    ``shapes`` is an array of (``level``, ``tiles``): a window of that many tiles of ``2 ** level`` words starts at
    every tile. No shape may exceed ``levels`` or ``max_tiles``.
    """
    segment_words = F.slice(
        "words", col("lead") + 1, SEGMENT_WORDS + max_tiles * 2**levels
    )
    df = segments.withColumn("tiles0_0", segment_words)
    for level in range(levels):
        df = _with_pair_sums(df, level)
    pyramid = ", ".join(
        f"array({', '.join(_tile_plane_names(level))})" for level in range(levels + 1)
    )
    df = df.selectExpr(
        *segments.columns, "size(tiles0_0) AS size", f"array({pyramid}) AS pyramid"
    )

    # Keep the fingerprint non-nullable, or a join on it would recompute the whole expression in a null filter.
    width = "coalesce(shiftleft(tiles, level), 0) AS width"
    level_planes = [
        f"get(get(pyramid, level), {plane}) AS tier{plane}"
        for plane in range(levels + 1)
    ]
    last_tile = F.expr(f"shiftright(least(size - width, {SEGMENT_WORDS - 1}), level)")
    df = df.select("*", inline(shapes)).selectExpr("*", width, *level_planes)
    df = df.withColumn("at", explode(strided_offsets(last_tile)))

    # Bias each count so that it carries into the top plane exactly when it exceeds half the window width.
    top_plane = (max_tiles * 2**levels // 2).bit_length()
    plane_cols = [f"plane{plane}" for plane in range(top_plane + 1)]
    bias = f"{2**top_plane - 1} - shiftright(width, 1)"
    counts = [
        f"shiftright(shiftleft(bigint({bias}), {63 - plane}), 63)"
        for plane in range(top_plane + 1)
    ]
    for tile in range(max_tiles):
        df = df.withColumns(dict(zip(plane_cols, map(F.expr, counts))))
        tile_index = f"if({tile} < tiles, at + {tile}, -1)"
        counts = _add_bit_planes(
            plane_cols,
            [
                f"coalesce(get(tier{plane}, {tile_index}), 0L)"
                for plane in range(levels + 1)
            ],
        )
    start = "lead + shiftleft(at, level) AS start"
    return df.selectExpr(
        *segments.columns, "width", start, f"{counts[top_plane]} AS fingerprint"
    )


def _tile_plane_names(level: int) -> list[str]:
    return [f"tiles{level}_{plane}" for plane in range(level + 1)]


def _with_pair_sums(df: DataFrame, level: int) -> DataFrame:
    """Add the next level's bit plane arrays. Spark interprets lambdas, so one operation per lambda is fastest."""

    def elementwise(left: str, operator: str, right: str) -> str:
        return f"zip_with({left}, {right}, (a, b) -> a {operator} b)"

    def with_exprs(input_df: DataFrame, **exprs: str) -> DataFrame:
        return input_df.withColumns(
            {name: F.expr(expr) for name, expr in exprs.items()}
        )

    *sum_cols, carry_col = _tile_plane_names(level + 1)
    for plane, sum_col in zip(_tile_plane_names(level), sum_cols):
        even, odd = (
            f"transform(sequence({parity}, size({plane}) + 1, 2), at -> get({plane}, at))"
            for parity in (0, 1)
        )
        df = with_exprs(
            with_exprs(df, even=even, odd=odd),
            either=elementwise("even", "^", "odd"),
            two=elementwise("even", "&", "odd"),
        )
        if sum_col == sum_cols[0]:
            df = with_exprs(df, **{sum_col: "either", carry_col: "two"})
        else:
            carry_out = elementwise("two", "|", elementwise("either", "&", carry_col))
            df = with_exprs(
                df,
                **{
                    sum_col: elementwise("either", "^", carry_col),
                    carry_col: carry_out,
                },
            )
    return df


def _add_bit_planes(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Add two sets of counts with a ripple-carry adder. Return the sum's planes as SQL, least significant first."""
    planes, carry = [], None
    for operands in zip_longest(left, right):
        first, second, *third = filter(None, (*operands, carry))
        planes.append(f"({' ^ '.join([first, second, *third])})")
        carry = (
            f"({first} & {second} | {third[0]} & ({first} ^ {second}))"
            if third
            else f"({first} & {second})"
        )
    return [*planes, carry]
