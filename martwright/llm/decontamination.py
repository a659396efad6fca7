"""Detect benchmark items in documents using SimHash windows and multi-index hashing (Norouzi et al., 2012).

1. Each item gets a window width close to its own length, and a stride short enough that every occurrence of the item
   contains a complete document window. Items of similar length share a width and stride, so each text needs only a
   few sliding-window passes instead of one per item length. All windows of an item are indexed.
2. Each fingerprint is split into blocks. Two fingerprints within the Hamming radius differ by at most
   ``radius // blocks`` bits in at least one block. The index enumerates all such variants, so an equi-join on blocks
   finds every match.
3. Each match aligns the item with a passage of the same length, which is verified using the exact weighted Jaccard
   similarity of their shingle sets. Shingles have weight 1, except that an item shingle occurring in ``n`` items has
   weight ``1 / (1 + ln n)``, which down-weights templated wording.

Words are represented by their 64-bit hashes. The index is broadcast in chunks with a bounded row count, with one corpus
scan per chunk. All three steps run within that scan, so only verified leaks are shuffled.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from martwright.frames import nested_literal, union_all
from martwright.llm.corpus import (
    DOC_ID_COL,
    MAX_BROADCAST_ROWS,
    ROW_KEY_COL,
    TEXT_COL,
    row_key,
    spread,
    drop_rejected_docs,
)
from martwright.llm.window_hashes import (
    FINGERPRINT_BITS,
    split_into_segments,
    window_fingerprints,
    hash_words,
)
from martwright.llm.words import bind_once, strided_offsets
from martwright.operators.lookups import lookup
from martwright.operators.numbering import add_row_number
from martwright.scratch import materialize, materialize_with_metrics

# The maximum stride is 2 ** _MAX_LEVEL words. Items longer than 255 words are matched on any 224-word window.
_MAX_LEVEL = 5
_WINDOW_SHAPES_TYPE = "array<struct<level:int,tiles:int>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and index settings for the leak search.

    Candidates are within a Hamming distance of ``radius``. Fewer ``blocks`` make the index larger and more selective.
    A window spans at least ``strides_per_window`` strides; higher values bring its width closer to the item length
    but increase run time.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    blocks: int = 4
    strides_per_window: int = 4
    max_index_rows: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        if not 2 <= self.blocks <= 8:
            raise ValueError("A fingerprint is cut into 2 to 8 blocks")

    @property
    def block_bits(self) -> int:
        """The number of bits per block."""
        return math.ceil(FINGERPRINT_BITS / self.blocks)

    @property
    def flips(self) -> list[int]:
        """All XOR masks by which the closest blocks of two fingerprints within the radius can differ."""
        bits = [1 << position for position in range(self.block_bits)]
        return [
            sum(flipped)
            for count in range(self.radius // self.blocks + 1)
            for flipped in combinations(bits, count)
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the best ``similarity`` and its ``first_word``.

    Matching ignores case and punctuation, and word offsets are zero-based. Ties go to the earliest passage. Null and
    empty texts never match, and long texts are searched in full. Items shorter than one shingle are too common to
    indicate a leak and never match. Rows with the same id, including null, are aggregated together.
    """
    items, shapes, max_item_length = _prepare_items(benchmark, config)
    item_shingles = materialize(_weighted_shingles(items, config.shingle_words))
    shape_bounds = [
        max((shape[name] for shape in shapes), default=1) for name in ("level", "tiles")
    ]
    hashed_docs = spread(docs.select(DOC_ID_COL, TEXT_COL)).select(
        DOC_ID_COL, hash_words(TEXT_COL).alias("words")
    )
    windows = window_fingerprints(
        split_into_segments(hashed_docs, max_item_length),
        nested_literal(shapes, _WINDOW_SHAPES_TYPE),
        *shape_bounds,
    )

    aligned_start = col("start") - col("item_offset")
    passage_start = greatest(aligned_start, lit(0))
    passage = F.slice(
        "words", passage_start + 1, col("item_length") + aligned_start - passage_start
    ).alias("passage")
    leaks = []
    for index_chunk in _split_index(
        _fingerprint_item_windows(items, *shape_bounds), config
    ):
        candidates = match_fingerprints(windows, index_chunk, config)
        passages = candidates.select(
            DOC_ID_COL,
            "item",
            (col("first") + passage_start).alias("first_word"),
            passage,
        )
        pairs = passages.join(
            broadcast(item_shingles.join(index_chunk, "item", "left_semi")), "item"
        )
        # A plain filter would be pushed into the join, computing the similarity twice.
        verified = F.filter(
            array(_weighted_jaccard(config.shingle_words)),
            lambda score: score >= config.min_similarity,
        )
        leaks.append(
            materialize(
                pairs.select(
                    DOC_ID_COL,
                    "item_id",
                    "first_word",
                    explode(verified).alias("similarity"),
                )
            )
        )

    best_offset = min_by("first_word", struct(-col("similarity"), "first_word")).alias(
        "first_word"
    )
    return (
        union_all(leaks)
        .groupBy(DOC_ID_COL, "item_id")
        .agg(F.max("similarity").alias("similarity"), best_offset)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best-matching item and passage for each input row."""
    best_match = min_by(
        struct("item_id", "similarity", "first_word"),
        struct(-col("similarity"), "item_id"),
    )
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy(DOC_ID_COL)
        .agg(F.count("*").alias("n"), best_match.alias("closest"))
    )
    flagged = lookup(
        docs.select(DOC_ID_COL),
        materialize(leaks),
        [DOC_ID_COL],
        matched="contaminated",
    )
    return flagged.select(
        DOC_ID_COL, "contaminated", coalesce("n", lit(0)).alias("n_items"), "closest.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows containing a benchmark item, keeping all columns. Each row is checked independently of its id."""
    leaks = find_leaks(
        docs.select(row_key(docs).alias(DOC_ID_COL), TEXT_COL), benchmark, config
    )
    return drop_rejected_docs(docs, leaks.select(col(DOC_ID_COL).alias(ROW_KEY_COL)))


def match_fingerprints(
    windows: DataFrame, item_windows: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Join each window to all ``item_windows`` of the same ``width`` within the radius, once per matching block."""
    shifts = explode(lit(list(range(0, FINGERPRINT_BITS, config.block_bits))))
    block = expr(f"shiftrightunsigned(fingerprint, shift) & {2**config.block_bits - 1}")

    def build_join_key(bits: Column) -> Column:
        return xxhash64(
            bits.bitwiseOR(expr("shiftleft(bigint(shiftleft(width, 6) | shift), 32)"))
        )

    flip_masks = explode(nested_literal(config.flips, "array<bigint>"))
    variants = item_windows.withColumn("shift", shifts).withColumn("flip", flip_masks)
    index = variants.withColumn(
        "key", build_join_key(block.bitwiseXOR(col("flip")))
    ).drop("shift", "flip", "width")
    probes = windows.withColumn("shift", shifts).withColumn(
        "key", build_join_key(block)
    )
    matches = probes.join(
        broadcast(index.withColumnRenamed("fingerprint", "indexed")), "key"
    )
    return matches.filter(f"bit_count(fingerprint ^ indexed) <= {config.radius}").drop(
        "key", "shift"
    )


def _prepare_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> tuple[DataFrame, list[dict], int]:
    """Return the items with their window shapes, the small set of distinct shapes, and the maximum item length."""
    length = size("item_words")
    min_strides = config.strides_per_window
    eligible_levels = (
        when(length + 1 >= (min_strides + 1) * 2**i, i)
        for i in range(1, _MAX_LEVEL + 1)
    )
    level = greatest(lit(0), *eligible_levels)
    tiles = least(floor((length + 1) / F.pow(2, level)) - 1, lit(2 * min_strides - 1))
    shape = struct(level.alias("level"), tiles.cast("int").alias("tiles"))
    tokenized = benchmark.select(
        "item_id", hash_words(TEXT_COL).alias("item_words")
    ).filter(length >= config.shingle_words)
    items, metrics = materialize_with_metrics(
        tokenized.distinct().withColumns(
            {"item": xxhash64("item_id", "item_words"), "shape": shape}
        ),
        shapes=to_json(collect_set("shape")),
        longest=F.max(length),
    )
    return items, json.loads(metrics["shapes"]), metrics["longest"] or 0


def _fingerprint_item_windows(
    items: DataFrame, max_level: int, max_tiles: int
) -> DataFrame:
    """Fingerprint each item at every offset by computing its strided windows once per offset within the stride."""
    phases = items.withColumn(
        "phase", expr("explode(sequence(0, shiftleft(1, shape.level) - 1))")
    )
    suffix_expr = "slice(item_words, phase + 1, size(item_words)) AS words"
    suffixes = phases.selectExpr(
        "item", "shape", "phase", "size(item_words) AS item_length", suffix_expr
    )
    windows = window_fingerprints(
        split_into_segments(suffixes, max_tiles * 2**max_level),
        array("shape"),
        max_level,
        max_tiles,
    )
    return windows.selectExpr(
        "item",
        "item_length",
        "phase + first + start AS item_offset",
        "width",
        "fingerprint",
    )


def _split_index(item_windows: DataFrame, config: LeakSearchConfig) -> list[DataFrame]:
    """Split the item windows into chunks that each expand to at most ``max_index_rows`` index rows."""
    materialized, metrics = materialize_with_metrics(item_windows, windows=F.count("*"))
    chunk_size = max(config.max_index_rows // (config.blocks * len(config.flips)), 1)
    if metrics["windows"] <= chunk_size:
        return [materialized]
    numbered = add_row_number(materialized, ["item", "item_offset"], "number", start=0)
    starts = range(0, metrics["windows"], chunk_size)
    return [
        numbered.filter(col("number").between(start, start + chunk_size - 1)).drop(
            "number"
        )
        for start in starts
    ]


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's ``shingles``, their total ``weight``, and the ``discounts`` for shingles weighted below 1."""
    item_shingles = items.select(
        "item",
        "item_id",
        explode(_hash_shingles("item_words", shingle_words)).alias("shingle"),
    )
    shared_shingles = item_shingles.groupBy("shingle").count().filter("count > 1")
    discounted = lookup(
        item_shingles,
        shared_shingles.selectExpr("shingle", "1 - 1 / (1 + ln(count)) AS discount"),
        ["shingle"],
    )
    return discounted.groupBy("item", "item_id").agg(
        collect_list("shingle").alias("shingles"),
        expr("count(*) - coalesce(sum(discount), 0) AS weight"),
        expr(
            "collect_list(struct(shingle, discount)) FILTER (WHERE discount > 0) AS discounts"
        ),
    )


def _weighted_jaccard(shingle_words: int) -> Column:
    """Compute the weighted Jaccard similarity between the shingles of a ``passage`` and those of its item."""

    def jaccard(passage_shingles: Column) -> Column:
        unmatched_count = size(array_except(passage_shingles, "shingles"))
        matched_discounts = F.filter(
            "discounts",
            lambda entry: array_contains(passage_shingles, entry["shingle"]),
        )["discount"]
        intersection_weight = aggregate(
            matched_discounts,
            (size(passage_shingles) - unmatched_count).cast("double"),
            lambda acc, x: acc - x,
        )
        return F.round(intersection_weight / (col("weight") + unmatched_count), 9)

    return bind_once(_hash_shingles("passage", shingle_words), jaccard)


def _hash_shingles(words_col: str, shingle_words: int) -> Column:
    starts = strided_offsets(size(words_col) - shingle_words)
    return array_distinct(
        transform(
            starts, lambda start: xxhash64(F.slice(words_col, start + 1, shingle_words))
        )
    )
