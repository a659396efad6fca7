"""Quality filters with adaptive thresholds per language and source.

Text metrics are computed in a single pass. Each signal's quartiles are then estimated from KLL sketches (Karnin, Lang
and Liberty, 2016), built per partition. The sketches are merged by tree aggregation, first across partitions and then
per source, language and corpus, so no task receives a large group. A document fails when a signal lies far outside
the quartiles of its group. Unlike a fixed percentile cutoff, this drops nothing from a group without outliers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    grouping_id,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.corpus import (
    DOC_ID_COL,
    ROW_KEY_COL,
    TEXT_COL,
    row_key,
    spread,
    drop_rejected_docs,
)
from martwright.llm.words import WORD_PATTERN, bind_once, text_or_empty, extract_words
from martwright.operators.lookups import lookup
from martwright.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = "[#*$%&|<>]"

# A sketch is exact up to this many values. Above that, rank error is up to about 0.15% and varies between runs.
SKETCH_SIZE = 2000

# Number of partitions whose sketches are merged together at the first level of the tree aggregation.
MERGE_FAN_IN = 256


@dataclass(frozen=True)
class QualitySignal:
    """A quality signal, defined by a SQL ``ratio`` expression over the text metrics.

    ``min_spread`` is a floor on the interquartile range (IQR): most texts contain no symbols, and a single symbol
    must not make a text an outlier. Only ``two_sided`` signals also have a lower bound.
    """

    ratio: str
    min_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": QualitySignal(
        "try_divide(word_chars, n_words)", 0.5, two_sided=True
    ),
    "symbols": QualitySignal("try_divide(n_symbols, n_words)", 0.03),
    "capitals": QualitySignal("try_divide(n_capitals, word_chars)", 0.05),
    "duplicate_lines": QualitySignal("try_divide(n_dup_lines, n_lines)", 0.15),
    "repeated_words": QualitySignal("try_divide(n_repeat_words, n_words)", 0.1),
}


def compute_text_metrics(
    docs: DataFrame, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Return ``keep_cols`` and the counts used by the quality rules. All counts are 0 for null or empty text."""
    text = text_or_empty(TEXT_COL)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = spread(docs).select(
        struct(*keep_cols).alias("kept"),
        text.alias(TEXT_COL),
        extract_words(text).alias("words"),
        lines.alias("lines"),
    )
    hashed = tokenized.withColumn("windows", _hash_windows(col("words")))
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(TEXT_COL, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), col("windows")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count(TEXT_COL, lit(r"\p{Lu}")),
    }
    return hashed.select(
        "kept.*",
        *(expr.cast("bigint").alias(name) for name, expr in metric_exprs.items()),
    )


def sketch_signals(
    text_metrics: DataFrame, groups: Sequence[str], signals: Mapping[str, QualitySignal]
) -> DataFrame:
    """Return one row per group with its ``documents`` count and a KLL sketch of each signal.

    The result can be persisted and unioned with the sketches of other crawls to fit thresholds across all of them.
    """
    sketch_aggs = [
        kll_sketch_agg_double(F.expr(signal.ratio), SKETCH_SIZE).alias(name)
        for name, signal in signals.items()
    ]
    grouped = text_metrics.withColumn(
        "share", floor(spark_partition_id() / MERGE_FAN_IN)
    ).groupBy(*groups, "share")
    return (
        grouped.agg(count("*").alias("documents"), *sketch_aggs)
        .groupBy(*groups)
        .agg(*_merge_sketch_aggs(signals))
    )


def fit_thresholds(
    sketches: DataFrame,
    groups: Sequence[str],
    signals: Mapping[str, QualitySignal],
    spreads: float,
    min_documents: int,
) -> DataFrame:
    """Compute each signal's outlier bounds (Tukey ``fences``), ``spreads`` IQRs beyond its quartiles.

    Returns a rollup with one row per group, per prefix of the ``groups`` columns and for the whole corpus. ``depth``
    is the number of grouping columns at that level. Groups with fewer than ``min_documents`` documents are omitted.
    """

    def signal_bounds(name: str, signal: QualitySignal) -> Column:
        q1, q3 = (
            kll_sketch_get_quantile_double(name, lit(rank)) for rank in (0.25, 0.75)
        )
        margin = spreads * greatest(q3 - q1, lit(signal.min_spread))
        low = q1 - margin if signal.two_sided else lit(float("-inf"))
        bounds = struct(low.alias("low"), (q3 + margin).alias("high"))
        return when(kll_sketch_get_n_double(name) > 0, bounds).alias(name)

    depth = len(groups) - bit_count(grouping_id())
    rolled_up = sketches.rollup(*groups).agg(
        depth.alias("depth"), *_merge_sketch_aggs(signals)
    )
    fences = struct(
        *(signal_bounds(name, signal) for name, signal in signals.items())
    ).alias("fences")
    return rolled_up.filter(col("documents") >= min_documents).select(
        *groups, "depth", "documents", fences
    )


def evaluate_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    signals: Mapping[str, QualitySignal] = SIGNALS,
    spreads: float = 3.0,
    min_documents: int = 50,
    key: Column | str = DOC_ID_COL,
) -> DataFrame:
    """Return each input row's ``key``, group columns, text metrics, ``base_failed``, ``failed_signals`` and ``kept``.

    A text fails the base rules if it is too short (including null or empty) or mostly repetitive. These texts are
    excluded from threshold fitting. A null language or source forms its own group. A small group falls back to the
    thresholds of its language, then of the corpus; if the corpus is also too small, only the base rules apply. Bounds
    are inclusive. Duplicate rows are counted and returned individually.
    """
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    text_metrics = materialize(compute_text_metrics(docs, [key, *groups])).withColumn(
        "base_failed", base_failed
    )
    sketches = sketch_signals(text_metrics.filter("NOT base_failed"), groups, signals)
    thresholds = materialize(
        fit_thresholds(sketches, groups, signals, spreads, min_documents)
    )

    joined = text_metrics
    depths = range(len(groups), 0, -1)
    for depth in depths:
        level_fences = thresholds.filter(col("depth") == depth).select(
            *groups[:depth], col("fences").alias(f"at_{depth}")
        )
        joined = lookup(joined, level_fences, groups[:depth])
    global_fences = thresholds.filter("depth = 0").select("fences").scalar()
    with_fences = joined.withColumn(
        "fences", coalesce(*(f"at_{depth}" for depth in depths), global_fences)
    )

    outlier_checks = [
        when(
            ~F.expr(signal.ratio).between(
                col(f"fences.{name}.low"), col(f"fences.{name}.high")
            ),
            name,
        )
        for name, signal in signals.items()
    ]
    evaluated = with_fences.select(
        *text_metrics.columns,
        array_compact(array(*outlier_checks)).alias("failed_signals"),
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_signals) = 0")
    )


def drop_low_quality(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return drop_rejected_docs(
        docs,
        evaluate_quality(docs, key=row_key(docs).alias(ROW_KEY_COL), **kwargs).filter(
            "NOT kept"
        ),
    )


def _merge_sketch_aggs(signals: Mapping[str, QualitySignal]) -> list[Column]:
    sketch_aggs = (
        kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in signals
    )
    return [F.sum("documents").alias("documents"), *sketch_aggs]


def _hash_windows(words: Column) -> Column:
    """Return a sorted array with one long per word n-gram: its hash in the upper 32 bits, its start index in the lower."""

    def pack_hash_and_start(word: Column, start: Column) -> Column:
        next_words = (get(words, start + offset) for offset in range(1, REPEAT_WINDOW))
        return shiftleft(xxhash64(word, *next_words), 32).bitwiseOR(start)

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return sort_array(transform(first_words, pack_hash_and_start))


def _count_repeated_words(words: Column, ngram_hashes: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Only the few n-grams that share a hash with a neighbour in ``ngram_hashes`` are expanded to text. Sorting them by
    text makes duplicates adjacent, so the count is exact even with hash collisions.
    """

    def has_duplicate_hash(packed: Column, index: Column) -> Column:
        matches_prev, matches_next = (
            shiftright(get(ngram_hashes, index + offset).bitwiseXOR(packed), 32) == 0
            for offset in (-1, 1)
        )
        return matches_prev | matches_next

    def expand_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        ngram = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(ngram.alias("run"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram["run"] == get(sorted_ngrams, index - 1)["run"]) | (
                ngram["run"] == get(sorted_ngrams, index + 1)["run"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                lit(REPEAT_WINDOW), start - get(starts, index - 1)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    candidates = transform(F.filter(ngram_hashes, has_duplicate_hash), expand_ngram)
    return bind_once(
        bind_once(sort_array(candidates), find_duplicate_starts), count_covered_words
    )
