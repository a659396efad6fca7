"""Tests for quality metrics and adaptive thresholds. The low-quality texts are synthetic."""

import pytest

from martwright.llm import quality, queries
from tests.comparison import collect_sorted_rows, scale_folder
from tests.llm.samples import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    assert_matches_corpus_sql,
    documents,
    generate_text,
    with_colliding_columns,
)

LONG_SYLLABLES = [syllable * 3 for syllable in SYLLABLES]
METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def test_compute_text_metrics(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\n \n": (0, 0, 0, 0, 0),
        "😀\xa0é\t<b>": (2, 6, 2, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c d A b c": (11, 11, 0, 0, 6),
        "a\na\r\na\n\nb": (4, 4, 0, 1, 0),
        "x y\n" * 50_000: (100_000, 100_000, 0, 49_999, 100_000),
    }
    metrics_df = quality.compute_text_metrics(
        documents(spark, enumerate(expected)), ["doc_id"]
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(metrics_df.select("doc_id", *METRIC_COLUMNS))
    ] == list(expected.values())


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, about 30 pairs collide on a 32-bit hash.
    text = " ".join(map(str, [*range(500_000), 7, 8, 9]))
    assert (
        quality.compute_text_metrics(documents(spark, [(1, text)]), ["doc_id"])
        .first()
        .n_repeat_words
        == 6
    )


def test_sample_metrics_match_sql_and_verdicts_match_labels(spark):
    folder = scale_folder("sf0.01")
    verdicts_df = queries.quality_verdicts(spark, folder)
    assert_matches_corpus_sql(verdicts_df, "text_measures", folder)
    rows = verdicts_df.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    ).collect()
    assert (
        sum(row.kept == (row.quality and not row.base_failed) for row in rows)
        / len(rows)
        > 0.98
    )


def test_uses_thresholds_of_most_specific_group_with_enough_documents(
    spark, like_a_cluster
):
    syllables_by_group = {
        ("xx", "terse"): SYLLABLES,
        ("xx", None): LONG_SYLLABLES,
        (None, "terse"): LONG_SYLLABLES,
    }
    rows = [
        (0, generate_text(seed, 60, syllables), *group)
        for group, syllables in syllables_by_group.items()
        for seed in range(30)
    ]
    rows += [(0, generate_text(seed, 60), "yy", "bulk") for seed in range(300)]
    test_groups = [
        ("xx", "terse"),
        ("xx", None),
        (None, "rare"),
        ("yy", "rare"),
        ("rare", "rare"),
    ]
    rows += [
        (doc_id, generate_text(99, 60, LONG_SYLLABLES), *group)
        for doc_id, group in enumerate(test_groups, start=1)
    ]
    evaluated_df = quality.evaluate_quality(documents(spark, rows), min_documents=20)
    assert collect_sorted_rows(
        evaluated_df.select("doc_id", "kept", "failed_signals").distinct()
    ) == [
        (0, True, []),
        (1, False, ["word_length"]),
        (2, True, []),
        (3, True, []),
        (4, False, ["word_length"]),
        (5, False, ["word_length"]),
    ]


def test_merges_sketches_from_two_crawls_into_combined_thresholds(spark):
    signals = {
        "value": quality.QualitySignal("double(id)", 0, two_sided=True),
        "unknown": quality.QualitySignal("double(NULL)", 0),
    }
    first_df, second_df = (
        quality.sketch_signals(
            spark.range(start, start + 50_000).selectExpr("id", "'xx' AS lang"),
            ["lang"],
            signals,
        )
        for start in (0, 50_000)
    )
    rows = quality.fit_thresholds(
        first_df.union(second_df), ["lang"], signals, spreads=0, min_documents=1
    ).collect()
    assert sorted(row.depth for row in rows) == [0, 1]
    for row in rows:
        assert row.documents == 100_000 and row.fences.unknown is None
        assert tuple(row.fences.value) == pytest.approx((25_000, 75_000), abs=500)


def test_small_corpus_uses_only_base_rules(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    rows = [
        (1, None),
        (2, generate_text(1, 49)),
        (3, generate_text(1, 50)),
        (3, generate_text(1, 50)),
        (3, ""),
        (None, half_repeated),
    ]
    docs_df = with_colliding_columns(
        documents(
            spark,
            [
                *rows,
                (
                    4,
                    f"{generate_text(1, 16)} {generate_text(2, 30)} {generate_text(1, 16)}",
                ),
            ],
        )
    )
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df.select("doc_id")
    ) == [(None,), (3,), (3,)]
    assert_colliding_columns_preserved(filtered_df.collect())
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
