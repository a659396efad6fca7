"""Tests for benchmark contamination detection, checked against brute force. The benchmark items are synthetic."""

import math
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import array, expr

from martwright.llm import decontamination, queries
from martwright.llm.corpus import TABLES, read_corpus_table
from martwright.llm.decontamination import LeakSearchConfig
from martwright.llm.window_hashes import (
    SEGMENT_WORDS,
    split_into_segments,
    window_fingerprints,
    hash_words,
)
from tests.comparison import collect_sorted_rows, scale_folder
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)


def test_window_fingerprints_match_reference_simhash(spark):
    words = generate_text(1, SEGMENT_WORDS + 77).split()
    shapes = [(0, 5), (1, 7), (3, 4)]
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]

    def simhash(window_hashes):
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in window_hashes) > len(window_hashes)
        )

    hashed_df = documents(spark, [(1, " ".join(words))]).select(
        hash_words("text").alias("words")
    )
    shapes_col = array(
        *(
            expr(f"struct({level} AS level, {tiles} AS tiles)")
            for level, tiles in shapes
        )
    )
    windows_df = window_fingerprints(
        split_into_segments(hashed_df, 40), shapes_col, 3, 7
    )
    actual = collect_sorted_rows(
        windows_df.selectExpr("width", "first + start", "fingerprint")
    )
    assert [
        (width, start, fingerprint % 2**64) for width, start, fingerprint in actual
    ] == [
        (tiles << level, start, simhash(hashes[start : start + (tiles << level)]))
        for level, tiles in shapes
        for start in range(0, len(words) - (tiles << level) + 1, 2**level)
    ]


@pytest.mark.parametrize(("radius", "blocks"), [(7, 4), (5, 3), (3, 4)])
def test_block_index_finds_all_fingerprints_within_hamming_radius(
    spark, radius, blocks
):
    rng = Random(0)
    base_hash = 2**63 + 12345
    columns = {"fingerprint": "bigint", "width": "int", "flips": "int"}
    distances = [distance for distance in range(radius + 3) for _ in range(60)]
    rows = [
        ((base_hash ^ sum(1 << bit for bit in rng.sample(range(64), n))) - 2**63, 8, n)
        for n in distances
    ]
    index_df = table(
        spark, columns, [(base_hash - 2**63, 8), (base_hash - 2**63, 9)]
    ).drop("flips")
    matches_df = decontamination.match_fingerprints(
        table(spark, columns, rows), index_df, LeakSearchConfig(5, 0.8, radius, blocks)
    )
    assert set(collect_sorted_rows(matches_df.select(*columns))) == {
        row for row in rows if row[2] <= radius
    }


def test_finds_exact_copies_at_any_offset_and_length_with_sharded_index(
    spark, like_a_cluster
):
    items = {
        length: generate_text(length, length)
        for length in (5, 8, 9, 18, 19, 38, 39, 61, 300)
    }
    cases = [
        (length, offset)
        for length in items
        for offset in (*range(9), SEGMENT_WORDS - 3)
    ]
    rows = [
        (doc_id, f"{generate_text(0, offset)} {items[length].upper()}!")
        for doc_id, (length, offset) in enumerate(cases)
    ]
    benchmark_df = table(spark, TABLES["benchmark"], items.items())
    leaks_df = decontamination.find_leaks(
        documents(spark, rows), benchmark_df, LeakSearchConfig(max_index_rows=5000)
    )
    assert collect_sorted_rows(leaks_df) == [
        (doc_id, length, 1.0, offset) for doc_id, (length, offset) in enumerate(cases)
    ]


def test_handles_edited_copies_and_edge_case_documents_and_items(spark):
    item = generate_text(1, 54)
    filler = generate_text(2, 40)
    words = item.split()
    edited = " ".join([*words[:20], "changed", *words[21:]])
    truncated = " ".join(words[:35])
    shared_prefix_item = f"{' '.join(words[:8])} {generate_text(3, 30)}"
    items = [
        (1, item),
        (1, item),
        (2, shared_prefix_item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, generate_text(4, 20)),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{filler} {edited} {filler}"),
        (4, f"too short {truncated} {filler}"),
    ]
    rows += [
        (5, f"{generate_text(5, 50_000)}\n{item}"),
        (6, item),
        (6, item),
        (6, filler),
        (None, generate_text(4, 20)),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    benchmark_df = with_colliding_columns(table(spark, TABLES["benchmark"], items))

    overlap_weight = 41 + 4 / (1 + math.log(2))
    assert collect_sorted_rows(decontamination.find_leaks(docs_df, benchmark_df)) == [
        (None, None, 1.0, 0),
        (3, 1, pytest.approx(overlap_weight / (overlap_weight + 10)), 40),
        (5, 1, 1.0, 50_000),
        (6, 1, 1.0, 0),
    ]
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df.select("doc_id")
    ) == [(1,), (2,), (4,), (6,)]
    assert_colliding_columns_preserved(clean_df.collect())


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = decontamination.flag_contaminated(
        documents(spark, [(1, "a")]), table(spark, TABLES["benchmark"], [])
    )
    assert collect_sorted_rows(flagged_df) == [(1, False, 0, None, None, None)]


def test_flags_supplied_documents_containing_benchmark_items(spark):
    folder = scale_folder("sf0.01")
    items = [
        row.text for row in read_corpus_table(spark, folder, "benchmark").collect()
    ]
    texts = dict(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    rows = queries.benchmark_contamination(spark, folder).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        len(rows) == len(texts) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert all(
        any(item[:30].lower() in texts[doc_id].lower() for item in items)
        for doc_id in flagged_ids
    )
