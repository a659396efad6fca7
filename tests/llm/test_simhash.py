"""Tests for SimHash near-duplicate clustering, checked against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from martwright.llm import queries, simhash
from martwright.llm.corpus import read_corpus_table
from tests.comparison import collect_sorted_rows, scale_folder
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "A\tb", "a b c d", "É\xa0b\x1cc İ d e", "a b " * 40_000],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text, 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius_at_every_depth(radius):
    fixed_bits = 0
    while (
        len(free_bits := [1 << bit for bit in range(64) if not fixed_bits >> bit & 1])
        > radius
    ):
        masks = simhash.covering_masks(radius, fixed_bits)
        assert all(
            mask & fixed_bits == fixed_bits and mask != fixed_bits for mask in masks
        )
        assert all(
            any(not mask & sum(flipped_bits) for mask in masks)
            for flipped_bits in combinations(free_bits, radius)
        )
        fixed_bits = masks[-1]


def test_finds_all_pairs_in_oversized_buckets(spark, like_a_cluster):
    rng = Random(0)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(2)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(14), 3))
        for centre in centres
        for _ in range(150)
    }
    fingerprints |= {5, 5 - 2**63}
    edges_df = simhash.link_fingerprints(
        table(spark, {"fingerprint": "bigint"}, zip(fingerprints)),
        radius=2,
        max_bucket=4,
    )
    assert set(collect_sorted_rows(edges_df)) == {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= 2
    }


def test_sample_document_clusters_match_brute_force(spark):
    folder = scale_folder("sf0.001")
    rows = read_corpus_table(spark, folder, "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in rows}
    cluster_ids = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2:
            merged_ids = cluster_ids[left], cluster_ids[right]
            cluster_ids = {
                doc_id: min(merged_ids) if label in merged_ids else label
                for doc_id, label in cluster_ids.items()
            }
    assert len(set(cluster_ids.values())) < len(cluster_ids)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, folder)) == expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    short_text = generate_text(2, 30)
    rows = [
        (4, None),
        (3, ""),
        (7, long_text),
        (6, long_text + " more"),
        (8, short_text),
        (8, short_text),
        (None, generate_text(3, 9)),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    clusters_df = simhash.near_duplicate_classes(docs_df).drop("fingerprint")
    assert collect_sorted_rows(clusters_df) == [
        (None, None),
        (3, 3),
        (4, 3),
        (6, 6),
        (7, 6),
        (8, 8),
        (8, 8),
    ]
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df.select("doc_id")
    ) == [(None,), (3,), (6,), (8,)]
    assert_colliding_columns_preserved(deduped_df.collect())


def test_empty_input_and_invalid_radius(spark):
    assert simhash.near_duplicate_classes(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="radius"):
        simhash.link_fingerprints(spark.range(1), radius=9)
