"""Near-duplicate clustering with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

Only distinct fingerprints are shuffled. A covering family of bit masks guarantees that any two fingerprints within
the Hamming radius share a bucket in some hash table, so there are no false negatives. Small buckets are compared
pairwise. Oversized buckets are split recursively, with masks over the bits in which their members may still differ,
until every bucket is small.
"""

from __future__ import annotations

from itertools import cycle, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from martwright.frames import nested_literal, union_all
from martwright.llm.corpus import (
    DOC_ID_COL,
    ROW_KEY_COL,
    TEXT_COL,
    join_decisions_to_docs,
    row_key,
    drop_rejected_docs,
)
from martwright.llm.inference import with_model_columns
from martwright.operators.components import connected_components, replace_with_component
from martwright.operators.lookups import lookup
from martwright.scratch import materialize, materialize_with_metrics

HASH_SEED = 42

# The number of hash tables, 2 ** (radius + 1) - 1, doubles with each bit of radius.
MAX_RADIUS = 4

_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the XXH64 hashes of the text's word shingles.

    Only A-Z are lower-cased. A text shorter than ``shingle_words`` is a single shingle, and one without words gives 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add each document's ``fingerprint``. Null text is treated as empty."""

    def fingerprint_batch(texts: list[str]) -> dict[str, list[int]]:
        return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}

    return with_model_columns(
        docs, TEXT_COL, {"fingerprint": "bigint"}, fingerprint_batch
    )


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return masks that include ``fixed_bits``, such that any ``radius`` other bits are all excluded by some mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``, and mask ``v`` keeps the bits whose
    vector has an odd dot product with ``v``. For any ``radius`` vectors, some non-zero ``v`` is orthogonal to them all.
    Unit vectors are assigned first, so that every mask gains a bit as long as more than ``radius`` bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not bit & fixed_bits
    ]
    assignments = list(zip(free_bits, cycle(vectors)))
    return [
        fixed_bits
        + sum(bit for bit, vector in assignments if (vector & v).bit_count() % 2)
        for v in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 2, max_bucket: int = 64
) -> DataFrame:
    """Return all (``left``, ``right``) pairs of distinct fingerprints within Hamming distance ``radius``.

    A pair may appear more than once. ``max_bucket`` caps the number of fingerprints collected per bucket. It affects
    performance only, not which pairs are found.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket < 2**radius:
        raise ValueError(
            f"The radius must be 0 to {MAX_RADIUS}, and max_bucket at least 2 ** radius"
        )
    bucket_cols = ["mask", "bits"]
    is_oversized = col("size") > max_bucket
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("parent", lit(0).cast("bigint"))
    )
    parent_masks, edge_dfs = [0], []
    while parent_masks:
        child_masks = {
            str(parent): covering_masks(radius, parent) for parent in parent_masks
        }
        masks = nested_literal(child_masks, "map<string,array<bigint>>")[
            col("parent").cast("string")
        ]
        hashed = pending.withColumn("mask", explode(masks)).withColumn(
            "bits", expr("fingerprint & mask")
        )
        bucket_sizes = (
            hashed.groupBy(*bucket_cols)
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        candidates = lookup(hashed.drop("parent"), bucket_sizes, bucket_cols).filter(
            "size IS NOT NULL"
        )
        members, metrics = materialize_with_metrics(
            candidates, crowded=collect_set(when(is_oversized, col("mask")))
        )
        edge_dfs.append(
            _link_within_buckets(members.filter(~is_oversized), bucket_cols, radius)
        )
        pending = members.filter(is_oversized).selectExpr(
            "fingerprint", "mask AS parent"
        )
        parent_masks = metrics["crowded"]
    return union_all(edge_dfs)


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket: int = 64
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its cluster.

    Null and empty texts have fingerprint 0 and are clustered like any other. Long texts are not truncated. Duplicate
    rows are returned individually. Null ids are ignored when choosing ``component_id``, so it is null only for a
    cluster whose ids are all null.
    """
    return _assign_duplicate_classes(
        docs.select(DOC_ID_COL, TEXT_COL), DOC_ID_COL, shingle_words, radius, max_bucket
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket: int = 64
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, with all its columns: the one with the lowest id, nulls first.

    Ties on id are broken by row content, and identical rows are deduplicated.
    """
    clusters = _assign_duplicate_classes(
        docs.select(row_key(docs).alias(ROW_KEY_COL), TEXT_COL),
        ROW_KEY_COL,
        shingle_words,
        radius,
        max_bucket,
    )
    is_representative = col(ROW_KEY_COL) == col("component_id")
    decisions, metrics = materialize_with_metrics(
        clusters.groupBy(ROW_KEY_COL, is_representative.alias("stays")).count(),
        repeated=count_if(expr("stays AND count > 1")),
    )
    if metrics["repeated"]:
        return join_decisions_to_docs(
            docs, decisions.filter("stays").select(ROW_KEY_COL)
        )
    return drop_rejected_docs(docs, decisions.filter("NOT stays"))


def _assign_duplicate_classes(
    docs: DataFrame, key_col: str, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    fingerprints = materialize(with_fingerprints(docs, shingle_words).drop(TEXT_COL))
    components = connected_components(
        link_fingerprints(fingerprints, radius, max_bucket)
    )
    clustered = materialize(
        replace_with_component(
            fingerprints.withColumn("class", col("fingerprint")), "class", components
        )
    )
    min_keys = (
        clustered.groupBy("class")
        .agg(F.min(key_col).alias("lowest"), count("*").alias("size"))
        .filter("size > 1")
    )
    component_id = coalesce("lowest", key_col).alias("component_id")
    return lookup(clustered, min_keys, ["class"]).select(
        key_col, "fingerprint", component_id
    )


def _link_within_buckets(
    members: DataFrame, bucket_cols: list[str], radius: int
) -> DataFrame:
    buckets = members.groupBy(*bucket_cols).agg(
        collect_set("fingerprint").alias("members")
    )
    is_within_radius = f"other -> other > left AND bit_count(other ^ left) <= {radius}"
    return buckets.selectExpr("members", "explode(members) AS left").selectExpr(
        "left", f"explode(filter(members, {is_within_radius})) AS right"
    )
