"""Tests for shard assignment, checked against the expected stratified ordering."""

from collections import Counter

import pytest

from martwright.llm import queries
from martwright.llm.sharding import assign_shards, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

ROW_COUNTS_BY_SOURCE = {"hot": 700, "warm": 211, None: 90, "tiny": 2}
ROWS = [
    (n, "text", None, source)
    for n, source in enumerate(
        name for name, size in ROW_COUNTS_BY_SOURCE.items() for _ in range(size)
    )
]


def test_shards_are_stratified_by_source_and_deterministic_per_seed(
    spark, like_a_cluster
):
    docs_df = documents(spark, ROWS)
    assignments = collect_sorted_rows(
        assign_shards(docs_df, 7).select("shard", "slot", "source", "doc_id")
    )
    fractional_ranks = sorted(
        ((rank + 0.5) / size, name or "")
        for name, size in ROW_COUNTS_BY_SOURCE.items()
        for rank in range(size)
    )
    assert [source or "" for _, _, source, _ in assignments] == [
        name for _, name in fractional_ranks
    ]
    assert sorted(row[3] for row in assignments) == list(range(len(ROWS)))

    shard_sizes = Counter(row[0] for row in assignments)
    source_counts = Counter((row[0], row[2]) for row in assignments)
    assert set(shard_sizes.values()) == {143, 144}
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    assert all(
        abs(source_counts[shard, name] - size / 7) < 2
        for shard in range(7)
        for name, size in ROW_COUNTS_BY_SOURCE.items()
    )

    assert (
        collect_sorted_rows(
            assign_shards(docs_df.repartition(5), 7).select(
                "shard", "slot", "source", "doc_id"
            )
        )
        == assignments
    )
    assert (
        collect_sorted_rows(
            assign_shards(docs_df, 7, seed=1).select(
                "shard", "slot", "source", "doc_id"
            )
        )
        != assignments
    )


def test_edge_case_rows_get_unique_slots_and_duplicates_span_shards(spark):
    rows = [(1, "again")] * 20 + [
        (None, None),
        (None, ""),
        (2, generate_text(1, 100_000)),
        (2, "other"),
    ]
    rows += [(doc_id, "once") for doc_id in range(10, 46)]
    sharded_rows = assign_shards(
        with_colliding_columns(documents(spark, rows)), 4
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert len({(row.shard, row.slot) for row in sharded_rows}) == 60
    assert len({row.shard for row in sharded_rows if row.doc_id == 1}) == 4
    assert_colliding_columns_preserved(sharded_rows, "shard", "slot")


def test_empty_input_and_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(documents(spark, []), 0)


def test_written_shards_are_sorted_by_slot(spark, tmp_path, like_a_cluster):
    write_shards(
        spark.range(99).selectExpr("int(id % 3) AS shard", "id DIV 3 AS slot"),
        f"{tmp_path}/shards",
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ] == list(range(33))


def test_document_shards_with_fewer_rows_than_shards(spark, tmp_path):
    documents(spark, [(1, None, None, "a"), (2, "é", None, "b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(queries.document_shards(spark, str(tmp_path))) == [
        (1, 8, 0, "rows", 0, 0, None, "a"),
        (2, 10, 235179326, "rows", 12, 0, None, "b"),
    ]
