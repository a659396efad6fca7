"""Tests for source mixing, checked against a sequential weighted fair queuing reference."""

from collections import Counter
from random import Random

import pytest

from martwright.llm import queries
from martwright.llm.corpus import seeded_shuffle_key
from martwright.llm.mixing import allocate_budget, plan_mix
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)


def test_redistributes_budget_exceeding_source_capacity():
    capacities = {"a": 10, "b": 45, None: 900, "out": 900}
    weights = {"a": 3, "b": 2, None: 1}
    assert allocate_budget(capacities, weights, 120) == {
        "a": 10,
        "b": 45,
        None: 65,
        "out": 0,
    }
    assert allocate_budget(capacities, weights, 12) == {
        "a": 6,
        "b": 4,
        None: 2,
        "out": 0,
    }


def test_schedule_matches_weighted_fair_queuing(spark, like_a_cluster):
    rng = Random(0)
    sources = rng.choices(["Z", "a", "é", None], [60, 2, 20, 18], k=400)
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, rng.randint(1, 30)), None, source)
            for n, source in enumerate(sources)
        ],
    )
    mix = plan_mix(docs_df, queries.rotating_weights)
    weights = {"Z": 1, "a": 2, "é": 3, None: 1}

    shuffled_rows = mix.sizes.orderBy(seeded_shuffle_key(0)).collect()
    queues = {
        source: [row for row in shuffled_rows if row.source == source] * 3
        for source in weights
    }
    budget = sum(row["size"] for row in shuffled_rows)
    consumed = Counter()
    expected = []
    while True:
        active_sources = [source for source in weights if queues[source]]
        source = min(
            active_sources,
            key=lambda name: (
                (consumed[name] + queues[name][0]["size"]) / weights[name],
                name or "",
            ),
        )
        row = queues[source].pop(0)
        if consumed.total() + row["size"] > budget:
            break
        expected.append((consumed.total(), row.row_key.doc_id))
        consumed[source] += row["size"]
    assert (
        collect_sorted_rows(mix.documents("offset").select("offset", "doc_id"))
        == expected
    )

    allocations = mix.accounts().collect()
    assert len(allocations) == 400 and all(
        row.taken <= 3 * row["size"] for row in allocations
    )
    for source in weights:
        source_rows = [row for row in allocations if row.source == source]
        assert (
            sum(row.taken for row in source_rows)
            == consumed[source]
            == pytest.approx(source_rows[0].target, abs=30)
        )
        assert source_rows[0].source_size == sum(row["size"] for row in source_rows)
    assert not queues["a"]


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, " \n"),
        (None, "a b"),
        (3, "c\xa0d e"),
        (3, "c\xa0d e"),
        (4, long_text),
    ]
    docs_df = with_colliding_columns(documents(spark, [*rows, (5, "f", None, "out")]))
    mix = plan_mix(docs_df, {None: 1, "out": 0}, budget_share=2, max_epochs=2)
    assert collect_sorted_rows(mix.accounts().select("doc_id", "size", "taken")) == [
        (None, 2, 4),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 8),
        (4, 100_000, 200_000),
        (5, 1, 0),
    ]
    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns and Counter(
        row.doc_id for row in mixed_df.collect()
    ) == {None: 2, 3: 4, 4: 2}
    assert_colliding_columns_preserved(mixed_df.collect())


def test_empty_input(spark):
    mix = plan_mix(documents(spark, []), queries.rotating_weights)
    assert mix.accounts().collect() == mix.documents().collect() == []
