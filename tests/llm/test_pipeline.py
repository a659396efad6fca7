"""Per-stage and end-to-end tests for the corpus pipeline. The toxic terms are made-up nonsense words."""

from collections import Counter

import corpus_pipeline
from martwright.llm.corpus import TABLES
from martwright.scratch import materialize
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)

BENCHMARK_TEXT = generate_text(999, 30)
CLEAN_ROWS = [
    (n, generate_text(n, 80), "xx", "large" if n % 4 else "small") for n in range(60)
]
TOXIC_ROWS = [
    (
        n,
        f"blarg {generate_text(n, 30)} zorkface {generate_text(-n - 50, 30)} zorkhead",
        "xx",
        "large",
    )
    for n in range(100, 120)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[1][1].upper()),
    (201, CLEAN_ROWS[1][1]),
    CLEAN_ROWS[2],
]
EDGE_CASE_ROWS = [
    (300, None),
    (301, ""),
    (None, generate_text(302, 20_000), None, "large"),
]
CONTAMINATED_ROWS = [
    (400, f"{generate_text(400, 300)} {BENCHMARK_TEXT}", "xx", "small")
]


def write_tables(spark, folder, rows):
    labels = [
        (row[0], 1, int(row in TOXIC_ROWS))
        for row in rows
        if row in CLEAN_ROWS or row in TOXIC_ROWS[:15]
    ]
    with_colliding_columns(documents(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, TABLES["labels"], labels).write.parquet(f"{folder}/labels.parquet")
    table(spark, TABLES["benchmark"], [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    folder = write_tables(
        spark,
        tmp_path,
        CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + EDGE_CASE_ROWS + CONTAMINATED_ROWS,
    )
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = {"input": Counter(row.doc_id for row in docs_df.collect())}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())
        assert name == "sharding" or docs_df.dtypes == input_df.dtypes

    assert ids_by_stage["input"] - ids_by_stage["toxicity"] == Counter(
        row[0] for row in TOXIC_ROWS
    )
    assert ids_by_stage["toxicity"] - ids_by_stage["near_dedup"] == Counter(
        [2, 200, 201, 301]
    )
    assert ids_by_stage["near_dedup"] - ids_by_stage["decontamination"] == Counter(
        [400]
    )
    assert (
        set(ids_by_stage["mixing"]) <= set(ids_by_stage["decontamination"])
        and ids_by_stage["mixing"][0] == 3
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and {
        row.shard for row in docs_df.collect()
    } == set(range(24))
    assert_colliding_columns_preserved(docs_df.collect(), "shard", "slot")


def test_cli_writes_output_partitioned_by_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main(
        [write_tables(spark, tmp_path, CLEAN_ROWS), str(tmp_path / "shards")]
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 24
    assert sorted(
        row[:2] for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == [r[:2] for r in CLEAN_ROWS]


def test_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert result_df.collect() == [] and result_df.columns[-2:] == ["shard", "slot"]
