"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate, then mix and shard.

Each stage takes the session, the previous stage's output, and the directory of the corpus tables. Its result is
materialized as Parquet and read back, so losing an executor recomputes at most one stage. All stages but the last
preserve their input columns, including extra ones, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from martwright.llm.corpus import read_corpus_table
from martwright.scratch import new_scratch_path, scratch_scope
from martwright.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. All texts without words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item anywhere in their text. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reweight the sources, including null. A row is emitted each time it is sampled, and never if it has no words."""
    return mixing.plan_mix(
        docs, queries.rotating_weights, max_epochs=queries.MAX_EPOCHS
    ).documents()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, overwriting existing ones. Repeats of a document are spread out."""
    return sharding.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. A stage's scratch tables are deleted once its result is saved."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a folder of corpus tables into training shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_path", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    sharding.write_shards(run(spark, args.folder), args.output_path)


if __name__ == "__main__":
    main()
