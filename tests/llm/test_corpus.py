"""Tests for joining per-key decisions back to full document rows."""

from collections import Counter

from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from martwright.llm.corpus import ROW_KEY_COL, join_decisions_to_docs, row_key
from martwright.scratch import materialize
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)


def test_join_spreads_skewed_key_across_partitions(spark, like_a_cluster, configure):
    rows = [(doc_id, "text") if doc_id % 2 else (None, None) for doc_id in range(2000)]
    docs_df = with_colliding_columns(documents(spark, rows))
    keys_df = docs_df.select(
        row_key(docs_df).alias(ROW_KEY_COL), monotonically_increasing_id().alias("slot")
    )
    decisions_df = materialize(keys_df.repartition(8))
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )

    joined_df = join_decisions_to_docs(docs_df, decisions_df)
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert joined_df.columns == [*docs_df.drop("slot").columns, "slot"]
    assert Counter(row[:2] for row in actual) == Counter(rows) and len(
        {row.slot for row in actual}
    ) == len(rows)
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 2
    assert_colliding_columns_preserved(actual, "slot")
