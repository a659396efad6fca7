"""Corpus table schemas, and helpers that join decisions computed on narrow projections back to full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from martwright.frames import to_ddl, estimate_input_bytes, quoted, string_columns
from martwright.operators import skew
from martwright.operators.lookups import lookup
from martwright.scratch import materialize_with_metrics

DOC_ID_COL = "doc_id"
TEXT_COL = "text"
ROW_KEY_COL = "row_key"

TABLES = {
    "documents": {
        DOC_ID_COL: "bigint",
        **string_columns(TEXT_COL, "lang", "source"),
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", **string_columns("url", "html")},
    "labels": {DOC_ID_COL: "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", TEXT_COL: "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        **string_columns("role", TEXT_COL),
    },
}

# Row count threshold for broadcasting a table of ids or other fixed-width values. Larger tables are shuffled.
MAX_BROADCAST_ROWS = 1_000_000

# Spark reads a file of up to this size in a single task, regardless of how expensive it is to process.
SMALL_FILE_BYTES = 2**25


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{folder}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a single small file across all cores before expensive work. Other inputs are returned unchanged."""
    if estimate_input_bytes(df) <= SMALL_FILE_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def materialize_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Materialize a table of fixed-width values, and add a broadcast hint if its row count is within the threshold."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return (
        broadcast(materialized_df)
        if metrics["rows"] <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def row_key(docs: DataFrame) -> Column:
    """Build a key from the document id and a full-row hash, to distinguish rows with null or duplicate ids."""
    columns = [col(quoted(name)) for name in docs.columns]
    row_hash = xxhash64(
        *(column.cast("string") for column in columns),
        *(column.isNull() for column in columns),
    )
    return struct(col(DOC_ID_COL), row_hash.alias("content"))


def seeded_shuffle_key(seed: int, *extra_cols: Column | str) -> Column:
    """Build a sort key for a seeded shuffle from ``row_key``. The content hash is used only when the id is null."""
    key = col(ROW_KEY_COL)
    return xxhash64(
        lit(seed),
        key[DOC_ID_COL],
        when(key[DOC_ID_COL].isNull(), key["content"]),
        *extra_cols,
    )


def join_decisions_to_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """One whole document for each decision that names its ``row_key``, with the decision's other columns added.

    The texts are shuffled once. Equal rows are interchangeable, so they are reduced to one before that shuffle. Only
    if one row is repeated so often that its decisions would crowd a task are they salted, at the cost of another.
    """
    key_col = unique_column_name(docs, ROW_KEY_COL)
    rank_col = unique_column_name(docs, "rank")
    decision_cols = [name for name in decisions.columns if name != ROW_KEY_COL]
    keyed_df = docs.withColumn(key_col, row_key(docs)).drop(*decision_cols)
    ranked_df = keyed_df.withColumn(
        rank_col, expr(f"row_number() OVER (PARTITION BY {key_col} ORDER BY {key_col})")
    )
    deduped_df = ranked_df.filter(col(rank_col) == 1).drop(rank_col)
    if skew.may_be_skewed(decisions, deduped_df) and skew.salts_by_key(
        decisions, [ROW_KEY_COL]
    ):
        doc_col = unique_column_name(decisions, "row")
        doc_struct = struct(*map(quoted, deduped_df.drop(key_col).columns))
        lookup_df = deduped_df.select(
            col(key_col).alias(ROW_KEY_COL), doc_struct.alias(doc_col)
        )
        return (
            lookup(decisions, lookup_df, [ROW_KEY_COL])
            .filter(col(doc_col).isNotNull())
            .select(f"{doc_col}.*", *decision_cols)
        )
    return deduped_df.join(
        decisions.withColumnRenamed(ROW_KEY_COL, key_col), key_col
    ).drop(key_col)


def drop_rejected_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join documents with ``rejected_df`` on ``row_key``. No text is shuffled if the keys can be broadcast."""
    key_col = unique_column_name(docs, ROW_KEY_COL)
    rejected_keys_df = materialize_with_broadcast_hint(
        rejected_df.select(col(ROW_KEY_COL).alias(key_col))
    )
    return docs.join(rejected_keys_df, row_key(docs) == col(key_col), "left_anti")
