"""Key salting for skewed joins.

Adaptive query execution only splits the skewed partitions it detects, and beyond 2,000 shuffle partitions Spark
reports averaged block sizes. Hot keys are therefore identified up front. Their rows are spread across several salts,
and only the matching rows on the other side of the join are replicated, once per salt.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from martwright.frames import estimate_input_bytes, create_literal_df

SALT = "_salt"

# Approximate amount of input sampled to detect hot keys. It affects the query plan, never the result.
SAMPLE_BYTES = 2**30

_UNKNOWN_SIZE_BYTES = 2**63 - 1
_KEY_HASH = "_key_hash"
_SALT_COUNT = "_salts"


def may_be_skewed(rows: DataFrame, other_df: DataFrame) -> bool:
    """Return whether ``rows`` exceeds the advisory partition size and ``other_df`` is too large to broadcast."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    advisory_size = rows.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    advisory_bytes = getattr(
        rows.sparkSession._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)
    if rows.isStreaming or estimate_input_bytes(rows) <= advisory_bytes:
        return False
    return (
        other_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > sql_conf.autoBroadcastJoinThreshold()
    )


def salts_by_key(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of salts it needs. Collects at most one key per shuffle partition."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    input_bytes = estimate_input_bytes(rows)
    fraction = (
        SAMPLE_BYTES / input_bytes
        if SAMPLE_BYTES < input_bytes < _UNKNOWN_SIZE_BYTES
        else 1.0
    )
    sample_df = rows.select(_key_hash(keys).alias(_KEY_HASH)).sample(fraction, seed=0)
    top_counts = dict(
        sample_df.rollup(_KEY_HASH)
        .count()
        .orderBy(desc("count"))
        .limit(num_partitions + 1)
        .collect()
    )
    rows_per_partition = top_counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(count / rows_per_partition)
        for key, count in top_counts.items()
        if count > max(rows_per_partition, 100)
    }


def add_salt(
    rows: DataFrame, keys: Sequence[str], salt_counts: dict[int, int]
) -> DataFrame:
    """Add a salt column, derived from the partition ID so that it is deterministic across task retries."""
    salt_count_df = _with_salt_count(rows, keys, salt_counts)
    return salt_count_df.withColumn(SALT, spark_partition_id() % col(_SALT_COUNT)).drop(
        _SALT_COUNT
    )


def replicate_for_salts(
    other_df: DataFrame, keys: Sequence[str], salt_counts: dict[int, int]
) -> DataFrame:
    """Replicate each row once per salt of its key."""
    salt_count_df = _with_salt_count(other_df, keys, salt_counts)
    return salt_count_df.withColumn(
        SALT, explode(sequence(lit(0), col(_SALT_COUNT) - 1))
    ).drop(_SALT_COUNT)


def _with_salt_count(
    rows: DataFrame, keys: Sequence[str], salt_counts: dict[int, int]
) -> DataFrame:
    hot_keys_df = create_literal_df(
        rows.sparkSession,
        {_KEY_HASH: "bigint", _SALT_COUNT: "int"},
        salt_counts.items(),
    )
    joined_df = rows.join(
        broadcast(hot_keys_df), _key_hash(keys) == col(_KEY_HASH), "left"
    )
    return joined_df.withColumn(_SALT_COUNT, coalesce(_SALT_COUNT, lit(1))).drop(
        _KEY_HASH
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)
