"""Merge-on-read upserts that keep the latest version of each key.

Rewriting a large fact table for every batch would cost far more than processing the batch. Instead, each batch only
appends new rows and corrections, which record the superseded version in ``replaces``. Readers filter out the
superseded versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martwright.operators.lookups import disable_broadcast

# The version stored for a row's key when the row arrived, or null if the key was new.
REPLACES = "replaces"


def classify_change(version_col: str) -> Column:
    """Return ``new`` if no version is stored, ``newer`` if ``version_col`` is strictly later, else ``stale``."""
    return (
        when(col(REPLACES).isNull(), "new")
        .when(col(version_col) > col(REPLACES), "newer")
        .otherwise("stale")
    )


def get_latest_versions(
    stored_df: DataFrame, key_col: str, version_col: str
) -> DataFrame:
    """Return the latest stored version of each key as ``replaces``. Reads only the key and version columns."""
    return stored_df.groupBy(key_col).agg(F.max(version_col).alias(REPLACES))


def classify_updates(
    updates_df: DataFrame, stored_df: DataFrame, key_col: str, version_col: str
) -> DataFrame:
    """Add the ``replaces`` and ``outcome`` columns to ``updates_df``, which must have one row per key."""
    joined_df = updates_df.join(
        disable_broadcast(get_latest_versions(stored_df, key_col, version_col)),
        key_col,
        "left",
    )
    return joined_df.withColumn("outcome", classify_change(version_col))


def classify_update_history(
    updates_df: DataFrame, key_col: str, version_col: str, batch_col: str
) -> DataFrame:
    """Classify updates as ``classify_updates`` would if the batches were applied in ascending order.

    The stored version is the maximum over all earlier batches. The number of rows per key in each batch must be
    bounded, because all rows for a key go to one window partition.
    """
    prior_batches = (
        Window.partitionBy(key_col)
        .orderBy(col(batch_col).cast("bigint"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return updates_df.withColumn(
        REPLACES, F.max(version_col).over(prior_batches)
    ).withColumn("outcome", classify_change(version_col))


def apply_corrections(
    df: DataFrame, corrections_df: DataFrame, key_col: str, version_col: str
) -> DataFrame:
    """Return the current version of every row. No shuffle is needed if the corrections can be broadcast."""
    superseded_df = corrections_df.select(key_col, col(REPLACES).alias(version_col))
    all_versions_df = df.unionByName(corrections_df.select(*df.columns))
    return all_versions_df.join(
        superseded_df, [key_col, version_col], "left_anti"
    ).select(*df.columns)
