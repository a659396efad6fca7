"""Compute the result of loading numbered batches in ascending order, using all batches at once.

Reports over the whole feed use this instead of loading each batch in turn. It gives the same result with one shuffle
and no writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, pmod, struct, when, xxhash64

from martwright.frames import LINE_NO_COL, conform_to_schema, unpivot_entries
from martwright.functions.dates import cut_to_seconds, year_month
from martwright.functions.numbers import AMOUNT_TYPE
from martwright.operators.dedup import keep_first, keep_latest
from martwright.operators.lookups import disable_broadcast
from martwright.operators.versions import REPLACES, classify_update_history
from martwright.plans.orders.tables import SALE_COLUMNS
from martwright.plans.orders.validation import to_fact_rows
from martwright.scratch import materialize

_ORDER_BATCH_KEY = ("order_id", "batch_no")
_NUM_SALTS = 4096


def get_latest_sales(valid_df: DataFrame) -> DataFrame:
    """Return the latest version of each order, compared at second precision. Ties go to the earliest batch."""
    sort_order = [
        cut_to_seconds("updated_at").desc(),
        "batch_no",
        desc("updated_at"),
        desc(LINE_NO_COL),
    ]
    return conform_to_schema(
        to_fact_rows(keep_first(valid_df, ["order_id"], sort_order)),
        SALE_COLUMNS,
        source_batch="batch_no",
    )


def classify_rows(valid_df: DataFrame) -> DataFrame:
    """Return each valid row's ``outcome`` (new, newer, stale or duplicate) and the version stored before its batch.

    Rows are salted to avoid skew. Only the latest row per order, batch and salt is classified, and the result is
    joined back to the other rows, so no single task processes all duplicates of an order.
    """
    salted_key = [*_ORDER_BATCH_KEY, "_salt"]
    salt = pmod(xxhash64(LINE_NO_COL), _NUM_SALTS).alias("_salt")
    salted_df = materialize(
        valid_df.select(LINE_NO_COL, *_ORDER_BATCH_KEY, "updated_at", salt)
    )
    candidates_df = keep_latest(salted_df, salted_key, "updated_at").withColumn(
        "_version", cut_to_seconds("updated_at")
    )
    latest_line_no = F.max(struct("updated_at", LINE_NO_COL)).over(
        Window.partitionBy(*_ORDER_BATCH_KEY)
    )[LINE_NO_COL]
    classified_df = classify_update_history(
        candidates_df, "order_id", "_version", "batch_no"
    ).select(
        *salted_key,
        "outcome",
        col(REPLACES).alias("stored_updated_at"),
        latest_line_no.alias("_winner"),
    )
    outcome = when(col(LINE_NO_COL) == col("_winner"), col("outcome")).otherwise(
        "duplicate"
    )
    joined_df = salted_df.join(disable_broadcast(classified_df), salted_key)
    return joined_df.select(
        LINE_NO_COL,
        "batch_no",
        "order_id",
        outcome.alias("outcome"),
        "stored_updated_at",
    )


def compute_restatements(valid_df: DataFrame) -> DataFrame:
    """Compute the net sales added, the net sales removed and the running total for each batch and affected month."""
    updates_df = to_fact_rows(keep_latest(valid_df, _ORDER_BATCH_KEY, "updated_at"))
    applied_df = classify_update_history(
        updates_df, "order_id", "updated_at", "batch_no"
    ).filter("outcome != 'stale'")
    sales_entry = struct(year_month("order_datetime").alias("year_month"), "net_amount")
    versions_df = applied_df.select(
        "batch_no",
        sales_entry.alias("added"),
        lag(sales_entry)
        .over(Window.partitionBy("order_id").orderBy("batch_no"))
        .alias("removed"),
    )
    entries_df = unpivot_entries(
        versions_df,
        ["batch_no"],
        "side",
        {side: {"entry": col(side)} for side in ("added", "removed")},
    )
    monthly_df = (
        entries_df.filter("entry IS NOT NULL")
        .groupBy("batch_no", col("entry.year_month").alias("year_month"))
        .agg(
            *(
                expr(f"sum(if(side = '{side}', entry.net_amount, 0))")
                .cast(AMOUNT_TYPE)
                .alias(f"net_{side}")
                for side in ("added", "removed")
            )
        )
    )
    cumulative_window = Window.partitionBy("year_month").orderBy("batch_no")
    return monthly_df.withColumn(
        "net_after",
        F.sum(col("net_added") - col("net_removed")).over(cumulative_window),
    )
