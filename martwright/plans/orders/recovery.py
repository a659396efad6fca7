"""Reprocess quarantined orders once their late-arriving customers or products are loaded into the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.frames import LINE_NO_COL, union_all
from martwright.operators.dedup import keep_first
from martwright.operators.lookups import without_match
from martwright.operators.versions import classify_updates
from martwright.plans.orders.star import OrderStar
from martwright.plans.orders.tables import QUARANTINE, RECOVERED
from martwright.plans.orders.validation import VALUE_COLUMNS
from martwright.sources.feeds import ORDER_BATCHES

# Reject reasons that a later master data export can resolve.
RECOVERABLE_REASONS = ("CUSTOMER_NOT_FOUND", "PRODUCT_NOT_FOUND")

# Rows from different files can share a line number, so quarantine_id breaks ties.
_SORT_COLUMNS = (LINE_NO_COL, "quarantine_id")


def reprocess_quarantine(star: OrderStar, label: str = "reprocess") -> DataFrame:
    """Reprocess the recoverable rejects as a new batch and return the outcome of each row.

    The quarantine is append-only: rows that fail again are appended under the new run. A row quarantined several
    times, by a replay or an earlier attempt, is retried once, and never again after it passes validation. A recovered
    order keeps its original source batch.
    """
    recoverable_df = star.warehouse.read(QUARANTINE).filter(
        col("reason_code").isin(*RECOVERABLE_REASONS)
    )
    deduped_df = keep_first(
        recoverable_df, [LINE_NO_COL, *ORDER_BATCHES], ["quarantine_id"]
    )
    pending_df = without_match(
        deduped_df,
        star.warehouse.read(RECOVERED).select("quarantine_id"),
        ["quarantine_id"],
    )
    retry_df = pending_df.selectExpr(
        *_SORT_COLUMNS, *ORDER_BATCHES, "source_batch", "reason_code AS first_reason"
    )
    batch = star.prepare(label, retry_df, _SORT_COLUMNS)
    classified_df = classify_updates(
        batch.offers, star.versions_near(batch), "order_id", "updated_at"
    )
    star.commit(batch)

    valid_df = batch.valid.join(
        classified_df.select("quarantine_id", "outcome"), "quarantine_id", "left"
    )
    outcome_dfs = [
        valid_df.fillna({"outcome": "duplicate"}),
        batch.rejects.withColumn("outcome", lit("rejected")),
    ]
    return union_all(df.drop(*VALUE_COLUMNS) for df in outcome_dfs).selectExpr(
        LINE_NO_COL, "order_id", "first_reason", "reason_code AS new_reason", "outcome"
    )
