"""Data quality reports on audited transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
)

from martwright.concurrency import run_concurrently
from martwright.frames import (
    LINE_NO_COL,
    aggregate_entries,
    create_literal_df,
    unpivot_entries,
    union_all,
    union_with_label,
)
from martwright.operators.lookups import lookup, with_match
from martwright.operators.outliers import boxplot_stats
from martwright.operators.profile import (
    duplicate_counts,
    find_duplicate_keys,
    find_spelling_conflicts,
)
from martwright.operators.quantiles import exact_quantiles
from martwright.operators.rules import is_satisfied
from martwright.plans.audit.cleaning import (
    IS_PROMOTION,
    ORDER_STATUSES,
    AuditResult,
    quantity_is_invalid,
    replace_empty_with_null,
    filter_regular_sales,
)
from martwright.scratch import materialize

_BEFORE_CAPPING = "transaction_amount_before_capping"

# Maps the scorecard's row count and uniqueness metrics to their columns in duplicate_counts.
_UNIQUENESS_METRICS = {
    "Total rows": "row_count",
    "Exact duplicate rows": "surplus_rows",
    "Duplicate Transaction_ID (business key)": "surplus_by_key",
}


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with the transaction count and the duplicate counts by full row and by transaction ID."""
    return duplicate_counts(df.drop(LINE_NO_COL), "transaction_id")


def build_scorecard(
    raw_df: DataFrame, audit: AuditResult, raw_duplicate_counts: DataFrame | None = None
) -> DataFrame:
    """Compute eleven data quality metrics before and after the audit.

    ``before_count`` is null for metrics that can only be measured after the audit. If ``count_duplicates`` has already
    been computed for the raw data, pass it as ``raw_duplicate_counts`` to avoid shuffling full rows.
    """
    raw_df = replace_empty_with_null(raw_df)
    shared_checks = {
        "Missing Customer_Email": col("customer_email").isNull(),
        "Missing Province": col("province").isNull(),
        "Invalid Quantity (outside 1-20)": quantity_is_invalid(),
    }
    status_metric = "Invalid Order_Status (raw, non-standard)"
    outlier_metric = "Outliers among non-promotion Transaction_Amount"
    late_load_metric = "Late loads (> 24 hours)"
    raw_checks = {
        **shared_checks,
        status_metric: ~is_satisfied(col("order_status").isin(*ORDER_STATUSES)),
    }
    audit_flag_checks = {
        outlier_metric: col("outlier_flag_before_capping"),
        late_load_metric: col("late_load"),
    }
    post_audit_checks = {
        **shared_checks,
        "Order_Date requiring fallback/imputation": col("order_date_was_imputed"),
        "Transaction_Amount mismatched vs formula (Accuracy_Flag)": col(
            "accuracy_flag"
        ),
        status_metric: col("order_status_was_invalid"),
        outlier_metric: ~expr(IS_PROMOTION)
        & audit.fences.excludes("transaction_amount"),
        late_load_metric: col("late_load"),
    }
    metrics_df = union_all(
        [
            _unpivot_uniqueness_metrics(
                (
                    count_duplicates(raw_df)
                    if raw_duplicate_counts is None
                    else raw_duplicate_counts
                ),
                "before_count",
            ),
            _unpivot_uniqueness_metrics(
                _count_audited_duplicates(audit), "after_count"
            ),
            _count_defects(raw_df, before_count=raw_checks),
            _count_defects(
                audit.rows,
                before_count=audit_flag_checks,
                after_count=post_audit_checks,
            ),
        ]
    )
    return metrics_df.groupBy("metric").agg(
        *(
            F.max(count_col).alias(count_col)
            for count_col in ("before_count", "after_count")
        )
    )


def summarize_capping(audit: AuditResult) -> DataFrame:
    """Return one row with the quartiles and outlier fences of non-promotion amounts, and the capped value counts."""
    fences = audit.fences
    is_regular = ~expr(IS_PROMOTION)
    amount = col(_BEFORE_CAPPING)
    fence_stats = {
        "q1": fences.q1,
        "q3": fences.q3,
        "lower_fence": fences.lower,
        "upper_fence": fences.upper,
    }
    return audit.rows.agg(
        count_if(is_regular & amount.isNotNull()).alias("value_count"),
        count_if(is_regular & amount.isNull()).alias("null_count"),
        count_if(~is_regular).alias("promotion_rows"),
        *(stat.cast("double").alias(name) for name, stat in fence_stats.items()),
        count_if(is_regular & (amount < fences.lower)).alias("capped_low"),
        count_if(is_regular & (amount > fences.upper)).alias("capped_high"),
    )


def compute_capping_boxplots(audit: AuditResult) -> DataFrame:
    """Compute box plot statistics for non-promotion amounts ``before`` and ``after`` capping."""
    sales = filter_regular_sales(audit.rows)
    before_stats, after_stats = run_concurrently(
        sales.sparkSession,
        [
            lambda: boxplot_stats(sales, _BEFORE_CAPPING),
            lambda: boxplot_stats(sales, "transaction_amount"),
        ],
    )
    return union_with_label("stage", {"before": before_stats, "after": after_stats})


def summarize_timeliness(flagged_df: DataFrame) -> DataFrame:
    """Summarize load delays and late loads by order date parse method, with an ``all`` row for the overall figures."""
    loads = materialize(
        flagged_df.select("order_date_parse_method", "load_delay_hours", "late_load")
    )
    loads_by_method = loads.withColumn(
        "parse_method", explode(array("order_date_parse_method", lit("all")))
    )
    medians = exact_quantiles(
        loads_by_method, "load_delay_hours", {"median_hours": 0.5}, by=["parse_method"]
    )

    empty_input_placeholder = create_literal_df(
        flagged_df.sparkSession, {"parse_method": "string"}, [("all",)]
    )
    delay = col("load_delay_hours")
    stats_df = (
        union_all([loads_by_method, empty_input_placeholder])
        .groupBy("parse_method")
        .agg(
            count("late_load").alias("row_count"),
            count_if("late_load").alias("late_count"),
            try_divide(100.0 * count_if("late_load"), count("late_load")).alias(
                "late_pct"
            ),
            count_if(delay < 0).alias("negative_count"),
            F.min(delay).alias("min_hours"),
            avg(delay).alias("mean_hours"),
            F.max(delay).alias("max_hours"),
        )
    )
    return lookup(stats_df, medians, ["parse_method"]).select(
        *stats_df.columns[:-1], "median_hours", "max_hours"
    )


def name_conflicts(standardized_df: DataFrame) -> DataFrame:
    """Return the emails associated with multiple spellings of the customer name, along with those spellings."""
    return find_spelling_conflicts(standardized_df, "customer_email", "customer_name")


def _count_audited_duplicates(audit: AuditResult) -> DataFrame:
    """Count duplicates after the audit. Exact duplicates share an ID, so only rows with duplicate IDs are compared."""
    duplicate_ids = find_duplicate_keys(audit.rows, ["transaction_id"]).select(
        "transaction_id"
    )
    counts_df = count_duplicates(
        with_match(audit.rows, duplicate_ids, ["transaction_id"])
    ).drop("row_count")
    return union_all([counts_df, audit.rows.agg(count("*").alias("row_count"))])


def _unpivot_uniqueness_metrics(counts_df: DataFrame, count_col: str) -> DataFrame:
    return unpivot_entries(
        counts_df,
        [],
        "metric",
        {
            metric: {count_col: col(name)}
            for metric, name in _UNIQUENESS_METRICS.items()
        },
    )


def _count_defects(df: DataFrame, **checks_by_col: dict[str, Column]) -> DataFrame:
    """Count the rows flagged by each check in one pass. An output column is null for metrics it has no check for."""
    null_placeholder = lit(None).cast("bigint")
    count_exprs = {
        metric: {
            count_col: (
                count_if(checks[metric]) if metric in checks else null_placeholder
            )
            for count_col, checks in checks_by_col.items()
        }
        for conditions in checks_by_col.values()
        for metric in conditions
    }
    return aggregate_entries(df, "metric", count_exprs)
