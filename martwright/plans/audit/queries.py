"""Queries over the ``audit_transactions`` feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from martwright.frames import LINE_NO_COL, union_with_label
from martwright.functions.text import empty_to_null
from martwright.operators import dedup, outliers, profile
from martwright.plans.audit import cleaning, identity, release, reports, risk
from martwright.plans.audit.job import LABEL_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from martwright.scratch import materialize, new_scratch_path
from martwright.sources.exports import export_csv
from martwright.sources.feeds import read_table

_AMOUNT = "transaction_amount"


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.numeric_profile(_raw(spark, folder), NUMERIC_COLUMNS)


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, exact distinct count and most frequent value of each text column."""
    return profile.categorical_profile(_raw(spark, folder), TEXT_COLUMNS)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency of each raw value in the label columns, for use in defining label vocabularies."""
    return profile.value_counts(_raw(spark, folder), LABEL_COLUMNS)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct label and province values, sorted so that spelling variants appear together."""
    return profile.distinct_values(_raw(spark, folder), [*LABEL_COLUMNS, "province"])


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five transactions in file order, overall and for each type of data quality issue."""
    df = _raw(spark, folder).select(
        LINE_NO_COL, "transaction_id", "customer_email", "province", "quantity"
    )
    subsets = {
        "all": df,
        "missing_email": df.filter(empty_to_null("customer_email").isNull()),
        "missing_province": df.filter(empty_to_null("province").isNull()),
        "invalid_quantity": df.filter(cleaning.quantity_is_invalid()),
    }
    return union_with_label(
        "selection",
        {
            name: dedup.top_n_rows(subset_df, [LINE_NO_COL], 5)
            for name, subset_df in subsets.items()
        },
    )


def seeded_sample(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Return a reproducible random sample of ten raw order dates."""
    return dedup.seeded_sample(
        _raw(spark, folder).select(LINE_NO_COL, "order_date"), 10, seed
    )


def standardize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's email and province, imputed where missing, and its standardized gender and payment method."""
    return cleaning.standardize(_rows(spark, folder)).select(
        LINE_NO_COL,
        "customer_email",
        "customer_email_was_missing",
        "province",
        "province_was_missing",
        "gender",
        "payment_method",
    )


def resolve_ambiguous_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's resolved order date, parse method and load delay."""
    return cleaning.resolve_order_dates(_raw(spark, folder)).select(
        LINE_NO_COL,
        "order_date",
        "order_date_parse_method",
        "order_date_was_imputed",
        "load_delay_hours",
        "late_load",
    )


def business_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's flags for an invalid quantity, an amount mismatch and an unknown status."""
    return cleaning.flag_business_rules(_rows(spark, folder)).select(
        LINE_NO_COL,
        "quantity_was_invalid",
        "expected_amount",
        "amount_diff",
        "accuracy_flag",
        "order_status_raw",
        "order_status",
        "order_status_was_invalid",
    )


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact quartiles and IQR fences of cleaned non-promotion amounts, and the effect of capping."""
    return reports.summarize_capping(_audit(spark, folder))


def boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return box plot statistics for non-promotion amounts before and after capping."""
    return reports.compute_capping_boxplots(_audit(spark, folder))


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate IQR fences for raw non-promotion amounts, and the exact count of amounts outside them."""
    sales_df = cleaning.filter_regular_sales(_raw(spark, folder))
    fences = outliers.approximate_fences(sales_df, _AMOUNT)
    return sales_df.agg(
        count(_AMOUNT).alias("value_count"),
        fences.q1.alias("q1"),
        fences.q3.alias("q3"),
        fences.lower.alias("lower_fence"),
        fences.upper.alias("upper_fence"),
        count_if(fences.excludes(_AMOUNT)).alias("outlier_count"),
    )


def iterative_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Trim outliers from raw non-promotion amounts until none remain, and return the fences for each iteration."""
    return outliers.trim_outliers(
        cleaning.filter_regular_sales(_raw(spark, folder)), _AMOUNT
    )


def flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency of each audit flag for promotions and for regular sales."""
    audit = _audit(spark, folder, *cleaning.FLAG_COLUMNS)
    return profile.flag_summary(
        audit.rows, cleaning.FLAG_COLUMNS, expr(cleaning.IS_PROMOTION), "promotion"
    )


def timeliness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize load delays and late loads, overall and by order date parse method."""
    return reports.summarize_timeliness(cleaning.flag_transactions(_raw(spark, folder)))


def quality_scorecard(
    spark: SparkSession, folder: str, export_path: str | None = None
) -> DataFrame:
    """Return eleven quality metrics before and after the audit, and export them as CSV (to scratch by default)."""
    raw_df = _raw(spark, folder)
    scorecard_df = materialize(
        reports.build_scorecard(raw_df, cleaning.audit_transactions(raw_df))
    )
    export_csv(scorecard_df, export_path or new_scratch_path(spark, "scorecard"))
    return scorecard_df


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the emails that occur with more than one spelling of the customer's name, and those spellings."""
    return reports.name_conflicts(cleaning.standardize(_rows(spark, folder)))


def near_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer name pairs at edit distance 1, which exact deduplication misses."""
    return identity.find_near_duplicate_names(_raw(spark, folder))


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clusters of customer IDs linked by shared emails, directly or transitively."""
    return identity.cluster_ids_by_email(_raw(spark, folder))


def fuzzy_customer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct customer record with its matched dimension member (one member per person)."""
    return identity.match_customers(
        identity.build_customer_records(_raw(spark, folder))
    )


def customer_match_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match rule's learned reliability for rare and common values, and whether the rule is accepted."""
    return identity.learn_match_rules(
        identity.build_match_blocks(
            identity.build_customer_records(_raw(spark, folder))
        )
    )


def learned_late_load_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score late-load risk for the latest 20% of transactions, using the earlier ones as training data."""
    return risk.score_late_load_risk(cleaning.flag_transactions(_raw(spark, folder)))


def audit_release_gate(
    spark: SparkSession, folder: str, export_path: str | None = None
) -> DataFrame:
    """Return whether each audited transaction is released, held or queued for review, and write the three sets."""
    audited_df = cleaning.audit_transactions(_raw(spark, folder)).clean_rows()
    routed_df, _ = release.apply_quality_gate(
        audited_df, export_path or new_scratch_path(spark, "release")
    )
    return routed_df.select(LINE_NO_COL, "transaction_id", "failed_rules", "route")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_transactions")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.replace_empty_with_null(_raw(spark, folder))


def _audit(spark: SparkSession, folder: str, *wanted: str) -> cleaning.AuditResult:
    flagged_df = cleaning.flag_transactions(_raw(spark, folder))
    columns = [
        name
        for name in flagged_df.columns
        if name in ("is_promotion", _AMOUNT, *wanted)
    ]
    return cleaning.cap_amounts(flagged_df.select(*columns))
