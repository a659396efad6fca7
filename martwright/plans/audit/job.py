"""Audit a transaction file, and export the clean rows with a scorecard and profiles of the raw rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_concurrently
from martwright.frames import LINE_NO_COL
from martwright.operators import profile
from martwright.plans.audit import reports
from martwright.plans.audit.cleaning import AuditResult, audit_transactions
from martwright.scratch import materialize
from martwright.sources.csv_files import read_csv_feed
from martwright.sources.exports import export_csv_set, new_export_folder
from martwright.sources.feeds import AUDIT_TRANSACTIONS

log = logging.getLogger(__name__)

NUMERIC_COLUMNS = ("quantity", "unit_price", "discount_rate", "transaction_amount")
TEXT_COLUMNS = tuple(
    name for name, dtype in AUDIT_TRANSACTIONS.items() if dtype == "string"
)
LABEL_COLUMNS = ("gender", "payment_method", "order_status", "is_promotion")


@dataclass(frozen=True)
class AuditRun:
    """Result of an audit run: the clean rows, and the export paths by name."""

    clean_rows: DataFrame
    exports: dict[str, str]


def run(
    spark: SparkSession, input_path: str, output_path: str, *, multiline: bool = True
) -> AuditRun:
    """Audit the CSV transactions at ``input_path``, writing the exports to a new subfolder of ``output_path``."""
    raw_df = read_csv_feed(
        spark, input_path, AUDIT_TRANSACTIONS, multiline=multiline, landed=True
    )
    return audit_and_export(raw_df, output_path)


def audit_and_export(raw_df: DataFrame, output_path: str) -> AuditRun:
    """Profile and audit the raw transactions concurrently, and export the results as CSV."""
    folder = new_export_folder(output_path)
    profile_paths, (audit, finding_paths) = run_concurrently(
        raw_df.sparkSession,
        [
            lambda: _export_profiles(raw_df, folder),
            lambda: _export_findings(raw_df, folder),
        ],
    )
    log.info("Exported the audit to %s", folder)
    return AuditRun(audit.clean_rows(), profile_paths | finding_paths)


def _export_profiles(raw_df: DataFrame, folder: str) -> dict[str, str]:
    data_df = raw_df.drop(LINE_NO_COL)
    profiles = {
        "null_profile": lambda: profile.null_profile(data_df),
        "numeric_profile": lambda: profile.numeric_profile(data_df, NUMERIC_COLUMNS),
        "categorical_profile": lambda: profile.categorical_profile(
            data_df, TEXT_COLUMNS
        ),
        "value_counts": lambda: profile.value_counts(data_df, LABEL_COLUMNS),
    }
    return export_csv_set(raw_df.sparkSession, folder, profiles)


def _export_findings(
    raw_df: DataFrame, folder: str
) -> tuple[AuditResult, dict[str, str]]:
    audit, duplicate_counts_df = run_concurrently(
        raw_df.sparkSession,
        [
            lambda: audit_transactions(raw_df),
            lambda: materialize(reports.count_duplicates(raw_df)),
        ],
    )
    findings = {
        "clean_transactions": audit.clean_rows,
        "duplicate_counts": lambda: duplicate_counts_df,
        "scorecard": lambda: reports.build_scorecard(
            raw_df, audit, duplicate_counts_df
        ),
        "name_conflicts": lambda: reports.name_conflicts(audit.rows),
        "capping_summary": lambda: reports.summarize_capping(audit),
    }
    return audit, export_csv_set(raw_df.sparkSession, folder, findings)
