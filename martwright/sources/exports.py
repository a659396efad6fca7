"""CSV and JSON exports. Each is a new folder of UTF-8 part files; an earlier export is never overwritten."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_concurrently
from martwright.frames import quoted
from martwright.functions.dates import format_iso


def new_export_folder(output_dir: str) -> str:
    """Return a unique subfolder path under ``output_dir`` for one run's exports. The names sort chronologically."""
    return f"{output_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def export_csv(df: DataFrame, path: str, rows_per_file: int = 2_000_000) -> str:
    """Write CSV with a header, even if ``df`` is empty. Whitespace is preserved, and dates and times use ISO format.

    Fields may contain line breaks, which makes the files unsplittable, so ``rows_per_file`` caps their size.
    """
    iso_timestamps = {
        name: format_iso(quoted(name))
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df.withColumns(iso_timestamps).write.option("maxRecordsPerFile", rows_per_file).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def export_json(df: DataFrame, path: str) -> str:
    """Write JSON Lines, including null fields."""
    df.write.json(path, ignoreNullFields=False)
    return path


def export_csv_set(
    spark: SparkSession,
    folder: str,
    report_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, str]:
    """Build and export several reports concurrently as ``<folder>/<name>.csv``, and return their paths."""

    def export_report(name: str) -> str:
        return export_csv(report_builders[name](), f"{folder}/{name}.csv")

    return dict(
        zip(
            report_builders,
            run_concurrently(
                spark, (partial(export_report, name) for name in report_builders)
            ),
        )
    )
