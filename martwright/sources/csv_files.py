"""CSV feed readers. All columns are read as strings first, so that no value is lost before validation.

A path is a file, a folder of files, a glob, or a list of those. Quoted fields may contain line breaks, which forces
Spark to read each file in one task. Pass ``multiline=False`` for large files without them so Spark can split the files.

A record with fewer fields than the header is padded with nulls. One with more fails the read, regardless of which
columns are selected, as does a quote that is never closed or is closed in the middle of a field.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from martwright.concurrency import run_concurrently
from martwright.filesystem import HadoopDirectory
from martwright.frames import (
    LINE_NO_COL,
    ColumnTypes,
    aggregate_entries,
    to_ddl,
    create_empty_df,
    quoted,
    string_columns,
)
from martwright.functions.numbers import (
    INTEGER_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    is_whole,
    plain_numeral,
)
from martwright.functions.text import markers_to_null, strip
from martwright.scratch import materialize
from martwright.sources.csv_damage import check_field_count, validate_csv_lines
from martwright.sources.positions import number_records

Paths = str | list[str]

_CORRUPT_RECORD = "_misshapen"

# CSV with a header and quotes escaped by doubling. Column pruning is off so the parser checks every record's field count.
_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}

_INFERRED_TYPES = {"integer": "decimal(38,0)", "fractional": "double", "text": "string"}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case the column names."""
    return df.toDF(*(name.lstrip("\ufeff").strip().lower() for name in df.columns))


def read_raw_csv(
    spark: SparkSession,
    path: str,
    *,
    null_markers: Sequence[str] = (),
    position: str = LINE_NO_COL,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV as strings with normalized column names. Empty fields and ``null_markers`` become null.

    The column named by ``position`` holds the record order. It is read from the files if present, else generated as 1..N.
    """
    df = _add_position(_scan(spark, path, multiline), position)
    if null_markers:
        value_cols = [name for name in df.columns if name != position]
        df = df.withColumns(
            {name: markers_to_null(quoted(name), null_markers) for name in value_cols}
        )
    return df


def read_csv_feed(
    spark: SparkSession,
    path: Paths,
    columns: ColumnTypes,
    *,
    multiline: bool = True,
    landed: bool = False,
    fail_early: bool = False,
) -> DataFrame:
    """Read ``line_no`` and the declared columns, matched by header name. Values that cannot be cast become null.

    Set ``landed`` to parse the files eagerly into a scratch table, if the result will be read more than once.
    Set ``fail_early`` to also check for extra fields during the scan for unclosed quotes, if expensive work would
    otherwise run before the parser reaches a malformed record.
    """
    raw_df = _scan(spark, path, multiline, fail_early)
    if missing_cols := [name for name in columns if name not in raw_df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    typed_df = cast_columns(_add_position(raw_df, LINE_NO_COL), columns).select(
        LINE_NO_COL, *map(quoted, columns)
    )
    return (
        materialize(typed_df) if landed and LINE_NO_COL in raw_df.columns else typed_df
    )


def cast_columns(df: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Cast string columns to their declared types. Invalid values, such as ``1e3``, become null."""
    return df.withColumns(
        {
            name: _try_cast(quoted(name), dtype)
            for name, dtype in columns.items()
            if dtype != "string"
        }
    )


def label_pattern(prefix: str, suffix: str) -> str:
    """Return a regex that captures the label from a file or parent folder named ``<prefix><label><suffix>``."""
    return rf"/{re.escape(prefix)}([^/]*){re.escape(suffix)}(?:/[^/]*)?$"


def read_batch_files(
    spark: SparkSession,
    folder: str,
    columns: ColumnTypes,
    *,
    prefix: str,
    multiline: bool = True,
) -> DataFrame:
    """Read every ``<prefix><label>.csv`` in a folder with a declared schema, adding the label as ``source_batch``."""
    if HadoopDirectory(spark, folder).last_name(f"{prefix}*.csv") is None:
        return create_empty_df(spark, {**columns, "source_batch": "string"})
    label = regexp_extract("_metadata.file_path", label_pattern(prefix, ".csv"), 1)
    decoded_label = url_decode(replace(label, lit("+"), lit("%2B"))).alias(
        "source_batch"
    )
    raw_df = _scan(spark, f"{folder}/{prefix}*.csv", multiline).select(
        *map(quoted, columns), decoded_label
    )
    return cast_columns(raw_df, columns)


def infer_column_kinds(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Classify each column of a CSV feed as ``integer``, ``fractional`` or ``text`` in one pass over all rows.

    Spark's schema inference would also treat ``1e3``, ``NaN`` and ``7d`` as numbers, and parse some of the dates.
    """
    raw_df = _scan(spark, path, multiline)

    def build_metrics(column: Column) -> dict[str, Column]:
        numeric_value = when(
            column.rlike(PLAIN_DECIMAL_PATTERN), column.try_cast("double")
        )
        return {
            "value_count": count(column),
            "integers": count_if(column.rlike(INTEGER_PATTERN)),
            "numbers": count(numeric_value),
            "total": F.sum(numeric_value),
        }

    column_stats = aggregate_entries(
        raw_df,
        "column_name",
        {name: build_metrics(col(quoted(name))) for name in raw_df.columns},
    )
    is_numeric = expr("value_count > 0 AND numbers = value_count")
    kind = (
        when(~is_numeric, "text")
        .when(expr("integers = value_count"), "integer")
        .otherwise("fractional")
    )
    return column_stats.select(
        "column_name",
        kind.alias("inferred_kind"),
        "value_count",
        when(is_numeric, col("total")).alias("value_sum"),
    )


def read_inferred_csv(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read a CSV feed of unknown schema using the types from ``infer_column_kinds``. Dates remain strings."""
    raw_df = _scan(spark, path, multiline)
    column_kinds = infer_column_kinds(spark, path, multiline=multiline).collect()
    return cast_columns(
        raw_df,
        {row.column_name: _INFERRED_TYPES[row.inferred_kind] for row in column_kinds},
    )


def _scan(
    spark: SparkSession, path: Paths, multiline: bool, fail_early: bool = False
) -> DataFrame:
    """Read all columns as strings. All files must have the same single-line header."""

    def read_header() -> list[str]:
        return spark.read.options(**_OPTIONS).csv(path).columns

    if fail_early:
        header = read_header()
        validate_csv_lines(spark, path, multiline, len(header))
    else:
        header, _ = run_concurrently(
            spark, [read_header, lambda: validate_csv_lines(spark, path, multiline)]
        )
    reader = spark.read.options(**_OPTIONS, multiLine=multiline)
    df = reader.schema(to_ddl(string_columns(*header, _CORRUPT_RECORD))).csv(path)
    if header:
        df = df.filter(
            check_field_count(col(_CORRUPT_RECORD), len(header), col(quoted(header[0])))
        )
    return normalize_headers(df.drop(_CORRUPT_RECORD))


def _add_position(df: DataFrame, position: str) -> DataFrame:
    if position in df.columns:
        return df.withColumn(position, col(position).cast("bigint"))
    return number_records(df, position)


def _try_cast(col_name: str, dtype: str) -> Column:
    if dtype in ("date", "timestamp_ntz", "boolean"):
        return strip(col_name).try_cast(dtype)
    numeric_value = plain_numeral(col_name)
    if dtype in ("int", "bigint"):
        numeric_value = when(
            is_whole(numeric_value), numeric_value.try_cast("decimal(19,0)")
        )
    return numeric_value.try_cast(dtype)
