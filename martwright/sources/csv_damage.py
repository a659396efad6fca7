"""Detect malformed CSV that Spark's parser silently accepts: extra fields and unclosed quotes.

The parser truncates a record to the header's field count, and reads from an unclosed quote to the end of the file
as one value. Both cause silent data loss, so both must fail the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    format_string,
    lag,
    lit,
    max_by,
    octet_length,
    raise_error,
    struct,
    substring_index,
    when,
)

from martwright.sources.positions import BLOCK, FILE, RECORD_ID, add_source_metadata

# A quote is special only at the start of a field. Elsewhere in an unquoted field, as in 12" plate, it is a literal.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_CLOSING_QUOTE = r'"\s*+'
_FIELD = f'(?:"{_QUOTED_TEXT}{_CLOSING_QUOTE}|[^",][^,]*+|)'

# Match a line that starts outside quotes and ends inside them, and one that starts inside and ends outside.
_OPENS_QUOTE_PATTERN = rf'^(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_CLOSES_QUOTE_PATTERN = rf"^{_QUOTED_TEXT}{_CLOSING_QUOTE}(?:,{_FIELD})*+\z"

_MAX_REPORTED_FILES = 5


class MalformedFileError(ValueError):
    """Raised when a file cannot be read without losing data."""


def validate_csv_lines(
    spark: SparkSession, paths: str | list[str], multiline: bool, num_fields: int = 0
) -> None:
    """Raise ``MalformedFileError`` if a file ends inside quotes or, unless ``multiline``, if any line does.

    If the header's field count is given as ``num_fields``, also raise if the first line of a record exceeds it.
    Extra fields after a quoted line break are handled by ``check_field_count``.

    The files are scanned as splittable plain text, and only the few lines that open or close a multiline quote or
    appear to have extra fields are shuffled.
    """
    line = col("value")
    exceeds_field_count = lit(False)
    if num_fields:
        has_extra_commas = octet_length(
            substring_index(line, ",", num_fields)
        ) < octet_length(line)
        exceeds_field_count = has_extra_commas & _has_extra_fields(line, num_fields)
    lines = add_source_metadata(
        spark.read.text(paths).filter(line.contains('"') | exceeds_field_count)
    )
    flagged_lines = lines.withColumns(
        {"opens": line.rlike(_OPENS_QUOTE_PATTERN), "surplus": exceeds_field_count}
    )
    if multiline:
        file_flags = _track_quote_state(
            flagged_lines.withColumn(
                "closes", line.rlike(_CLOSES_QUOTE_PATTERN)
            ).filter("opens OR closes OR surplus")
        )
    else:
        malformed_lines = flagged_lines.filter("opens OR surplus")
        file_flags = malformed_lines.groupBy(FILE).agg(
            bool_or("opens").alias("unclosed"), bool_or("surplus").alias("surplus")
        )
    malformed_files = (
        file_flags.filter("unclosed OR surplus")
        .orderBy(desc("unclosed"), FILE)
        .take(_MAX_REPORTED_FILES)
    )
    if unclosed_quote_paths := [row[FILE] for row in malformed_files if row.unclosed]:
        raise MalformedFileError(
            f"A quote is not closed in {', '.join(unclosed_quote_paths)}"
        )
    if malformed_files:
        raise MalformedFileError(
            f"A record has more fields than the header in {', '.join(row[FILE] for row in malformed_files)}"
        )


def check_field_count(
    corrupt_record: Column, num_fields: int, first_value: Column
) -> Column:
    """Return a predicate that raises for a record with more than ``num_fields`` fields and is true otherwise.

    ``corrupt_record`` holds the raw text of a record whose field count differs from the header's, and is null otherwise.
    """
    message = format_string(
        "A record has more fields than the header, the first being %.50s", first_value
    )
    return when(
        _has_extra_fields(corrupt_record, num_fields), raise_error(message)
    ).otherwise(True)


def _has_extra_fields(record: Column, num_fields: int) -> Column:
    return record.rlike(rf"^[\r\n]*+(?:{_FIELD},){{{num_fields}}}")


def _track_quote_state(lines: DataFrame) -> DataFrame:
    """Flag files that end inside quotes (``unclosed``) or have extra fields on a record's first line (``surplus``).

    A line that can only open or only close a quote resets the state; each later line that can do both toggles it.
    """
    file_window = Window.partitionBy(FILE).orderBy(BLOCK, RECORD_ID)
    opens = col("opens").cast("int")
    open_count = col("opened")
    with_open_count = lines.withColumn("opened", F.sum(opens).over(file_window))
    count_before_reset = F.max(
        when(col("opens") != col("closes"), open_count - opens).otherwise(0)
    ).over(file_window)
    with_end_state = with_open_count.withColumn(
        "ends_inside", (open_count - count_before_reset) % 2 == 1
    )
    with_start_state = with_end_state.withColumn(
        "starts_inside", lag("ends_inside", default=False).over(file_window)
    )
    return with_start_state.groupBy(FILE).agg(
        max_by("ends_inside", struct(BLOCK, RECORD_ID)).alias("unclosed"),
        bool_or(col("surplus") & ~col("starts_inside")).alias("surplus"),
    )
