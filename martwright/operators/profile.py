"""Profiling of raw data. The number of scans does not grow with the number of columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from martwright.frames import (
    LINE_NO_COL,
    aggregate_entries,
    create_literal_df,
    quoted,
    unpivot_entries,
    union_all,
)
from martwright.functions.text import lower_text, strip, text_layout
from martwright.operators.lookups import lookup, with_match
from martwright.operators.numbering import add_row_number_per_key
from martwright.operators.quantiles import QUARTILES, exact_quantiles
from martwright.operators.rules import is_satisfied

_COLUMN_NAME_COL = "column_name"


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its row, null and blank string counts."""

    def build_metrics(column: Column, dtype: str) -> dict[str, Column]:
        return {
            "data_type": lit(dtype),
            "row_count": count("*"),
            "null_count": count_if(column.isNull()),
            "blank_count": (
                count_if(strip(column) == "")
                if dtype == "string"
                else lit(0).cast("bigint")
            ),
        }

    return aggregate_entries(
        df,
        _COLUMN_NAME_COL,
        {name: build_metrics(col(quoted(name)), dtype) for name, dtype in df.dtypes},
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""

    def build_metrics(column: Column) -> dict[str, Column]:
        return {
            "value_count": count(column),
            "mean_value": try_divide(F.sum(column).cast("double"), count(column)),
            "std_dev": stddev_samp(column),
            "min_value": F.min(column).cast("double"),
            "max_value": F.max(column).cast("double"),
        }

    stats = aggregate_entries(
        df, _COLUMN_NAME_COL, {name: build_metrics(col(name)) for name in columns}
    )
    values = unpivot_entries(
        df,
        [],
        _COLUMN_NAME_COL,
        {name: {"value": col(name).cast("double")} for name in columns},
    )
    quartiles = exact_quantiles(values, "value", by=[_COLUMN_NAME_COL]).drop(
        "value_count"
    )
    return lookup(stats, quartiles, [_COLUMN_NAME_COL]).select(
        _COLUMN_NAME_COL,
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def categorical_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, exact distinct count and mode of each string column. Ties go to the lowest value."""
    zero_counts = create_literal_df(
        df.sparkSession,
        {_COLUMN_NAME_COL: "string", "frequency": "bigint"},
        [(name, 0) for name in columns],
    )
    return (
        union_all([_count_frequencies(df, columns), zero_counts])
        .groupBy(_COLUMN_NAME_COL)
        .agg(
            F.sum("frequency").alias("value_count"),
            count("raw_value").alias("distinct_count"),
            min_by("raw_value", struct(-col("frequency"), "raw_value")).alias(
                "top_value"
            ),
            F.max("frequency").alias("top_frequency"),
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency of each non-null value per column, ranked by descending frequency."""
    ranked = add_row_number_per_key(
        _count_frequencies(df, columns),
        [_COLUMN_NAME_COL],
        [desc("frequency"), "raw_value"],
        "position",
        "distinct_count",
    )
    return ranked.select(
        _COLUMN_NAME_COL, "raw_value", "frequency", "position", "distinct_count"
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values, ranked in code point order so similar spellings are adjacent."""
    values = _count_frequencies(df, columns).drop("frequency")
    ranked = add_row_number_per_key(
        values, [_COLUMN_NAME_COL], ["raw_value"], "position", "distinct_count"
    )
    return ranked.select(_COLUMN_NAME_COL, "raw_value", "position", "distinct_count")


def duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """Return a single row counting all rows, exact duplicates, duplicates by ``key`` and keys that have duplicates."""
    row_counts = df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_copies"))
    key_counts = row_counts.groupBy(key).agg(
        F.sum("_copies").alias("_rows"), count("*").alias("_versions")
    )
    return key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        "coalesce(sum(_rows - _versions), 0) AS surplus_rows",
        "coalesce(sum(_rows - 1), 0) AS surplus_by_key",
        "count_if(_rows > 1) AS repeated_keys",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their row count as ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")


def find_conflicting_duplicates(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the columns in which a key's rows differ, ignoring case and padding, with the first row's value."""
    duplicates = with_match(df, find_duplicate_keys(df, [key]), [key])
    values = unpivot_entries(
        duplicates,
        [key, LINE_NO_COL],
        _COLUMN_NAME_COL,
        {name: {"_raw": col(name)} for name in columns},
    )
    variants = values.groupBy(key, _COLUMN_NAME_COL, lower_text("_raw")).agg(
        count("*").alias("copies"),
        min_by("_raw", LINE_NO_COL).alias("_raw"),
        F.min(LINE_NO_COL).alias(LINE_NO_COL),
    )
    return (
        variants.groupBy(key, _COLUMN_NAME_COL)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("distinct_values"),
            min_by("_raw", LINE_NO_COL).alias("kept_value"),
        )
        .filter("distinct_values > 1")
    )


def find_spelling_conflicts(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the distinct ``column`` values of each key with multiple non-null values, and their ``spelling_count``."""
    spellings = df.select(key, column).distinct()
    spelling_counts = spellings.groupBy(key).agg(count(column).alias("spelling_count"))
    return lookup(spellings, spelling_counts, [key]).filter("spelling_count > 1")


def pattern_profile(df: DataFrame, column: str) -> DataFrame:
    """Return the format patterns in a string column, each with its row count and first example."""
    return df.groupBy(text_layout(column).alias("layout")).agg(
        count("*").alias("row_count"), min_by(column, LINE_NO_COL).alias("example")
    )


def parse_outcomes(df: DataFrame, parsed_cols: Mapping[str, Column]) -> DataFrame:
    """Count the parsed, blank and unparseable values of each string column, and report the first parse failure."""
    status_cols = {
        f"_{name}": when(value.isNotNull(), "readable")
        .when(strip(name) != "", "unreadable")
        .otherwise("blank")
        for name, value in parsed_cols.items()
    }

    def build_metrics(name: str) -> dict[str, Column]:
        parse_status = col(f"_{name}")
        counts = {
            f"{status}_count": count_if(parse_status == status)
            for status in ("readable", "blank", "unreadable")
        }
        return counts | {
            "first_unreadable": min_by(
                name, when(parse_status == "unreadable", col(LINE_NO_COL))
            )
        }

    return aggregate_entries(
        df.withColumns(status_cols),
        _COLUMN_NAME_COL,
        {name: build_metrics(name) for name in parsed_cols},
    )


def unmapped_labels(
    df: DataFrame,
    vocabularies: Mapping[str, Mapping[str, Iterable[str]]],
    batch_col: str,
) -> DataFrame:
    """Return the labels missing from each column's vocabulary, with their row count and first and last batch."""

    def label_if_unmapped(column: str) -> Column:
        known_spellings = [
            spelling.lower()
            for spellings in vocabularies[column].values()
            for spelling in spellings
        ]
        return when(~col(column).isin(known_spellings), col(column))

    normalized = df.select(
        batch_col, *(lower_text(name).alias(name) for name in vocabularies)
    )
    labels = unpivot_entries(
        normalized,
        [batch_col],
        _COLUMN_NAME_COL,
        {name: {"label": label_if_unmapped(name)} for name in vocabularies},
    )
    return (
        labels.filter("label IS NOT NULL")
        .groupBy(_COLUMN_NAME_COL, "label")
        .agg(
            count("*").alias("row_count"),
            F.min(batch_col).alias("first_batch"),
            F.max(batch_col).alias("last_batch"),
        )
    )


def flag_summary(
    df: DataFrame, flag_cols: Sequence[str], subset_condition: Column, subset_name: str
) -> DataFrame:
    """Count the rows with each flag set: in total, inside and outside a subset, and as a percentage of all rows."""
    in_subset = is_satisfied(subset_condition)

    def build_metrics(flag: Column) -> dict[str, Column]:
        return {
            "flagged": count_if(flag),
            f"flagged_{subset_name}": count_if(flag & in_subset),
            "flagged_other": count_if(flag & ~in_subset),
            "flagged_pct": try_divide(100.0 * count_if(flag), count("*")),
        }

    return aggregate_entries(
        df, "flag_name", {name: build_metrics(col(name)) for name in flag_cols}
    )


def _count_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = df.unpivot([], list(columns), _COLUMN_NAME_COL, "raw_value").filter(
        "raw_value IS NOT NULL"
    )
    return values.groupBy(_COLUMN_NAME_COL, "raw_value").agg(
        count("*").alias("frequency")
    )
