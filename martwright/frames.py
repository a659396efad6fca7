"""Shared DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct

# A row's position in its source. "First" and "last" always refer to this column, never to partition order.
LINE_NO_COL = "line_no"

# monotonically_increasing_id stores the row's position in these low bits, and the partition ID above them.
ROW_ID_BITS = 33

# Ordered mapping of column names to SQL types.
ColumnTypes = Mapping[str, str]

# Maps each entry name to the field expressions of its output row. All entries must have the same fields.
NamedFieldGroups = Mapping[str, Mapping[str, Column]]


def quoted(name: str) -> str:
    """Quote a column name with backticks, so that dots and spaces in it are not parsed as syntax."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def string_columns(*names: str) -> dict[str, str]:
    """Build a schema mapping in which every column is a string."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema mapping to a DDL string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def conform_to_schema(
    df: DataFrame, schema: ColumnTypes, **exprs: Column | str
) -> DataFrame:
    """Select and cast exactly the columns in ``schema``. ``exprs`` supplies renamed, computed or constant ones."""
    if exprs:
        df = df.withColumns({name: as_column(expr) for name, expr in exprs.items()})
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, with a leading ``label_col`` column that holds the key of each row's source DataFrame."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def nested_literal(value: list | dict, dtype: str) -> Column:
    """Build a literal of any nested type from JSON. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value, default=str)), dtype, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, schema: ColumnTypes, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as counters or names, that needs no Python worker to be read."""
    records = nested_literal(
        [dict(zip(schema, row, strict=True)) for row in rows],
        f"array<struct<{to_ddl(schema)}>>",
    )
    return spark.range(0, 1, 1, 1).select(inline(records))


def create_empty_df(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def unpivot_entries(
    df: DataFrame, id_cols: Sequence[str], name: str, entries: NamedFieldGroups
) -> DataFrame:
    """Unpivot each row into one row per entry: ``id_cols``, the entry's key in column ``name``, and its fields."""
    return df.select(*id_cols, inline(_build_entry_array(name, entries)))


def aggregate_entries(
    df: DataFrame, name: str, entries: NamedFieldGroups, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the aggregates of every entry in one pass, and return one row per entry and ``by`` group."""
    return (
        df.groupBy(*by)
        .agg(_build_entry_array(name, entries).alias("_entries"))
        .select(*by, inline("_entries"))
    )


def _build_entry_array(name: str, entries: NamedFieldGroups) -> Column:
    return array(
        *(
            struct(
                lit(entry_name).alias(name),
                *(value.alias(field) for field, value in fields.items()),
            )
            for entry_name, fields in entries.items()
        )
    )
