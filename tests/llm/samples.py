"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.frames import ColumnTypes, to_ddl
from martwright.llm.corpus import TABLES
from martwright.sqlfiles import load_sql
from tests.comparison import assert_same_rows

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()

# Names the operators use for intermediate and output columns, plus one that requires quoting.
COLLIDING_COLUMNS = "row_key rank result score spans size count words draw fingerprint shard slot row key kept offset class a.b".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def table(
    spark: SparkSession, columns: ColumnTypes, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the given rows, padding short rows with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    return table(spark, TABLES["documents"], rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add the colliding columns, each set to its own name, plus a column of a non-comparable type (a map)."""
    return df.withColumns(
        {name: lit(name) for name in COLLIDING_COLUMNS}
        | {"extras": expr("map('k', 1)")}
    )


def assert_colliding_columns_preserved(rows: Sequence, *overwritten: str) -> None:
    """Assert that the colliding columns of the collected rows are unchanged, except those the operator overwrites."""
    assert rows and all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in overwritten
    )


def assert_matches_corpus_sql(df: DataFrame, name: str, folder: str) -> None:
    """Assert that a DataFrame matches the named reference query on the columns that the query returns."""
    with duckdb.connect() as conn:
        for path in (
            path
            for table_name in TABLES
            if (path := Path(folder, f"{table_name}.parquet")).exists()
        ):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.execute(load_sql(name))
        assert_same_rows(
            df.select(*(column[0] for column in result.description)).collect(),
            result.fetchall(),
        )
