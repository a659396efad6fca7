"""Read and flatten nested JSON feeds."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from martwright.frames import LINE_NO_COL, ColumnTypes, to_ddl, quoted
from martwright.sources.positions import number_records

Layout = Literal["array", "lines"]

_MAX_NUMBER_LENGTH = 2**31 - 1
_COMPRESSED_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)

# Valid UTF-8 JSON never contains this sequence, so as a line separator it makes each file one record, parsed in memory.
# Spark's multiLine mode instead re-reads several kilobytes of the file for every number that is read as a string.
# A file that does contain the sequence is split mid-object and fails the read.
_WHOLE_FILE_SEPARATOR = ":\0"


def read_json_feed(
    spark: SparkSession, path: str, columns: ColumnTypes, layout: Layout = "array"
) -> DataFrame:
    """Read JSON with a declared schema. Records are numbered in file order unless ``columns`` has ``line_no``.

    In the ``array`` layout each file is one array, under 2 GB, that a single task holds in memory; ``lines`` has one
    object per line and is splittable. String fields also accept numbers and preserve their exact digits. Malformed
    JSON fails the read, since it would otherwise turn the rest of an array into one row of nulls.
    """
    if layout not in ("array", "lines"):
        raise ValueError(f"Unknown JSON layout {layout!r}")
    reader = spark.read.schema(to_ddl(columns)).options(
        mode="FAILFAST", maxNumLen=_MAX_NUMBER_LENGTH
    )
    if layout == "array":
        reader = (
            reader.option("multiLine", True)
            if _is_utf16_or_utf32(spark, path)
            else reader.option("lineSep", _WHOLE_FILE_SEPARATOR)
        )
    df = reader.json(path)
    if layout == "array" and any(
        file.lower().endswith(_COMPRESSED_EXTENSIONS) for file in df.inputFiles()
    ):
        # The compressed size does not indicate whether the array fits in a single record.
        raise ValueError(
            f"{path} holds compressed JSON arrays; decompress them or use one object per line"
        )
    return df if LINE_NO_COL in columns else number_records(df)


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten nested structs into columns named ``parent_child``. A null struct yields null fields."""
    return df.select(
        *(
            col(".".join(map(quoted, path))).alias(separator.join(path))
            for path in _leaf_paths(df.schema)
        )
    )


def _is_utf16_or_utf32(spark: SparkSession, path: str) -> bool:
    """Return whether the start of a feed is encoded in UTF-16 or UTF-32, which requires ``multiLine`` mode."""
    first_row = (
        spark.read.text(path, lineSep=",").select(col("value").contains("\0")).first()
    )
    return bool(first_row and first_row[0])


def _leaf_paths(
    schema: StructType, parents: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*parents, field.name))
        else:
            yield (*parents, field.name)
