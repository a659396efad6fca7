"""Helpers for building small test DataFrames and input files."""

from __future__ import annotations

import csv
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from martwright.filesystem import HadoopDirectory
from martwright.frames import LINE_NO_COL, ColumnTypes, create_literal_df
from martwright.sources.feeds import (
    CUSTOMER_MASTER,
    ORDER_BATCHES,
    POSITION_SCHEMA,
    PRODUCT_MASTER,
)

# A valid order and master data containing its customer and product. All values are synthetic.
VALID_ORDER = {
    "order_id": "O1",
    "order_datetime": "2026-01-05 10:00:00",
    "customer_id": "C0001",
    "product_id": "P001",
    "quantity": "2",
    "unit_price": "10.00",
    "discount_pct": "0",
    "payment_method": "Cash",
    "sales_channel": "Store",
    "updated_at": "2026-01-05 11:00:00",
}
CUSTOMERS = [
    {"customer_id": "C0001", "customer_name": "Ann"},
    {"customer_id": "C0002", "customer_name": "Bo"},
]
PRODUCTS = [{"product_id": "P001", "product_name": "Mug"}]


def make_order(order_id: str | None = "O1", **overrides: object) -> dict:
    """Return a copy of VALID_ORDER with the given fields overridden."""
    return {**VALID_ORDER, "order_id": order_id, **overrides}


def create_numbered_df(
    spark: SparkSession, columns: ColumnTypes, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame with line numbers in input order. Rows are sequences or dicts; missing keys become null."""
    values = (
        [row.get(name) for name in columns] if isinstance(row, dict) else row
        for row in rows
    )
    return create_literal_df(
        spark,
        POSITION_SCHEMA | columns,
        [(line_no, *row) for line_no, row in enumerate(values, start=1)],
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[str], Column],
    inputs: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function to each input and return a dict mapping inputs to results."""
    inputs = list(inputs)
    results = (
        create_numbered_df(spark, {"value": data_type}, ([value] for value in inputs))
        .select(LINE_NO_COL, function("value"))
        .collect()
    )
    return {inputs[line_no - 1]: result for line_no, result in results}


def write_csv(
    path: Path,
    header: Iterable[str],
    rows: Iterable[Sequence | dict],
    encoding: str = "utf-8",
) -> str:
    """Write a CSV file with CRLF line endings, like a spreadsheet export, and return its path."""
    header = list(header)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file)
        writer.writerow(header)
        writer.writerows(
            [row.get(name) for name in header] if isinstance(row, dict) else row
            for row in rows
        )
    return str(path)


def write_json_array(spark: SparkSession, path: Path, records: list[dict]) -> int:
    """Write a multiline JSON array with Hadoop checksums, like Spark output, and return its size in bytes."""
    HadoopDirectory(spark, str(path.parent)).add_text(
        path.name, json.dumps(records, indent=2)
    )
    return path.stat().st_size


def read_csv_export(export_dir: str) -> list[dict[str, str]]:
    """Read the rows from all part files of a CSV export without using Spark."""
    rows = []
    for path in sorted(Path(export_dir).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def write_order_files(source_dir: Path, batches: dict[object, list[dict]]) -> str:
    """Write the customer and product master files and the given batches in the layout the orders job expects."""
    write_csv(source_dir / "customers.csv", CUSTOMER_MASTER, CUSTOMERS)
    write_csv(source_dir / "products.csv", PRODUCT_MASTER, PRODUCTS)
    for label, rows in batches.items():
        write_csv(source_dir / f"orders_batch_{label}.csv", ORDER_BATCHES, rows)
    return str(source_dir)


def create_in_memory_database(table: str, df: DataFrame) -> str:
    """Create an embedded Derby database with one table and return its JDBC URL. It opens no port and writes no log file."""
    df.sparkSession._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:db{uuid.uuid4().hex}"
    df.write.jdbc(f"{url};create=true", table)
    return url
