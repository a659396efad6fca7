"""Tests for file sources, databases, exports and the warehouse. Malformed files and edge-case strings are synthetic."""

import gzip
import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from martwright.concurrency import run_with_prefetch, run_concurrently
from martwright.frames import create_literal_df, create_empty_df, string_columns
from martwright.functions.text import MISSING_MARKERS
from martwright.operators.checks import Constraints
from martwright.operators.refresh import validate_and_refresh, validate_and_replace
from martwright.scratch import materialize, new_scratch_path, scratch_scope
from martwright.sources import csv_files, positions
from martwright.sources.exports import export_csv, export_json
from martwright.sources.feeds import CATALOG_PRODUCTS, label_order
from martwright.sources.json_files import flatten, read_json_feed
from martwright.sources.warehouse import Table, Warehouse
from tests.comparison import get_bytes_read, collect_sorted_rows
from tests.samples import (
    create_numbered_df,
    read_csv_export,
    write_csv,
    write_json_array,
)

SIZES_TABLE = Table(
    "sizes", {"size": "int"}, Constraints(required=["size"], unique=["size"])
)
SHIRTS_TABLE = Table(
    "shirts",
    {"name": "string", "size": "int"},
    Constraints(foreign_keys={"size": "sizes"}),
)


def test_csv_records_are_numbered_across_files(spark, tmp_path):
    header = [" Order_ID ", "Unit.Price"]
    write_csv(
        tmp_path / "b.csv",
        header,
        [(f"b{number}", "1") for number in range(500)],
        "utf-8-sig",
    )
    write_csv(
        tmp_path / "a.csv",
        header,
        [(' "x", y\\', "N/A"), ("two\nlines", " N/A"), ("", "")],
        "utf-8-sig",
    )
    write_csv(tmp_path / "ab.csv", header, [], "utf-8-sig")
    df = csv_files.read_raw_csv(spark, str(tmp_path), null_markers=MISSING_MARKERS)
    assert df.columns == ["line_no", "order_id", "unit.price"]
    first_file_rows = [
        (1, ' "x", y\\', None),
        (2, "two\nlines", " N/A"),
        (3, None, None),
    ]
    assert collect_sorted_rows(df) == first_file_rows + [
        (number + 4, f"b{number}", "1") for number in range(500)
    ]


@pytest.mark.parametrize(
    "bounds",
    [(), ("MAX_INLINE_BLOCKS",), ("MAX_INLINE_BLOCKS", "MAX_BROADCAST_BLOCKS")],
)
def test_row_order_is_preserved_for_any_block_count(
    spark, tmp_path, configure, monkeypatch, bounds
):
    for limit_name in bounds:
        monkeypatch.setattr(positions, limit_name, 3)
    configure({"spark.sql.files.maxPartitionBytes": "2048"})
    path = write_csv(tmp_path / "large.csv", ["n"], zip(range(1, 5001)), "utf-8-sig")
    df = csv_files.read_csv_feed(spark, path, {"n": "int"}, multiline=False)
    assert len(df.inputFiles()) > 5
    assert collect_sorted_rows(df) == [(number, number) for number in range(1, 5001)]


def test_schema_columns_are_resolved_by_name_and_cast(spark, tmp_path):
    rows = [("x", " 2026-03-08 02:30:00", "4.0", "1.005"), ("y", "soon", "2.5", "1e3")]
    path = write_csv(tmp_path / "feed.csv", ["Extra", "At", "Quantity", "Price"], rows)
    df = csv_files.read_csv_feed(
        spark,
        path,
        {"price": "decimal(18,2)", "quantity": "int", "at": "timestamp_ntz"},
    )
    assert collect_sorted_rows(df) == [
        (1, Decimal("1.01"), 4, datetime(2026, 3, 8, 2, 30)),
        (2, None, None, None),
    ]
    with pytest.raises(ValueError, match="lacks the columns amount"):
        csv_files.read_csv_feed(spark, path, {"amount": "string"})


def test_mismatched_column_order_across_files_raises(spark, tmp_path):
    write_csv(tmp_path / "1.csv", ["a", "b"], [("1", "2")])
    write_csv(tmp_path / "2.csv", ["b", "a"], [("2", "1")])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_raw_csv(spark, str(tmp_path)).collect()


def test_schema_inference_scans_all_rows(spark, tmp_path):
    rows = [("+1", "1", "1", "2026-01-01", "", "1")] * 2000 + [
        ("", "2.5", "1e3", "2026-01-02", "", " 1")
    ]
    path = write_csv(
        tmp_path / "feed.csv",
        ["whole", "part", "power", "day", "empty", "padded"],
        rows,
    )
    assert [
        tuple(row) for row in csv_files.infer_column_kinds(spark, path).collect()
    ] == [
        ("whole", "integer", 2000, 2000.0),
        ("part", "fractional", 2001, 2002.5),
        ("power", "text", 2001, None),
        ("day", "text", 2001, None),
        ("empty", "text", 0, None),
        ("padded", "text", 2001, None),
    ]
    assert collect_sorted_rows(csv_files.read_inferred_csv(spark, path))[:2] == [
        (None, 2.5, "1e3", "2026-01-02", None, " 1"),
        (1, 1.0, "1", "2026-01-01", None, "1"),
    ]


def test_batch_labels_are_parsed_from_file_and_directory_names(spark, tmp_path):
    assert (
        csv_files.read_batch_files(
            spark, str(tmp_path), {"id": "string"}, prefix="orders_"
        ).count()
        == 0
    )
    for name in ("orders_1.csv", "orders_late a+b.csv/part.csv", "summary.csv"):
        write_csv(tmp_path / name, ["id"], [("nan",)])
    df = csv_files.read_batch_files(
        spark, str(tmp_path), {"id": "string"}, prefix="orders_"
    )
    assert collect_sorted_rows(df) == [("nan", "1"), ("nan", "late a+b")]
    assert sorted(["b", "10", "9", "-1", "a"], key=label_order) == [
        "-1",
        "9",
        "10",
        "a",
        "b",
    ]


@pytest.mark.parametrize("layout", ["array", "lines"])
def test_json_numbers_are_read_without_precision_loss(spark, tmp_path, layout):
    prices = ["12345678901234567.10", "0.00001", "1" * 1500, "7"]
    objects = [
        f'{{"product_id": "ก ", "pricing": {{"price": {price}}}}}' for price in prices
    ]
    objects.append(
        '{"product_name": "", "category": {"name": "Food"}, "pricing": null}'
    )
    content = (
        "[\n" + ",\n".join(objects) + "\n]" if layout == "array" else "\n".join(objects)
    )
    (tmp_path / "products.json").write_text(content, encoding="utf-8")
    df = flatten(read_json_feed(spark, str(tmp_path), CATALOG_PRODUCTS, layout))
    assert df.columns == [
        "line_no",
        "product_id",
        "product_name",
        "category_name",
        "pricing_price",
    ]
    priced_rows = [
        (line_no, "ก ", None, None, price)
        for line_no, price in enumerate(prices, start=1)
    ]
    assert collect_sorted_rows(df) == [*priced_rows, (5, None, "", "Food", None)]


def test_json_array_with_many_numbers_is_scanned_once(spark, tmp_path):
    products = [
        {"product_id": f"P{number}", "pricing": {"price": number + 0.5}}
        for number in range(2000)
    ]
    file_size = write_json_array(spark, tmp_path / "products.json", products)
    bytes_before = get_bytes_read(spark)
    rows = read_json_feed(
        spark, str(tmp_path), {"line_no": "bigint", **CATALOG_PRODUCTS}
    ).collect()
    assert file_size <= get_bytes_read(spark) - bytes_before < 2 * file_size
    assert [row.pricing.price for row in rows] == [
        f"{number}.5" for number in range(2000)
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_json_arrays_spanning_splits_yield_each_object_once_in_order(
    spark, tmp_path, configure, encoding
):
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    for name, numbers in {"a": range(1, 400), "b": (), "c": range(400, 900)}.items():
        content = json.dumps(
            [{"name": "พ\n", "price": number} for number in numbers],
            indent=1,
            ensure_ascii=False,
        )
        (tmp_path / f"{name}.json").write_text(
            content, encoding=encoding, newline="\r\n"
        )
    df = read_json_feed(spark, str(tmp_path), string_columns("name", "price"))
    assert collect_sorted_rows(df) == [
        (number, "พ\n", str(number)) for number in range(1, 900)
    ]


def test_utf16_json_reads_strings_and_rejects_numeric_literals(spark, tmp_path):
    (tmp_path / "texts.json").write_text('[{"price": "1.50"}]', encoding="utf-16")
    (tmp_path / "numbers.json").write_text('[{"price": 1.50}]', encoding="utf-16-le")
    (tmp_path / "large.json").write_text(json.dumps([{"price": 2}] * 100))
    assert collect_sorted_rows(
        read_json_feed(spark, f"{tmp_path}/texts.json", {"price": "string"})
    ) == [(1, "1.50")]
    for path in (tmp_path / "numbers.json", tmp_path):
        with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
            read_json_feed(spark, str(path), {"price": "string"})


def test_compressed_json_preserves_precision_for_lines_and_rejects_arrays(
    spark, tmp_path
):
    (tmp_path / "prices.json.gz").write_bytes(gzip.compress(b'{"price": 12345678.50}'))
    assert collect_sorted_rows(
        read_json_feed(spark, str(tmp_path), {"price": "string"}, "lines")
    ) == [(1, "12345678.50")]
    with pytest.raises(ValueError, match="compressed"):
        read_json_feed(spark, str(tmp_path), {"price": "string"}, "array")


def test_malformed_json_raises(spark, tmp_path):
    (tmp_path / "products.json").write_text('[{"product_id": "P1"}, {"product_id": ')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_json_feed(spark, str(tmp_path), CATALOG_PRODUCTS).collect()


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("\"\\,\n\r\0 \ta#'ก", k=rng.randint(1, 5)))
        for _ in range(3000)
    ]
    df = create_numbered_df(spark, {"text": "string"}, zip(texts))
    path = export_csv(df, str(tmp_path / "export"))
    assert [row["text"] for row in read_csv_export(path)] == texts
    assert collect_sorted_rows(
        csv_files.read_raw_csv(spark, path)
    ) == collect_sorted_rows(df)


def test_exports_write_iso_dates_header_and_null_fields(spark, tmp_path):
    schema = {"day": "date", "at": "timestamp_ntz", "note": "string"}
    df = create_literal_df(
        spark, schema, [(date(2026, 1, 2), datetime(2026, 3, 8, 2, 30, 0, 7), None)]
    )
    exported_rows = read_csv_export(export_csv(df, f"{tmp_path}/rows"))
    assert exported_rows == [
        {"day": "2026-01-02", "at": "2026-03-08 02:30:00.000007", "note": ""}
    ]
    (part_file,) = Path(
        export_csv(create_empty_df(spark, schema), f"{tmp_path}/empty")
    ).glob("part-*")
    assert part_file.read_text() == "day,at,note\n"
    (part_file,) = Path(export_json(df.drop("at"), f"{tmp_path}/json")).glob("part-*")
    assert json.loads(part_file.read_text()) == {"day": "2026-01-02", "note": None}
    with pytest.raises(AnalysisException, match="already exists"):
        export_csv(df, f"{tmp_path}/rows")


def test_only_published_writes_are_visible(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        warehouse.read(SHIRTS_TABLE).dtypes == list(SHIRTS_TABLE.columns.items())
        and warehouse.read(SHIRTS_TABLE).count() == 0
    )
    warehouse.append(
        SIZES_TABLE, create_numbered_df(spark, SIZES_TABLE.columns, [(1,)])
    )
    snapshot_df = warehouse.read(SIZES_TABLE)
    staged_sizes = warehouse.stage(
        SIZES_TABLE, snapshot_df.selectExpr("size + 1 AS size")
    )
    staged_shirts = warehouse.stage(
        SHIRTS_TABLE, create_numbered_df(spark, SHIRTS_TABLE.columns, [("polo", 2)])
    )
    assert collect_sorted_rows(Warehouse(spark, str(tmp_path)).read(SHIRTS_TABLE)) == []

    warehouse.publish(replace=[staged_sizes], append=[staged_shirts], delivery="second")
    reopened = Warehouse(spark, str(tmp_path))
    reopened.create_views()
    assert collect_sorted_rows(
        spark.sql("SELECT name, size FROM shirts JOIN sizes USING (size)")
    ) == [("polo", 2)]
    assert reopened.has_applied("second") and reopened.row_count(SIZES_TABLE) == 1
    assert collect_sorted_rows(snapshot_df) == [(1,)]
    assert [Path(folder).name for folder in reopened.unused_folders()] == [
        snapshot_df.inputFiles()[0].split("/")[-2]
    ]


def test_missing_tables_are_created_and_schema_mismatch_is_rejected(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.append(
        SIZES_TABLE, create_numbered_df(spark, SIZES_TABLE.columns, [(1,)])
    )
    warehouse.ensure_tables(SIZES_TABLE, SHIRTS_TABLE)
    warehouse.create_views()
    assert collect_sorted_rows(
        spark.sql("SELECT size, name FROM sizes LEFT JOIN shirts USING (size)")
    ) == [(1, None)]

    conflicting_table = Table("sizes", {"label": "string"})
    for write in (warehouse.append, warehouse.replace):
        with pytest.raises(ValueError, match="other columns"):
            write(
                conflicting_table,
                create_numbered_df(spark, conflicting_table.columns, [("XL",)]),
            )
    with pytest.raises(ValueError, match="other columns"):
        warehouse.read(conflicting_table)


def test_stage_split_routes_rows_to_two_tables(spark):
    warehouse = Warehouse.temporary(spark)
    df = create_numbered_df(
        spark, SHIRTS_TABLE.columns, [(None, 1), ("polo", 2), (None, 3)]
    )
    warehouse.publish(
        append=warehouse.stage_split(
            SIZES_TABLE, SHIRTS_TABLE, df, col("name").isNotNull()
        )
    )
    assert (
        collect_sorted_rows(warehouse.read(SIZES_TABLE)),
        collect_sorted_rows(warehouse.read(SHIRTS_TABLE)),
    ) == ([(1,), (3,)], [("polo", 2)])
    assert warehouse.unused_folders() == []


def test_commit_metadata_stays_bounded_across_deliveries(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for size in range(9):
        warehouse.append(
            SIZES_TABLE,
            create_numbered_df(spark, SIZES_TABLE.columns, [(size,)]),
            delivery=f"box/{size}",
        )
        warehouse.compact(max_folders=4)
    latest_commit = json.loads(max(tmp_path.glob("_commits/*.json")).read_text())
    assert (
        "box/7" not in str(latest_commit)
        and len(latest_commit["tables"]["sizes"]["folders"]) <= 4
    )

    reopened = Warehouse(spark, str(tmp_path))
    assert [reopened.has_applied(f"box/{size}") for size in range(10)] == [True] * 9 + [
        False
    ]
    assert (
        collect_sorted_rows(reopened.read(SIZES_TABLE))
        == [(size,) for size in range(9)]
        and reopened.row_count(SIZES_TABLE) == 9
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    first_writer.append(
        SIZES_TABLE, create_numbered_df(spark, SIZES_TABLE.columns, [(1,)])
    )
    with pytest.raises(FileExistsError):
        second_writer.append(
            SIZES_TABLE, create_numbered_df(spark, SIZES_TABLE.columns, [(2,)])
        )
    assert collect_sorted_rows(Warehouse(spark, str(tmp_path)).read(SIZES_TABLE)) == [
        (1,)
    ]


def test_refresh_with_constraint_violations_leaves_tables_unchanged(spark):
    warehouse = Warehouse.temporary(spark)
    shirts_df = create_numbered_df(spark, SHIRTS_TABLE.columns, [("polo", 1)])
    assert (
        validate_and_refresh(
            warehouse,
            {
                SHIRTS_TABLE: shirts_df,
                SIZES_TABLE: create_numbered_df(spark, SIZES_TABLE.columns, [(1,)]),
            },
        )
        == {}
    )
    violations = validate_and_refresh(
        warehouse,
        {
            SHIRTS_TABLE: shirts_df,
            SIZES_TABLE: create_numbered_df(spark, SIZES_TABLE.columns, [(2,)]),
        },
    )
    assert violations == {"shirts.size_foreign_key": 1}
    assert validate_and_replace(
        warehouse,
        SIZES_TABLE,
        create_numbered_df(spark, SIZES_TABLE.columns, [(3,), (3,), (None,)]),
    ) == (3, 2)
    assert (
        collect_sorted_rows(warehouse.read(SIZES_TABLE)) == [(1,)]
        and warehouse.unused_folders() == []
    )
    assert validate_and_replace(
        warehouse, SIZES_TABLE, create_numbered_df(spark, SIZES_TABLE.columns, [(4,)])
    ) == (1, 0)
    assert collect_sorted_rows(warehouse.read(SIZES_TABLE)) == [(4,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (file,) = materialize(
        create_literal_df(session, string_columns("a"), [("x",)])
    ).inputFiles()
    assert str(tmp_path) in file


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    unscoped_files = get_input_paths(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, [lambda: get_input_paths(materialize(spark.range(1)))]
        )
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files) and all(
        file.exists() for file in unscoped_files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "table")


def test_concurrent_actions_preserve_order_and_complete_before_raising(spark):
    futures = run_with_prefetch(
        spark, (spark.range(size).count for size in range(5)), 2
    )
    assert [future.result() for future in futures] == [0, 1, 2, 3, 4]
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [lambda: 1 / 0, lambda: completed_counts.append(spark.range(3).count())],
        )
    assert completed_counts == [3]
