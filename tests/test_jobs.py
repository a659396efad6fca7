"""End-to-end tests for the four single-batch jobs, from source files to tables. Names and bad values are synthetic."""

import json
from dataclasses import astuple
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from martwright.cli import main
from martwright.plans.audit import job as audit_job
from martwright.plans.audit import release
from martwright.plans.audit.cleaning import CLEAN_SCHEMA
from martwright.plans.backoffice import job as backoffice_job
from martwright.plans.backoffice import star as backoffice
from martwright.plans.stores import job as stores_job
from martwright.plans.stores import star as stores
from martwright.plans.webshop import job as webshop_job
from martwright.plans.webshop import reports
from martwright.plans.webshop import star as webshop
from martwright.sources.feeds import (
    AUDIT_TRANSACTIONS,
    CRM_CUSTOMERS,
    ERP_ORDERS,
    STORE_LOGS,
    WEB_ORDERS,
)
from martwright.sources.warehouse import Table, Warehouse
from tests.comparison import get_bytes_read, collect_sorted_rows
from tests.samples import (
    create_in_memory_database,
    create_numbered_df,
    read_csv_export,
    write_csv,
    write_json_array,
)

WEB_ROWS = [
    (
        "W1",
        " zoe park ",
        "ZOE@shop.example",
        "usb-c hub",
        "",
        "Apr 03, 2026",
        "2",
        "฿1,000.00",
        "",
    ),
    (
        "W2",
        "N/A",
        "zoe@shop.example",
        "USB-C  HUB",
        "cables",
        "04/01/2026",
        "1",
        "1000",
        "900",
    ),
    (
        "W2",
        "Other Copy",
        "other@shop.example",
        "mug",
        "kitchen",
        "2026-01-05",
        "9",
        "5",
        "45",
    ),
    ("W3", "al day", "", "mug", "kitchen", "2026-1-4", "3.7", "5", "NULL"),
    (
        "W4",
        "Never Sold",
        "never@shop.example",
        "mug",
        "kitchen",
        "31/02/2026",
        "1",
        "5",
        "5",
    ),
    ("W5", "Al Day", "", "mug", "kitchen", "2026-01-06", "-1", "5", "-5"),
]


def write_web_orders(path, rows):
    return write_csv(path, (name.title() for name in WEB_ORDERS), rows, "utf-8-sig")


def test_webshop_job_builds_star_schema_and_reports(spark, tmp_path):
    feed_path = write_web_orders(tmp_path / "orders.csv", WEB_ROWS)
    warehouse_path = f"{tmp_path}/warehouse"
    for _ in range(2):
        result = webshop_job.run(spark, feed_path, warehouse_path)
        read = Warehouse(spark, warehouse_path).read
        assert collect_sorted_rows(read(webshop.FACT_SALES)) == [
            ("W1", 2, 1, 20260403, 2, 1000, 2000),
            ("W2", 2, 1, 20260104, 1, 1000, 900),
            ("W3", 1, 2, 20260104, 3, 5, 15),
        ]
    assert result.published and list(result.counts.values()) == [6, 1, 1, 1, 2, 3]
    assert collect_sorted_rows(read(webshop.DIM_CUSTOMER)) == [
        (1, "Al Day", "al.day@unknown.local"),
        (2, "Zoe Park", "zoe@shop.example"),
    ]
    assert collect_sorted_rows(read(webshop.DIM_PRODUCT)) == [
        (1, "USB-C Hub", "Cables"),
        (2, "Mug", "Kitchen"),
    ]
    assert collect_sorted_rows(read(webshop.DIM_DATE))[1] == (
        20260403,
        date(2026, 4, 3),
        3,
        4,
        "April",
        "Q2",
        2026,
    )
    assert collect_sorted_rows(read(reports.TOP_CUSTOMERS)) == [
        (1, 2, "Zoe Park", 2900),
        (2, 1, "Al Day", 15),
    ]
    assert collect_sorted_rows(read(reports.REVENUE_BY_CATEGORY)) == [
        ("Cables", 3, 2900, 1),
        ("Kitchen", 3, 15, 2),
    ]
    assert collect_sorted_rows(read(reports.REVENUE_BY_MONTH)) == [
        (2026, 1, "January", 915, 1),
        (2026, 4, "April", 2000, 2),
    ]


def test_invalid_order_file_fails_command_and_preserves_existing_tables(
    spark, tmp_path
):
    warehouse_path = f"{tmp_path}/warehouse"
    assert (
        main(
            [
                "webshop",
                write_web_orders(tmp_path / "good.csv", WEB_ROWS),
                warehouse_path,
                "--single-line",
            ]
        )
        == 0
    )
    negative_total_rows = [(*WEB_ROWS[0][:-1], "-1")]
    assert (
        main(
            [
                "webshop",
                write_web_orders(tmp_path / "bad.csv", negative_total_rows),
                warehouse_path,
            ]
        )
        == 1
    )

    query = "SELECT sum(total_amount) AS total FROM fact_sales JOIN dim_date USING (date_id)"
    assert main(["sql", warehouse_path, query, "--export", f"{tmp_path}/total"]) == 0
    assert read_csv_export(f"{tmp_path}/total") == [{"total": "2915.00"}]


def test_stores_job_builds_star_schema(spark, tmp_path):
    rows = [
        (
            "S1",
            "B1",
            "old town",
            " phuket ",
            "",
            "TRAVEL MUG",
            "gifts",
            "14-May-2026",
            "4",
            "320.00",
            "5",
        ),
        (
            "S1",
            "B9",
            "Repeat",
            "Phuket",
            "North",
            "Repeat",
            "Gifts",
            "2026-05-15",
            "1",
            "1.00",
            "0",
        ),
        ("S2", "B2", "Pier", "", "", "Tea", "", "16/05/2026", "-1", "0.05", "10"),
        (
            "S3",
            "B1",
            "Old Town",
            "PHUKET",
            "south",
            "travel mug",
            "Gifts",
            "tbc",
            "1",
            "320.00",
            "",
        ),
    ]
    feed_path = write_csv(
        tmp_path / "log.csv", map(str.title, STORE_LOGS), rows, "utf-8-sig"
    )
    warehouse_path = f"{tmp_path}/warehouse"
    for _ in range(2):
        result = stores_job.run(spark, feed_path, warehouse_path)
        read = Warehouse(spark, warehouse_path).read
        assert collect_sorted_rows(read(stores.FACT_SALES)) == [
            (1, "S1", 20260514, 1, 1, 4, 320, 5, 1216),
            (2, "S2", 20260516, 2, 2, -1, Decimal("0.05"), 10, Decimal("-0.05")),
            (3, "S3", None, 1, 1, 1, 320, 0, 320),
        ]
    assert result.counts == {"rows_read": 4, "rows_repeated": 1, "rows_undated": 1}
    assert collect_sorted_rows(read(stores.DIM_LOCATION)) == [
        (1, "B1", "Old Town", "Phuket", "South"),
        (2, "B2", "Pier", None, None),
    ]
    assert collect_sorted_rows(read(stores.DIM_PRODUCT)) == [
        (1, "Travel Mug", "Gifts"),
        (2, "Tea", None),
    ]
    assert collect_sorted_rows(
        read(stores.DIM_DATE).select("day_name", "is_weekend")
    ) == [("Saturday", True), ("Thursday", False)]


def test_audit_job_exports_clean_rows_scorecard_and_profiles(spark, tmp_path):
    def build_raw_row(number, amount, **overrides):
        return {
            "transaction_id": f"T{number}",
            "customer_id": "C1",
            "customer_name": "Ann",
            "gender": "f",
            "order_date": "02/01/2026",
            "load_timestamp": "2026-02-01 09:00:00",
            "order_status": "done",
            "quantity": "1",
            "unit_price": amount,
            "discount_rate": "0",
            "transaction_amount": amount,
            **overrides,
        }

    rows = [
        build_raw_row(1, 1),
        build_raw_row(1, 1, gender="Female"),
        build_raw_row(2, 2, customer_name="Anne"),
    ]
    rows += [
        build_raw_row(3, 3),
        build_raw_row(4, 10),
        build_raw_row(5, 100, is_promotion="Y", quantity="-3"),
    ]
    result = audit_job.run(
        spark,
        write_csv(tmp_path / "raw.csv", AUDIT_TRANSACTIONS, rows),
        f"{tmp_path}/out",
    )

    clean_rows = sorted(
        read_csv_export(result.exports["clean_transactions"]),
        key=lambda row: row["transaction_id"],
    )
    assert [float(row["transaction_amount"]) for row in clean_rows] == [
        1,
        2,
        3,
        9.25,
        100,
    ]
    assert {(row["order_date"], row["customer_email"]) for row in clean_rows} == {
        ("2026-02-01", "unknown_C1@unknown.local")
    }
    scores = {
        row.pop("metric"): tuple(row.values())
        for row in read_csv_export(result.exports["scorecard"])
    }
    assert len(scores) == 11 and scores["Total rows"] == ("6", "5")
    assert scores["Outliers among non-promotion Transaction_Amount"] == ("1", "0")
    assert scores["Transaction_Amount mismatched vs formula (Accuracy_Flag)"] == (
        "",
        "1",
    )
    assert {
        row["customer_name"]
        for row in read_csv_export(result.exports["name_conflicts"])
    } == {"Ann", "Anne"}
    assert all(read_csv_export(path) for path in result.exports.values())


def test_release_job_writes_release_review_and_hold_datasets(spark, tmp_path):
    defaults = {
        "customer_id": "C1",
        "quantity": 1,
        "unit_price": 5,
        "discount_rate": 0,
        "transaction_amount": 5,
    }
    rows = [
        defaults | {"transaction_id": "T1"},
        defaults | {"transaction_id": "T2", "discount_rate": 1.0001},
    ]
    result = release.run(
        spark,
        write_csv(tmp_path / "raw.csv", AUDIT_TRANSACTIONS, rows),
        f"{tmp_path}/out",
    )
    assert result.rows_per_route == {"release": 1, "review": 0, "hold": 1}
    assert list(result.violations.values()) == [0, 0, 0, 0, 1, 0]
    release_df, review_df, hold_df = map(spark.read.parquet, result.paths.values())
    assert (
        release_df.columns == review_df.columns == list(CLEAN_SCHEMA)
        and review_df.count() == 0
    )
    assert collect_sorted_rows(hold_df.select("transaction_id", "failed_rules")) == [
        ("T2", "discount_rate_range")
    ]


@pytest.fixture
def deliver(spark, tmp_path, feeds):
    """Return a function that writes a back-office batch and loads it into the same warehouse on every call."""

    def load_batch(
        batch_name,
        orders,
        customers,
        stores_table=f"{feeds['supplied']}/store_master.parquet",
    ):
        write_csv(tmp_path / batch_name / "orders.csv", ERP_ORDERS, orders)
        write_csv(tmp_path / batch_name / "customers.csv", CRM_CUSTOMERS, customers)
        products = [
            {"product_id": "P1", "category": None, "pricing": {"price": price}}
            for price in ("1,299.00", 5)
        ]
        (tmp_path / batch_name / "products.json").write_text(
            json.dumps(products, indent=2)
        )
        paths = f"{tmp_path}/{batch_name}", f"{tmp_path}/dw", f"{tmp_path}/out"
        result = backoffice_job.run(spark, *paths, stores=stores_table)
        return result, Warehouse(spark, f"{tmp_path}/dw")

    return load_batch


def sizes(insert_result):
    return (
        insert_result.rows_before,
        insert_result.rows_inserted,
        insert_result.rows_after,
    )


def test_insert_sales_enforces_constraints_on_unvalidated_rows(spark, deliver):
    _, warehouse = deliver(
        "monday",
        [("O1", "C1", "P1", "2026-08-02", "1", "5", "0", "paid")],
        [("C1", "Ann", "", "")],
    )

    def insert_batch(*sales):
        rows = [
            (order_id, customer_id, "P1", "2026-08-03", qty, 5, 0, 5)
            for order_id, customer_id, qty in sales
        ]
        return backoffice.insert_sales(
            warehouse, create_numbered_df(spark, backoffice.SALE_COLUMNS, rows)
        )

    publishable_batch = [
        (None, "C1", 1),
        ("O1", "C9", 1),
        ("O2", "C9", 0),
        ("O2", "C1", 2),
        ("O2", "C1", 3),
    ]
    failed_insert = insert_batch(*publishable_batch, ("O3", "C9", 1))
    assert (
        astuple(failed_insert) == (1, 2, 2, 1, 1)
        and not failed_insert.published
        and sizes(failed_insert) == (1, 0, 1)
    )
    assert Warehouse(spark, warehouse.path).read(backoffice.FACT_SALES).count() == 1
    assert insert_batch(*publishable_batch).published
    assert collect_sorted_rows(
        warehouse.read(backoffice.FACT_SALES).select("order_id", "qty")
    ) == [("O1", 1), ("O2", 2)]


def test_backoffice_job_reconciles_all_rows_and_is_idempotent(deliver):
    orders = [
        ("O1", " C1", "P1", "2026/8/2", "1", "1236.35", "10", "PAID"),
        ("O2", "C1", "P1", "2026-08-02", " -2", "5", "150", "cancelled"),
        ("O2", "C1", "P1", "2026-08-02", "2", "5", "0", "paid"),
        ("O3", "C9", "P9", "2-Aug-2026", "1", "5", "0", "paid"),
        ("O4", "C9", "P9", "2/8/2026", "1", "5", "0", "pending"),
        ("O5", "C1", "P1", "2026-08-02", "0.5", "5", "0", "paid"),
    ]
    customers = [
        ("C1", "Ann", "กรุงเทพฯ", ""),
        ("C1", "Later", "Rayong", "later@shop.example"),
    ]
    first_run, warehouse = deliver("monday", orders, customers)
    assert first_run.source_rows == {
        "orders": 6,
        "customers": 2,
        "products": 2,
        "stores": 240,
    }
    assert list(first_run.funnel.values()) == [6, 1, 2, 1, 1, 1, Decimal("1112.71")]
    rejects = read_csv_export(first_run.exports["rejects"])
    assert sorted(
        (row["qty"], row["reject_stage"], row["reject_reason"]) for row in rejects
    ) == [
        (" -2", "orders_rule", "qty <= 0"),
        ("0.5", "orders_rule", "qty not an integer"),
        ("1", "merge_master", "customer_id not in master"),
    ]
    reconciliation_jsonl = "".join(
        part.read_text()
        for part in Path(first_run.exports["reconciliation"]).glob("part-*")
    )
    assert [
        json.loads(line)["status"] for line in reconciliation_jsonl.splitlines()
    ] == ["PASS", "PASS"]
    assert collect_sorted_rows(warehouse.read(backoffice.DIM_CUSTOMER)) == [
        ("C1", "Ann", "Bangkok", "Unknown")
    ]
    assert collect_sorted_rows(warehouse.read(backoffice.DIM_PRODUCT)) == [
        ("P1", None, "Unknown", 1299)
    ]

    rerun, _ = deliver("monday", orders, customers)
    assert (sizes(first_run.insertion), sizes(rerun.insertion)) == (
        (0, 1, 1),
        (1, 0, 1),
    )
    assert rerun.exports["rejects"] != first_run.exports["rejects"] and read_csv_export(
        first_run.exports["rejects"]
    )


def test_backoffice_job_loads_later_batch_incrementally(spark, deliver):
    def build_order_row(order_id, customer_id):
        return (order_id, customer_id, "P1", "2026-08-02", "1", "5", "0", "paid")

    deliver(
        "monday",
        [build_order_row("O1", "C1")],
        [("C1", "Ann", "bkk", ""), ("C2", "Bo", "bkk", "")],
    )
    database = create_in_memory_database("stores", spark.range(3))
    second_run, warehouse = deliver(
        "tuesday", [build_order_row("O2", "C1")], [("C2", "Bo", "rayong", "")], database
    )
    assert second_run.source_rows["stores"] == 3
    customers_df = warehouse.read(backoffice.DIM_CUSTOMER)
    assert collect_sorted_rows(customers_df.select("name", "province")) == [
        ("Ann", "Bangkok"),
        ("Bo", "Rayong"),
    ]
    assert sizes(second_run.insertion) == (1, 1, 2)
    assert [
        second_run.reconciliation[scope]["status"] for scope in ("all", "source_keys")
    ] == ["FAIL", "PASS"]


def test_backoffice_job_does_not_rescan_product_catalog_per_price(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "orders.csv",
        ERP_ORDERS,
        [("O1", "C1", "P1", "2026-08-02", "1", "5", "0", "paid")],
    )
    write_csv(tmp_path / "in" / "customers.csv", CRM_CUSTOMERS, [("C1", "Ann", "", "")])
    products = [
        {"product_id": f"P{number}", "pricing": {"price": 1.5}}
        for number in range(20_000)
    ]
    file_size = write_json_array(spark, tmp_path / "in" / "products.json", products)
    bytes_read_before = get_bytes_read(spark)
    result = backoffice_job.run(
        spark, f"{tmp_path}/in", f"{tmp_path}/dw", f"{tmp_path}/out"
    )
    assert get_bytes_read(spark) - bytes_read_before < 5 * file_size
    assert result.source_rows["products"] == 20_000 and sizes(result.insertion) == (
        0,
        1,
        1,
    )


def test_cli_runs_named_query(spark, feeds, capsys):
    assert main(["query", "revenue_by_month", feeds["supplied"]]) == 0
    assert "September" in capsys.readouterr().out


def test_cli_infers_column_types_for_unknown_feed(spark, tmp_path):
    feed_path = write_csv(
        tmp_path / "feed.csv", ["Units", "Day"], [("2", "2026-01-02")]
    )
    assert main(["infer-types", feed_path, "--export", f"{tmp_path}/kinds"]) == 0
    assert [row["inferred_kind"] for row in read_csv_export(f"{tmp_path}/kinds")] == [
        "integer",
        "text",
    ]


def test_cli_lists_unused_folders_without_deleting_them(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path))
    table = Table("numbers", {"id": "int"})
    for row_count in (1, 2):
        warehouse.replace(table, spark.range(row_count))
    assert main(["unused-folders", str(tmp_path)]) == 0
    (unused_path,) = capsys.readouterr().out.splitlines()
    assert spark.read.parquet(unused_path).count() == 1
