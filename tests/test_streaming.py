"""Tests for streaming jobs: file arrival, restarts and duplicate deliveries. All test data is synthetic."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from martwright.cli import main
from martwright.plans.orders.job import BATCH_PREFIX
from martwright.plans.orders.star import OrderStar
from martwright.plans.orders.tables import DIM_CUSTOMER, QUARANTINE, RUN_LOG
from martwright.sources.feeds import (
    AUDIT_TRANSACTIONS,
    CUSTOMER_MASTER,
    ORDER_BATCHES,
    STORE_LOGS,
)
from martwright.sources.warehouse import Warehouse
from martwright.streaming import customers, orders, tills, timeliness
from martwright.streaming.deliveries import Inbox
from tests.comparison import collect_sorted_rows
from tests.samples import make_order, write_csv, write_order_files

ORDER_CORRECTION = {
    "order_datetime": "2026-01-06 10:00:00",
    "sales_channel": "e-commerce",
    "updated_at": "2026-06-01 00:00:00",
}


@pytest.fixture
def paths(tmp_path):
    """Return the inbox, warehouse and checkpoint directory paths."""
    return [str(tmp_path / name) for name in ("inbox", "warehouse", "progress")]


@pytest.fixture
def with_masters(spark, tmp_path, paths):
    assert (
        main(
            [
                "orders",
                write_order_files(tmp_path / "inbox", {}),
                paths[1],
                f"{tmp_path}/out",
                "--batches",
            ]
        )
        == 0
    )


def test_daily_totals_reflect_corrections_when_enabled_after_initial_load(
    spark, tmp_path, paths, with_masters
):
    write_order_files(
        tmp_path / "inbox",
        {1: [make_order("A"), make_order("B", sales_channel="Marketplace")]},
    )
    orders.run(spark, *paths).awaitTermination()
    write_order_files(
        tmp_path / "inbox", {10: [make_order("A", quantity="9", **ORDER_CORRECTION)]}
    )
    batch_dir = tmp_path / "inbox" / "orders_batch_2.csv"
    write_csv(batch_dir / "a.csv", ORDER_BATCHES, [make_order("A", **ORDER_CORRECTION)])
    write_csv(
        batch_dir / "b.csv",
        ORDER_BATCHES,
        [make_order("A", quantity="3", **ORDER_CORRECTION)],
    )
    assert main(["stream-orders", *paths, "--daily-totals"]) == 0

    read_table = Warehouse(spark, paths[1]).read
    assert collect_sorted_rows(
        read_table(RUN_LOG).select("run_id", "batch", "rows_read", "rows_loaded")
    ) == [
        (1, "1", 2, 2),
        (2, "2", 2, 1),
        (3, "10", 1, 0),
    ]
    assert collect_sorted_rows(read_table(orders.DAILY_NET_SALES)) == [
        (20260105, "Marketplace", 1, 2, 20),
        (20260106, "Online", 1, 3, 30),
    ]


def test_delivery_is_applied_exactly_once_after_crash_or_checkpoint_loss(
    spark, tmp_path, paths, with_masters, monkeypatch
):
    inbox_dir, warehouse_dir, checkpoint_dir = paths
    write_order_files(tmp_path / "inbox", {1: [make_order("A"), make_order(None)]})
    star = OrderStar(Warehouse(spark, warehouse_dir))
    original_publish = star.warehouse.publish

    def publish_and_crash(**kwargs):
        original_publish(**kwargs)
        raise OSError("crashed after the commit")

    monkeypatch.setattr(star.warehouse, "publish", publish_and_crash)
    with pytest.raises(StreamingQueryException, match="crashed after the commit"):
        orders.ingest_orders(
            Inbox(inbox_dir, BATCH_PREFIX, ORDER_BATCHES), star, checkpoint_dir
        ).awaitTermination()
    write_order_files(tmp_path / "inbox", {2: [make_order(None)]})
    orders.run(spark, inbox_dir, warehouse_dir, checkpoint_dir).awaitTermination()
    orders.run(
        spark, inbox_dir, warehouse_dir, f"{tmp_path}/new-progress"
    ).awaitTermination()

    read_table = Warehouse(spark, warehouse_dir).read
    assert collect_sorted_rows(read_table(RUN_LOG).select("run_id", "batch")) == [
        (1, "1"),
        (2, "2"),
    ]
    assert collect_sorted_rows(
        read_table(QUARANTINE).select("quarantine_id", "source_batch", "line_no")
    ) == [(1, "1", 2), (2, "2", 1)]


def test_streaming_csv_parsing_matches_batch_reader(
    spark, tmp_path, paths, with_masters
):
    inbox_dir = tmp_path / "inbox"
    columns = list(reversed(ORDER_BATCHES))
    padded_header = [f" {name.title()} " for name in columns]
    write_csv(
        inbox_dir / "orders_batch_1.csv",
        padded_header,
        [[make_order("A")[name] for name in columns]],
        "utf-8-sig",
    )
    numbered_rows = [
        make_order("B", line_no=9, quantity="9"),
        make_order("B", line_no=4),
    ]
    write_csv(
        inbox_dir / "orders_batch_a [b].csv", [*columns, "line_no"], numbered_rows
    )
    write_csv(
        inbox_dir / "orders_batch_damaged.csv",
        ORDER_BATCHES,
        [[*make_order("C").values(), "surplus"]],
    )
    with pytest.raises(StreamingQueryException, match="more fields than the header"):
        orders.run(spark, *paths).awaitTermination()

    write_csv(inbox_dir / "orders_batch_damaged.csv", ORDER_BATCHES, [make_order("C")])
    orders.run(spark, *paths).awaitTermination()
    facts_df = (
        OrderStar(Warehouse(spark, paths[1]))
        .facts()
        .select("order_id", "quantity", "source_batch")
    )
    assert collect_sorted_rows(facts_df) == [
        ("A", 2, "1"),
        ("B", 9, "a [b]"),
        ("C", 2, "damaged"),
    ]


def test_large_single_line_delivery_is_split_across_tasks(
    spark, tmp_path, paths, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    write_csv(
        tmp_path / "inbox" / "till_log_1.csv",
        STORE_LOGS,
        [{"sale_id": number} for number in range(1, 3001)],
    )
    input_files = []
    original_first_sales = tills.first_sales
    monkeypatch.setattr(
        tills,
        "first_sales",
        lambda df: input_files.extend(df.inputFiles()) or original_first_sales(df),
    )
    assert main(["stream-tills", *paths, "--single-line"]) == 0 and len(input_files) > 5
    assert (
        Warehouse(spark, paths[1])
        .read(tills.UNIQUE_SALES)
        .filter("sale_id = string(line_no)")
        .count()
        == 3000
    )


def test_running_stream_counts_only_customer_attribute_changes(spark, tmp_path, paths):
    def write_customer_export(export_no, *rows):
        records = [
            {"customer_id": customer_id, "province": province}
            for customer_id, province in rows
        ]
        os.rename(
            write_csv(tmp_path / "draft.csv", CUSTOMER_MASTER, records),
            f"{paths[0]}/customers_{export_no}.csv",
        )

    os.mkdir(paths[0])
    query = customers.run(spark, *paths, poll_interval="100 milliseconds")
    try:
        write_customer_export(1, ("C1", "Rayong"), ("C2", "Rayong"), (" ", "Rayong"))
        query.processAllAvailable()
        write_customer_export(
            2, ("C1", "Bangkok"), ("C1", " Rayong "), ("C2", None), ("C3", "Bangkok")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    dimension_df = (
        Warehouse(spark, paths[1]).read(DIM_CUSTOMER).drop("customer_name", "segment")
    )
    assert collect_sorted_rows(dimension_df) == [
        (1, "C1", "Rayong", 1, 2, 0),
        (2, "C2", None, 1, 2, 1),
        (3, "C3", "Bangkok", 2, 2, 0),
    ]


def test_deduplicates_sales_across_restarts_and_ingests_old_files(
    spark, tmp_path, paths
):
    def write_till_log(label, *sales):
        rows = [
            {"sale_id": sale_id, "quantity": quantity} for sale_id, quantity in sales
        ]
        return write_csv(tmp_path / "inbox" / f"till_log_{label}.csv", STORE_LOGS, rows)

    write_till_log(1, ("S1", 1), ("S1", 2), (None, 3))
    tills.run(spark, *paths).awaitTermination()
    os.utime(write_till_log(2, ("S1", 4), ("", 5), ("S2", 6)), (1_000_000, 1_000_000))
    tills.run(spark, *paths).awaitTermination()
    sales_df = Warehouse(spark, paths[1]).read(tills.UNIQUE_SALES)
    assert collect_sorted_rows(sales_df.select("sale_id", "quantity")) == [
        (None, 3),
        ("S1", 1),
        ("S2", 6),
    ]


def test_late_arriving_rows_are_aggregated_by_load_date(spark, tmp_path, paths):
    deliveries = [
        [
            ("2026-01-01", "2026-01-02 06:00:00"),
            ("2026-06-01", "2026-06-01 01:00:00"),
            ("2026-01-01", None),
        ],
        [("2026-01-03", "2026-01-02 12:00:00"), ("tbc", "2026-01-02 08:00:00")],
        [],
    ]
    for label, delivery in enumerate(deliveries):
        rows = [
            {"order_date": order_date, "load_timestamp": load_timestamp}
            for order_date, load_timestamp in delivery
        ]
        write_csv(
            tmp_path / "inbox" / f"transactions_{label}.csv", AUDIT_TRANSACTIONS, rows
        )
        timeliness.run(spark, *paths).awaitTermination()
    assert collect_sorted_rows(
        Warehouse(spark, paths[1]).read(timeliness.LOAD_DAYS)
    ) == [
        (date(2026, 1, 2), 3, 1, 1, 1, 30.0),
        (date(2026, 6, 1), 1, 0, 0, 0, 1.0),
    ]
