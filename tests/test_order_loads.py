"""Tests for incremental order loads: validation, versioning, replays, failures and recovery. All orders are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from martwright.cli import main
from martwright.frames import LINE_NO_COL
from martwright.operators.checks import CheckFailed
from martwright.plans.orders import job, tables
from martwright.plans.orders.recovery import reprocess_quarantine
from martwright.plans.orders.reports import summarize_warehouse
from martwright.plans.orders.star import OrderStar
from martwright.plans.orders.validation import VALIDATION_RULES
from martwright.sources.feeds import CUSTOMER_MASTER, ORDER_BATCHES, PRODUCT_MASTER
from martwright.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows
from tests.samples import (
    CUSTOMERS,
    PRODUCTS,
    create_numbered_df,
    make_order,
    read_csv_export,
    write_csv,
    write_order_files,
)

EARLIER = "2026-01-05 10:59:59"
LATER = "2026-01-05 11:00:01"


@pytest.fixture
def star(spark):
    star = OrderStar(Warehouse.temporary(spark))
    star.load_masters(
        create_numbered_df(spark, CUSTOMER_MASTER, CUSTOMERS),
        create_numbered_df(spark, PRODUCT_MASTER, PRODUCTS),
    )
    return star


def load(star, batches, **options):
    return star.load_batches(
        batches,
        lambda label: create_numbered_df(star.spark, ORDER_BATCHES, batches[label]),
        **options,
    )


def reopen_order_star(star):
    return OrderStar(Warehouse(star.spark, star.warehouse.path))


def test_on_run_callback_is_called_before_next_batch_commits(spark, star):
    batches = {1: [make_order("O1")], 3: [make_order("O2"), make_order("O3")]}
    snapshots = []
    star.load_batches(
        [1, 2, 3],
        lambda label: create_numbered_df(spark, ORDER_BATCHES, batches[label]),
        "continue",
        on_run=lambda label, run: snapshots.append(
            (label, run.status, reopen_order_star(star).facts())
        ),
    )
    run_summaries = [
        (label, status, fact_df.count()) for label, status, fact_df in snapshots
    ]
    assert run_summaries == [(1, "success", 1), (2, "failed", 1), (3, "success", 3)]


def test_date_dimension_includes_stale_updates_but_not_superseded_rows(star):
    superseded_order = make_order(
        "O2", order_datetime="2026-02-01 10:00:00", updated_at=EARLIER
    )
    stale_order = make_order(
        "O1", order_datetime="9999-12-31 10:00:00", updated_at=EARLIER
    )
    _, run = load(
        star,
        {1: [make_order("O1")], 2: [superseded_order, make_order("O2"), stale_order]},
    )
    assert (run.rows_duplicated, run.rows_loaded, run.rows_stale) == (1, 1, 1)
    assert collect_sorted_rows(
        star.warehouse.read(tables.DIM_DATE).select("date_key")
    ) == [(20260105,), (99991231,)]


def test_first_failing_rule_determines_reason_code(spark, star):
    invalid_overrides = [
        {"order_id": " "},
        {"order_datetime": "2026-02-30 10:00:00"},
        {"customer_id": "nan"},
        {"customer_id": "c0001"},
        {"product_id": None},
        {"product_id": "P999"},
        {"quantity": "2.5"},
        {"quantity": "9" * 50},
        {"unit_price": "0.004"},
        {"discount_pct": "10%"},
        {"payment_method": "cc"},
        {"sales_channel": "Phone"},
        {"updated_at": "unset"},
    ]
    rows = [make_order()]
    for override in reversed(invalid_overrides):
        rows.insert(0, rows[0] | override)
    batch = star.prepare("1", create_numbered_df(spark, ORDER_BATCHES, rows))
    assert collect_sorted_rows(
        batch.rejects.select(LINE_NO_COL, "reason_code")
    ) == list(enumerate(VALIDATION_RULES, start=1))
    assert batch.counts == {"rows_read": 14, "rows_valid": 1, "rows_rejected": 13}


def test_latest_version_of_each_order_is_stored(star):
    first_batch = [
        make_order("older"),
        make_order("equal"),
        make_order("newer"),
        make_order("hidden", quantity="x"),
        make_order("hidden"),
    ]
    second_batch = [
        make_order(
            "older",
            quantity="5",
            updated_at=EARLIER,
            order_datetime="2026-02-01 10:00:00",
        ),
        make_order("equal", quantity="5", updated_at="2026-01-05 11:00:00.9"),
        make_order(
            "newer",
            quantity="6",
            updated_at=LATER + ".2",
            order_datetime="2026-04-01 10:00:00",
        ),
        make_order(
            " newer ",
            quantity="1",
            unit_price="฿1236.35",
            discount_pct="10",
            updated_at=LATER + ".2",
        ),
        make_order("newer", quantity="7", updated_at=LATER + ".1"),
    ]
    _, run = load(star, {1: first_batch, 2: second_batch})
    assert (
        run.rows_valid,
        run.rows_duplicated,
        run.rows_loaded,
        run.fact_rows_after,
    ) == (5, 2, 1, 4)
    assert collect_sorted_rows(
        star.warehouse.read(tables.RUN_LOG).select("run_id", "rows_stale")
    ) == [(1, 0), (2, 2)]
    expected = [
        ("equal", 20, 1),
        ("hidden", 20, 1),
        ("newer", Decimal("1112.72"), 2),
        ("older", 20, 1),
    ]
    assert (
        collect_sorted_rows(
            star.sales().select("order_id", "net_amount", "source_batch")
        )
        == expected
    )
    assert star.facts().agg({"updated_at": "max"}).first()[0] == datetime.fromisoformat(
        LATER
    )
    assert collect_sorted_rows(
        star.warehouse.read(tables.DIM_DATE).select("date_key")
    ) == [(20260105,), (20260201,)]


def test_small_batch_is_append_only_and_compaction_preserves_results(star):
    initial_orders = [make_order(f"O{number}") for number in range(100)]
    load(star, {1: initial_orders})
    initial_files = set(star.versions().inputFiles())
    load(
        star, {2: [make_order("O7", quantity="3", updated_at=LATER), make_order("O8")]}
    )
    load(star, {3: [make_order("O7", quantity="4", updated_at="2026-02-01 00:00:00")]})
    star.fold_corrections()
    assert (
        initial_files < set(star.versions().inputFiles())
        and star.warehouse.row_count(tables.CORRECTIONS) == 2
    )

    rows_before_compaction = collect_sorted_rows(star.facts())
    star.fold_corrections(at_share=0)
    assert (
        collect_sorted_rows(star.warehouse.read(tables.BASE_VERSIONS))
        == collect_sorted_rows(star.facts())
        == rows_before_compaction
    )


@pytest.mark.parametrize(("corrected", "pending"), [(3, 3), (30, 0)])
def test_fact_table_reads_include_corrections_with_or_without_compaction(
    spark, star, corrected, pending
):
    corrections = [
        make_order(f"O{number}", quantity="3", updated_at=LATER)
        for number in range(corrected)
    ]
    load(star, {1: [make_order(f"O{number}") for number in range(100)], 2: corrections})
    star.fold_corrections()
    warehouse = reopen_order_star(star).warehouse
    warehouse.create_views()
    assert (
        warehouse.row_count(tables.CORRECTIONS) == pending
        and warehouse.row_count(tables.FACT_SALES) == 100
    )
    assert (
        collect_sorted_rows(spark.table("fact_sales"))
        == collect_sorted_rows(warehouse.read(tables.FACT_SALES))
        == collect_sorted_rows(star.facts())
    )
    assert collect_sorted_rows(
        spark.sql("SELECT count(*), sum(quantity) FROM fact_sales")
    ) == [(100, 200 + corrected)]


def test_batch_violating_fact_constraint_is_not_published(star, monkeypatch):
    monkeypatch.setitem(VALIDATION_RULES, "INVALID_DISCOUNT_PCT", "true")
    (run,) = load(
        star,
        {1: [make_order("A"), make_order("B", discount_pct="150"), make_order(None)]},
        error_mode="continue",
    )
    assert (
        run.status == "failed" and "'net_amount_not_negative': 1" in run.error_message
    )
    assert collect_sorted_rows(summarize_warehouse(reopen_order_star(star))) == [
        (0, 0, 0, 0, 0)
    ]


def test_batch_scratch_files_are_deleted_after_commit(star, monkeypatch):
    scratch_files, original_commit = [], star.commit

    def record_files_and_commit(batch, **options):
        assert not any(file.exists() for file in scratch_files)
        scratch_files.extend(
            Path(urlparse(file).path) for file in batch.valid.inputFiles()
        )
        return original_commit(batch, **options)

    monkeypatch.setattr(star, "commit", record_files_and_commit)
    load(star, {1: [make_order("A")], 2: [make_order("B")]})
    assert len(scratch_files) == 2 and not any(file.exists() for file in scratch_files)


def test_replay_is_logged_and_leaves_fact_table_unchanged(spark, tmp_path):
    batches = {
        9: [make_order(), make_order("bad", quantity=' "two", ')],
        10: [make_order(quantity="3", updated_at=LATER)],
    }
    source_path = write_order_files(tmp_path / "in", batches)
    warehouse_path = f"{tmp_path}/dw"
    assert [
        run.batch
        for run in job.run(spark, source_path, warehouse_path, f"{tmp_path}/out").runs
    ] == ["9", "10"]

    write_csv(
        tmp_path / "in" / "customers.csv",
        CUSTOMER_MASTER,
        [{"customer_id": "C0003"}, *CUSTOMERS],
    )
    replay_result = job.run(
        spark, source_path, warehouse_path, f"{tmp_path}/out", ["9"]
    )
    assert list(replay_result.kpis.values()) == [5, 3, 2, 0, 1, 30]
    assert [
        (row["run_id"], row["rows_loaded"])
        for row in read_csv_export(replay_result.exports["run_log"])
    ] == [
        ("1", "1"),
        ("2", "1"),
        ("3", "0"),
    ]
    quarantine_rows = read_csv_export(replay_result.exports["quarantine"])
    assert sorted(
        (row["quarantine_id"], row["run_id"], row[LINE_NO_COL], row["quantity"])
        for row in quarantine_rows
    ) == [
        ("1", "1", "2", ' "two", '),
        ("2", "3", "2", ' "two", '),
    ]
    customers_df = (
        Warehouse(spark, warehouse_path)
        .read(tables.DIM_CUSTOMER)
        .select("customer_key", "customer_id")
    )
    assert collect_sorted_rows(customers_df) == [
        (1, "C0001"),
        (2, "C0002"),
        (3, "C0003"),
    ]


def test_unreadable_batches_are_logged_and_handled_per_error_mode(spark, tmp_path):
    source_path = write_order_files(
        tmp_path / "in", {1: [make_order("A")], 3: [make_order("B")]}
    )
    write_csv(tmp_path / "in" / "orders_batch_2.csv", ["not", "orders"], [(1, 2)])
    runs = job.run(
        spark,
        source_path,
        f"{tmp_path}/lenient",
        f"{tmp_path}/out",
        ["1", "2", "missing", "3"],
    ).runs
    assert [run.status for run in runs] == ["success", "failed", "failed", "success"]
    assert [run.fact_rows_after for run in runs] == [1, 1, 1, 2]
    assert "lacks the columns" in runs[1].error_message
    assert (
        main(
            [
                "orders",
                source_path,
                f"{tmp_path}/lenient",
                f"{tmp_path}/out",
                "--resume",
            ]
        )
        == 1
    )

    with pytest.raises(AnalysisException, match="orders_batch_missing"):
        job.run(
            spark,
            source_path,
            f"{tmp_path}/strict",
            f"{tmp_path}/out",
            ["1", "missing", "3"],
            "strict",
        )
    run_log_df = Warehouse(spark, f"{tmp_path}/strict").read(tables.RUN_LOG)
    assert collect_sorted_rows(run_log_df.select("run_id", "status", "rows_read")) == [
        (1, "success", 1),
        (2, "failed", 0),
    ]


def test_unknown_error_mode_raises_value_error(spark):
    with pytest.raises(ValueError, match="lenient"):
        load(OrderStar(Warehouse.temporary(spark)), {}, error_mode="lenient")


@pytest.mark.parametrize(
    ("table", "failure"), [(tables.QUARANTINE, OSError), (tables.RUN_LOG, SystemExit)]
)
def test_load_interrupted_between_writes_is_atomic_and_resumable(
    star, monkeypatch, table, failure
):
    batches = {
        1: [make_order("A")],
        2: [make_order("B", order_datetime="2026-02-01 10:00:00"), make_order(None)],
    }
    load(star, {1: batches[1]})
    original_stage = star.warehouse.stage

    def stage_or_fail(target_table, df):
        if target_table is table:
            raise failure
        return original_stage(target_table, df)

    monkeypatch.setattr(star.warehouse, "stage", stage_or_fail)
    with pytest.raises(failure):
        load(star, {2: batches[2]})
    assert collect_sorted_rows(summarize_warehouse(reopen_order_star(star))) == [
        (1, 1, 20, 0, 1)
    ]

    assert [
        run.batch for run in load(reopen_order_star(star), batches, resume=True)
    ] == ["2"]
    assert collect_sorted_rows(summarize_warehouse(reopen_order_star(star))) == [
        (2, 2, 40, 1, 2)
    ]


def test_reprocess_quarantine_loads_orders_with_late_arriving_customers(spark, star):
    batch = [
        make_order("late", customer_id="C0003"),
        make_order("lost", customer_id="C0004"),
        make_order("bad", quantity="0"),
    ]
    load(star, {1: batch, "replay": batch})
    star.load_masters(
        create_numbered_df(spark, CUSTOMER_MASTER, [{"customer_id": "C0003"}]),
        create_numbered_df(spark, PRODUCT_MASTER, []),
    )

    unmatched_row = (2, "lost", "CUSTOMER_NOT_FOUND", "CUSTOMER_NOT_FOUND", "rejected")
    assert collect_sorted_rows(reprocess_quarantine(star)) == [
        (1, "late", "CUSTOMER_NOT_FOUND", None, "new"),
        unmatched_row,
    ]
    assert collect_sorted_rows(reprocess_quarantine(star)) == [unmatched_row]
    assert collect_sorted_rows(
        star.sales().select("order_id", "customer_id", "source_batch")
    ) == [("late", "C0003", 1)]
    assert collect_sorted_rows(
        star.warehouse.read(tables.QUARANTINE).select("quarantine_id")
    ) == [(i,) for i in range(1, 9)]


def test_check_orders_command_detects_corrupted_fact_table(star):
    load(star, {1: [make_order()]})
    assert main(["check-orders", star.warehouse.path]) == 0
    corrupted_df = star.facts().replace(20260105, 20260106)
    with pytest.raises(ValueError, match="through its parts"):
        star.warehouse.append(tables.FACT_SALES, corrupted_df)
    star.warehouse.append(tables.BASE_VERSIONS, corrupted_df)
    with pytest.raises(CheckFailed, match="fact_sales.order_id_unique") as exc_info:
        main(["check-orders", star.warehouse.path])
    assert "fact_sales.date_key_foreign_key: 1" in str(exc_info.value)
