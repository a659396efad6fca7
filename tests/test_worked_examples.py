"""Test queries on small synthetic datasets against hand-computed results and schemas.

A query and its reference SQL could share the same logic error, so these examples provide an independent check.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.cli import QUERIES
from tests.comparison import assert_same_rows
from tests.odd_feeds import write_empty_feeds, write_feed
from tests.samples import make_order

STORED_AT = datetime(2026, 1, 5, 11)
NEXT_DAY = "2026-01-06 00:00:00"


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_erp_order(export_no, order_id, qty="1", status="paid", customer_id="C1"):
    defaults = {
        "product_id": "P1",
        "order_date": "2026/8/2",
        "unit_price": "10.05",
        "discount_pct": "10",
    }
    return dict(
        defaults,
        export_no=export_no,
        order_id=order_id,
        qty=qty,
        status=status,
        customer_id=customer_id,
    )


def make_transaction(transaction_id, quantity, amount, **overrides):
    defaults = {
        "customer_id": "C1",
        "customer_email": "a@shop.example",
        "province": "Rayong",
        "order_status": "done",
    }
    defaults |= {
        "order_date": "2026-01-01",
        "load_timestamp": datetime(2026, 1, 2),
        "discount_rate": Decimal(0),
    }
    values = {
        "transaction_id": transaction_id,
        "quantity": quantity,
        "transaction_amount": amount and Decimal(amount),
    }
    return {**defaults, "unit_price": Decimal(1), **values, **overrides}


FEEDS = {
    "customer_master": records(
        "export_no customer_id province segment",
        (1, "C0001", "Rayong", "Old"),
        (1, "C0002", " Bangkok ", None),
        (1, " C0002", "bangkok", None),
        (2, "C0001", "Rayong", "Retail"),
        (2, "C003", None, "Idle"),
        (2, " ", "Rayong", None),
    ),
    "product_master": records(
        "export_no product_id category unit_price",
        (1, "P001", "Mugs", "0.01"),
        (1, "P0002", None, "0"),
        (2, None, "", ""),
    ),
    "order_batches": [
        make_order("A", batch_no=1, updated_at="2026-01-05 11:00:00.5"),
        make_order("A", batch_no=1, quantity="9"),
        make_order("B", batch_no=1, customer_id="C0002", sales_channel="Online"),
        make_order("X", batch_no=1, payment_method=" CC "),
        make_order(" A", batch_no=3, quantity="5", updated_at="2026-01-05 11:00:00.9"),
        make_order("B", batch_no=3, quantity="3", updated_at=NEXT_DAY),
        make_order(
            "B",
            batch_no=3,
            order_datetime="2026-04-01T00:00:00",
            product_id="P0002",
            quantity="1",
            unit_price="10.05",
            discount_pct="10",
            sales_channel="e-commerce",
            updated_at=NEXT_DAY,
        ),
        make_order(
            "Y", batch_no=3, quantity="21", payment_method="cc", sales_channel=" "
        ),
        make_order("Y", batch_no=3, quantity="0", sales_channel="Live  Chat"),
    ],
    "store_logs": records(
        "sale_id store_code province region product_name sale_date quantity unit_price",
        ("S1", "B1", "rayong", "", "tea", "2026-1-2", 2, Decimal(5)),
        ("S1", "B9", "Krabi", "South", "repeat", "2026-1-4", 1, Decimal(99)),
        ("S2", "B1", "Rayong", "east", "Mug", "3-Jan-2026", 1, Decimal(10)),
        ("S3", "B1", "Rayong", "West", "Pot", "6/1/2026", 1, Decimal(30)),
        ("S4", "B1", "Rayong", "East", "Cup", "6/1/2026", -1, Decimal(4)),
        ("S5", "B1", "Rayong", "East", "Pot", "tbc", 1, Decimal(30)),
        ("S6", None, "Trat", None, "Pot", " ", None, Decimal(1)),
    ),
    "crm_customers": records(
        "customer_id", ("C1",), (" C1 ",), ("C1",), ("c1",), ("",)
    ),
    "catalog_products": records("product_id", ("P1",)),
    "erp_orders": [
        make_erp_order(1, "hidden", qty="0.5", status="cancelled"),
        make_erp_order(1, "hidden", qty="2"),
        make_erp_order(1, "hidden", qty="3"),
        make_erp_order(1, "repriced"),
        make_erp_order(1, "withdrawn"),
        make_erp_order(1, "same"),
        make_erp_order(1, "late", customer_id="C9"),
        make_erp_order(2, "repriced", qty="2"),
        make_erp_order(2, "withdrawn", status="refunded"),
        make_erp_order(2, "same", status="COMPLETED"),
        make_erp_order(2, "late"),
    ],
    "web_orders": records(
        "order_id customer_name order_date quantity unit_price amount",
        ("W1", " Ann", "2026-01-02", "1", "0", None),
        ("W1", "ANN ", "2/1/2026", "1", "0", " "),
        ("W1", "ann", "2026-01-02", "1", "0", "฿5"),
        ("W2", None, "31/02/2026", "two", None, None),
        ("W3", None, "2026-01-02", "1", "free", None),
        ("W4", None, "2026-01-02", "-2", "5", None),
        ("W5", None, "2026-01-02", "1", "-0.01", "7"),
    ),
    "audit_transactions": [
        make_transaction("T1", 1, 1, gender="f"),
        make_transaction("T1", 1, 1, gender="F"),
        make_transaction(
            "T2",
            2,
            3,
            gender="",
            customer_email=None,
            load_timestamp=datetime(2026, 1, 2, 0, 0, 1),
        ),
        make_transaction("T3", 20, 2, gender="f", is_promotion="Y"),
        make_transaction("T4", 21, 21, gender="F", is_promotion="Y"),
        make_transaction("T4", None, None, customer_id=None, order_status="lost"),
    ],
}

MONEY_TYPE = "decimal(38,2)"

# Maps each query to its expected schema, expected rows, and an optional filter applied before comparison.
EXPECTED_RESULTS = {
    "classify_changes": (
        "line_no bigint, batch_no int, order_id string, outcome string, stored_updated_at timestamp_ntz",
        [
            (1, 1, "A", "new", None),
            (2, 1, "A", "duplicate", None),
            (3, 1, "B", "new", None),
            (5, 3, "A", "stale", STORED_AT),
            (6, 3, "B", "duplicate", STORED_AT),
            (7, 3, "B", "newer", STORED_AT),
        ],
    ),
    "revenue_restatement": (
        f"batch_no int, year_month int, net_added {MONEY_TYPE}, net_removed {MONEY_TYPE}, net_after {MONEY_TYPE}",
        [
            (1, 202601, 40, 0, 40),
            (3, 202601, 0, 20, 20),
            (3, 202604, Decimal("9.05"), 0, Decimal("9.05")),
        ],
    ),
    "reject_rates_by_batch": (
        "batch_no int, reason_code string, rejected bigint, rows_read bigint, reject_rate double, previous_rate double",
        [
            (1, "INVALID_PAYMENT_METHOD", 1, 4, 0.25, None),
            (1, "QUANTITY_OUT_OF_RANGE", 0, 4, 0.0, None),
            (3, "INVALID_PAYMENT_METHOD", 0, 5, 0.0, 0.25),
            (3, "QUANTITY_OUT_OF_RANGE", 2, 5, 0.4, 0.0),
        ],
    ),
    "segment_channel_sales": (
        "year int, quarter int, segment string, category string, sales_channel string, order_count bigint, "
        f"customer_count bigint, units bigint, gross_sales {MONEY_TYPE}, net_sales {MONEY_TYPE}",
        [
            (2026, 1, "Retail", "Mugs", "Store", 1, 1, 2, 20, 20),
            (
                2026,
                2,
                "Retail",
                None,
                "Online",
                1,
                1,
                1,
                Decimal("10.05"),
                Decimal("9.05"),
            ),
        ],
    ),
    "customer_order_summary": (
        f"customer_id string, order_count bigint, product_count bigint, net_sales {MONEY_TYPE}, first_date_key int, "
        "last_date_key int, usual_channel string",
        [
            ("C0001", 2, 2, Decimal("29.05"), 20260105, 20260401, "Online"),
            ("C0002", 0, 0, 0, None, None, None),
            ("C003", 0, 0, 0, None, None, None),
        ],
    ),
    "dedup_policy_totals": (
        f"policy string, order_count bigint, net_sales {MONEY_TYPE}, orders_unlike_latest bigint",
        [
            ("first", 2, 40, 2),
            ("last", 2, Decimal("59.05"), 0),
            ("latest", 2, Decimal("59.05"), 0),
        ],
    ),
    "rounding_differences": (
        f"year_month int, order_count bigint, orders_differing bigint, net_rounded {MONEY_TYPE}, discount_rounded {MONEY_TYPE}",
        [(202601, 1, 0, 20, 20), (202604, 1, 1, Decimal("9.05"), Decimal("9.04"))],
    ),
    "unmapped_labels": (
        "column_name string, label string, row_count bigint, first_batch int, last_batch int",
        [("payment_method", "cc", 2, 1, 3), ("sales_channel", "live  chat", 1, 3, 3)],
    ),
    "check_data_contract": (
        "rule_name string, rows_checked bigint, violations bigint",
        [
            ("customer_id_required", 6, 1),
            ("customer_id_unique", 6, 1),
            ("customer_id_format", 6, 1),
            ("province_approved", 6, 2),
            ("product_id_required", 3, 1),
            ("product_id_unique", 3, 0),
            ("product_id_format", 3, 1),
            ("unit_price_positive", 3, 2),
        ],
    ),
    "check_join_cardinality": (
        "table_name string, distinct_keys bigint, repeated_keys bigint, max_rows_per_key bigint, extra_rows bigint, "
        "many_to_one boolean",
        [
            ("crm_customers", 2, 1, 3, 20, False),
            ("catalog_products", 1, 0, 1, 0, True),
            ("customer_master", 3, 2, 2, 9, False),
            ("product_master", 2, 0, 1, 0, True),
        ],
    ),
    "store_sales_subtotals": (
        "grain string, region string, province string, store_code string, sale_count bigint, units bigint, "
        f"revenue {MONEY_TYPE}, weekend_revenue {MONEY_TYPE}",
        [
            ("store", "East", "Rayong", "B1", 4, 3, 46, 10),
            ("store", "West", "Rayong", "B1", 1, 1, 30, 0),
            ("store", None, "Trat", None, 1, 0, 0, 0),
            ("province", "East", "Rayong", None, 4, 3, 46, 10),
            ("province", "West", "Rayong", None, 1, 1, 30, 0),
            ("province", None, "Trat", None, 1, 0, 0, 0),
            ("region", "East", None, None, 4, 3, 46, 10),
            ("region", "West", None, None, 1, 1, 30, 0),
            ("region", None, None, None, 1, 0, 0, 0),
            ("total", None, None, None, 6, 4, 76, 10),
        ],
    ),
    "top_products_per_store": (
        f"store_code string, year_month int, position int, product_name string, units bigint, revenue {MONEY_TYPE}",
        [
            ("B1", 202601, 1, "Pot", 1, 30),
            ("B1", 202601, 2, "Mug", 1, 10),
            ("B1", 202601, 3, "Tea", 2, 10),
        ],
    ),
    "region_conflicts": (
        "province string, region string, sale_count bigint, first_line_no bigint, filled_region string",
        [
            ("Rayong", None, 1, 1, "East"),
            ("Rayong", "East", 3, 3, "East"),
            ("Rayong", "West", 1, 4, "East"),
            ("Trat", None, 1, 7, None),
        ],
    ),
    "days_without_sales": (
        "first_day date, last_day date, day_count int",
        [(date(2026, 1, 4), date(2026, 1, 5), 2)],
    ),
    "hidden_valid_orders": (
        f"order_id string, first_line_no bigint, first_outcome string, valid_line_no bigint, sales_amount {MONEY_TYPE}",
        [
            ("hidden", 1, "rejected", 2, Decimal("18.09")),
            ("late", 7, "orphaned", 11, Decimal("9.04")),
        ],
    ),
    "reconcile_differences": (
        "order_id string, difference string, loaded_export int, current_export int, "
        f"warehouse_amount {MONEY_TYPE}, source_amount {MONEY_TYPE}",
        [
            ("repriced", "amount_differs", 1, 2, Decimal("9.04"), Decimal("18.09")),
            ("withdrawn", "no_longer_loadable", 1, 2, Decimal("9.04"), None),
        ],
    ),
    "guarded_incremental_load": (
        "export_no int, attempt_no int, rows_invalid bigint, rows_present bigint, rows_orphaned bigint, "
        f"rows_new bigint, published boolean, stored_rows bigint, stored_sales {MONEY_TYPE}",
        [
            (1, 1, 0, 0, 1, 3, False, 0, 0),
            (1, 2, 0, 0, 0, 3, True, 3, Decimal("27.12")),
            (2, 1, 0, 2, 0, 1, True, 4, Decimal("36.16")),
            (2, 2, 0, 3, 0, 0, True, 4, Decimal("36.16")),
        ],
    ),
    "conflicting_duplicates": (
        "order_id string, column_name string, copies bigint, distinct_values bigint, kept_value string",
        [("W1", "order_date", 3, 2, "2026-01-02"), ("W1", "amount", 3, 2, None)],
    ),
    "web_orders_dropped": (
        "line_no bigint, order_id string, order_date date, quantity int, unit_price decimal(18,2), "
        f"amount {MONEY_TYPE}, drop_reason string",
        [
            (4, "W2", None, None, None, None, "no date"),
            (5, "W3", date(2026, 1, 2), 1, None, None, "no price"),
            (6, "W4", date(2026, 1, 2), -2, 5, -10, "no positive quantity"),
            (7, "W5", date(2026, 1, 2), 1, Decimal("-0.01"), 7, "negative price"),
        ],
    ),
    "parse_outcomes": (
        "table_name string, column_name string, readable_count bigint, blank_count bigint, unreadable_count bigint, "
        "first_unreadable string",
        [
            ("web_orders", "order_date", 6, 0, 1, "31/02/2026"),
            ("web_orders", "quantity", 6, 0, 1, "two"),
            ("web_orders", "unit_price", 5, 1, 1, "free"),
            ("web_orders", "amount", 2, 5, 0, None),
            ("store_logs", "sale_date", 5, 1, 1, "tbc"),
        ],
        "table_name IN ('web_orders', 'store_logs')",
    ),
    "date_layout_profile": (
        "table_name string, layout string, row_count bigint, example string",
        [
            ("web_orders", "9999-99-99", 5, "2026-01-02"),
            ("web_orders", "9/9/9999", 1, "2/1/2026"),
            ("web_orders", "99/99/9999", 1, "31/02/2026"),
            ("store_logs", "9999-9-9", 2, "2026-1-2"),
            ("store_logs", "9-AAA-9999", 1, "3-Jan-2026"),
            ("store_logs", "9/9/9999", 2, "6/1/2026"),
            ("store_logs", "AAA", 1, "tbc"),
            ("store_logs", "", 1, " "),
            ("audit_transactions", "9999-99-99", 6, "2026-01-01"),
            ("erp_orders", "9999/9/9", 11, "2026/8/2"),
            ("order_batches", "9999-99-99 99:99:99", 8, "2026-01-05 10:00:00"),
            ("order_batches", "9999-99-99A99:99:99", 1, "2026-04-01T00:00:00"),
        ],
    ),
    "null_profile": (
        "table_name string, column_name string, data_type string, row_count bigint, null_count bigint, "
        "blank_count bigint",
        [
            ("web_orders", "amount", "string", 7, 4, 1),
            ("store_logs", "region", "string", 7, 1, 1),
            ("store_logs", "discount_percent", "decimal(9,4)", 7, 7, 0),
            ("audit_transactions", "load_timestamp", "timestamp_ntz", 6, 0, 0),
        ],
        "column_name IN ('amount', 'region', 'discount_percent', 'load_timestamp')",
    ),
    "numeric_profile": (
        "column_name string, value_count bigint, mean_value double, std_dev double, min_value double, q1 double, "
        "q2 double, q3 double, max_value double",
        [
            ("quantity", 5, 9.0, 110.5**0.5, 1.0, 1.0, 2.0, 20.0, 21.0),
            ("transaction_amount", 5, 5.6, 74.8**0.5, 1.0, 1.0, 2.0, 3.0, 21.0),
            ("unit_price", 6, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("discount_rate", 6, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    ),
    "categorical_profile": (
        "column_name string, value_count bigint, distinct_count bigint, top_value string, top_frequency bigint",
        [
            ("gender", 5, 3, "F", 2),
            ("payment_method", 0, 0, None, 0),
            ("transaction_id", 6, 4, "T1", 2),
        ],
        "column_name IN ('gender', 'payment_method', 'transaction_id')",
    ),
    "value_counts": (
        "column_name string, raw_value string, frequency bigint, position bigint, distinct_count bigint",
        [
            ("gender", "F", 2, 1, 3),
            ("gender", "f", 2, 2, 3),
            ("gender", "", 1, 3, 3),
            ("order_status", "done", 5, 1, 2),
            ("order_status", "lost", 1, 2, 2),
            ("is_promotion", "Y", 2, 1, 1),
        ],
    ),
    "distinct_values": (
        "column_name string, raw_value string, position bigint, distinct_count bigint",
        [
            ("gender", "", 1, 3),
            ("gender", "F", 2, 3),
            ("gender", "f", 3, 3),
            ("province", "Rayong", 1, 1),
        ],
        "column_name IN ('gender', 'province', 'payment_method')",
    ),
    "flag_summary": (
        "flag_name string, flagged bigint, flagged_promotion bigint, flagged_other bigint, flagged_pct double",
        [
            ("customer_email_was_missing", 1, 0, 1, 20.0),
            ("province_was_missing", 0, 0, 0, 0.0),
            ("order_date_was_imputed", 0, 0, 0, 0.0),
            ("quantity_was_invalid", 2, 1, 1, 40.0),
            ("accuracy_flag", 1, 1, 0, 20.0),
            ("order_status_was_invalid", 1, 0, 1, 20.0),
            ("outlier_flag_before_capping", 1, 0, 1, 20.0),
            ("late_load", 1, 0, 1, 20.0),
        ],
    ),
    "audit_release_gate": (
        "line_no bigint, transaction_id string, failed_rules string, route string",
        [
            (1, "T1", None, "release"),
            (3, "T2", None, "release"),
            (4, "T3", None, "review"),
            (5, "T4", "quantity_range,transaction_id_unique", "hold"),
            (
                6,
                "T4",
                "customer_id_not_null,transaction_amount_not_null,transaction_id_unique",
                "hold",
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    write_empty_feeds(data_dir)
    for feed_name, rows in FEEDS.items():
        write_feed(data_dir, feed_name, rows)
    return {"worked": str(data_dir)}


def check(spark, query_name, data_dir):
    expected_schema, expected_rows, *row_filter = EXPECTED_RESULTS[query_name]
    result_df = QUERIES[query_name](spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
    assert_same_rows(result_df.filter(*row_filter or ["true"]).collect(), expected_rows)


@pytest.mark.parametrize("feed", ["worked"])
@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_schema_and_rows(outcomes, name, feed):
    outcomes[name, feed].result()
