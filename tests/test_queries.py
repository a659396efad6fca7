"""Compare queries with their reference SQL on supplied, edge-case and empty feeds, and check their physical plans."""

import json
import re
from pathlib import Path

import pytest

from martwright.cli import QUERIES
from martwright.plans.audit.cleaning import audit_transactions
from martwright.plans.backoffice import job as backoffice_job
from martwright.plans.backoffice import star as backoffice_star
from martwright.plans.orders.star import OrderStar
from martwright.plans.stores import job as stores_job
from martwright.plans.webshop import job as webshop_job
from martwright.scratch import new_scratch_path
from martwright.sources.feeds import read_table, split_deliveries
from martwright.sources.warehouse import Warehouse
from martwright.sqlfiles import load_sql
from martwright.streaming import orders, timeliness
from tests.comparison import assert_matches_sql

# Approximations, samples and models have no exact SQL equivalent, so other modules test their accuracy.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_profile",
    "approx_frequent_keys",
    "approx_iqr_fences",
    "approx_store_quantiles",
    "customer_match_rules",
    "fuzzy_customer_matching",
    "learned_category_fill",
    "learned_late_load_risk",
    "seeded_sample",
}


def web_fact_sales(spark, folder):
    return webshop_job.refresh_star(
        read_table(spark, folder, "web_orders"), Warehouse.temporary(spark)
    ).fact


def store_fact_sales(spark, folder):
    return stores_job.refresh_star(
        read_table(spark, folder, "store_logs"), Warehouse.temporary(spark)
    ).fact


def audited_transactions(spark, folder):
    return audit_transactions(
        read_table(spark, folder, "audit_transactions")
    ).clean_rows()


def erp_fact_sales(spark, folder):
    table_names = {
        "orders": "erp_orders",
        "customers": "crm_customers",
        "products": "catalog_products",
    }
    source_dfs = {
        role: read_table(spark, folder, table_name)
        for role, table_name in table_names.items()
    }
    warehouse = Warehouse.temporary(spark)
    load_result = backoffice_job.load_delivery(
        source_dfs, warehouse, new_scratch_path(spark, "exports")
    )
    assert load_result.reconciliation["all"]["status"] == "PASS"
    return warehouse.read(backoffice_star.FACT_SALES).drop("export_no")


def daily_net_sales(spark, folder):
    star = OrderStar(Warehouse.temporary(spark))
    star.load_masters(
        read_table(spark, folder, "customer_master"),
        read_table(spark, folder, "product_master"),
    )
    for batch_no, batch_df in split_deliveries(
        read_table(spark, folder, "order_batches"), "batch_no"
    ).items():
        star.commit(
            star.prepare(str(batch_no), batch_df),
            summaries={orders.DAILY_NET_SALES: orders.update_daily_net_sales},
        )
    assert_matches_sql(star.sales(), load_sql("current_orders"), folder)
    return star.warehouse.read(orders.DAILY_NET_SALES)


def load_day_figures(spark, folder):
    return timeliness.aggregate_daily_load_metrics(
        read_table(spark, folder, "audit_transactions")
    )


JOB_QUERIES = (
    web_fact_sales,
    store_fact_sales,
    audited_transactions,
    erp_fact_sales,
    daily_net_sales,
    load_day_figures,
)
ALL_QUERIES = QUERIES | {query.__name__: query for query in JOB_QUERIES}


def check(spark, query_name, folder):
    result_df = ALL_QUERIES[query_name](spark, folder)
    if query_name in QUERIES_WITHOUT_SQL:
        result_df.collect()
    elif query_name == "check_load_invariants":
        assert {row.violations for row in result_df.collect()} == {0}
    else:
        assert_matches_sql(result_df, load_sql(query_name), folder)


def test_no_plan_has_a_cross_join_a_global_window_or_a_row_wise_udf(spark):
    def iter_operators(node):
        yield node["simpleString"]
        for child in node["children"]:
            yield from iter_operators(child)

    # Run one deliberately bad plan to verify that the pattern matches and the event log is complete up to this point.
    spark.range(1).selectExpr("rank() OVER (ORDER BY id) AS on_purpose").collect()
    spark._jsc.sc().listenerBus().waitUntilEmpty()

    global_window_pattern = (
        r"^Window .*windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) NULLS)"
    )
    forbidden_pattern = re.compile(
        rf"^(CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython)|{global_window_pattern}"
    )
    (event_log_path,) = Path(
        spark.sparkContext.getConf().get("spark.eventLog.dir")
    ).glob("local-*")
    with event_log_path.open(encoding="utf-8", errors="replace") as events:
        plans = (
            json.loads(line)["sparkPlanInfo"]
            for line in events
            if "SQLExecutionStart" in line
        )
        violations = [
            operator
            for plan in plans
            for operator in iter_operators(plan)
            if forbidden_pattern.search(operator)
        ]
    assert len(violations) == 1 and "on_purpose" in violations[0], violations
