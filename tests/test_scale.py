"""Scalability tests: plans must handle data skew and executor loss, and minimize scans and shuffles."""

import re
import threading

import pytest
from pyspark.sql.functions import count, spark_partition_id

from martwright.frames import LINE_NO_COL
from martwright.operators import profile, skew
from martwright.operators.checks import Constraints, check_constraints
from martwright.operators.dedup import keep_first, keep_latest
from martwright.operators.lookups import (
    lookup,
    bloom_prefilter,
    with_match,
    without_match,
)
from martwright.plans.backoffice import queries as backoffice
from martwright.plans.orders import queries as orders
from martwright.plans.stores import queries as stores
from martwright.plans.webshop import queries as webshop
from martwright.sources.csv_files import read_raw_csv
from martwright.sources.feeds import read_table
from martwright.sqlfiles import load_sql
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.samples import create_numbered_df, write_csv


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 90_000, 1, 12).selectExpr(
        f"id AS {LINE_NO_COL}",
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS key",
        "md5(string(id)) AS note",
    )


@pytest.fixture
def losing_executors(spark):
    """Simulate repeated executor loss by unregistering all shuffle output every second."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def simulate_executor_loss():
        while not stop_event.wait(1):
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize("query", [orders.run_log_replay, orders.scd1_upsert])
def test_counters_and_keys_are_correct_after_executor_loss(
    spark, feeds, like_a_cluster, losing_executors, query
):
    assert_matches_sql(
        query(spark, feeds["odd"]), load_sql(query.__name__), feeds["odd"]
    )


def test_hot_key_is_deduplicated_before_shuffle(skewed, plan_of):
    for deduplicated_df in (
        keep_first(skewed, ["key"]),
        keep_latest(skewed, ["key"], "note"),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
            plan_of(deduplicated_df),
        )


@pytest.mark.parametrize("join", [lookup, without_match])
def test_aqe_skew_join_applies_when_right_side_is_aggregated(
    skewed, plan_of, configure, monkeypatch, join
):
    monkeypatch.setattr(skew, "salts_by_key", lambda df, keys: {})
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    lookup_df = skewed.filter("key != '1'").groupBy("key").agg(count("*").alias("size"))
    assert "skew=true" in plan_of(join(skewed, lookup_df, ["key"]))


@pytest.mark.parametrize(
    ("join", "hot_key", "total"),
    [(lookup, "0", 90_000), (with_match, "0", 60_000), (without_match, None, 60_000)],
)
def test_salting_bounds_partition_size_with_over_2000_partitions(
    spark, skewed, configure, join, hot_key, total
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "2001",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    lookup_df = spark.range(0, 2500, 1, 1).selectExpr("string(id) AS key")
    joined_df = join(skewed.replace("hot", hot_key), lookup_df, ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        joined_df.columns == skewed.columns
        and max(partition_sizes) < 6000
        and sum(partition_sizes) == total
    )


def test_bloom_prefilter_keeps_small_batch_shuffle_independent_of_fact_size(
    spark, plan_of, like_a_cluster
):
    batch_df = create_numbered_df(
        spark, {"order_id": "string"}, [("O0",), ("O99999999",), (None,)]
    )
    for stored_row_count in (20_000, 200_000):
        stored_df = spark.range(stored_row_count).selectExpr(
            "concat('O', nullif(id, 7)) AS order_id"
        )
        candidates_df = bloom_prefilter(stored_df, batch_df, "order_id")
        assert collect_sorted_rows(candidates_df) == [(None,), ("O0",)]
    plan = plan_of(without_match(batch_df, candidates_df, ["order_id"]))
    assert re.search(
        r"Exchange hashpartitioning.*\n(?:.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi",
        plan,
    )


def test_all_fact_constraints_are_checked_in_one_scan(spark, feeds, plan_of):
    constraints = Constraints(
        ["qty"],
        ["order_id"],
        {"dated": "order_date != ''"},
        {"customer_id": "customers"},
    )
    parent_dfs = {"customers": spark.range(5).selectExpr("string(id) AS customer_id")}
    plan = plan_of(
        check_constraints(
            read_table(spark, feeds["supplied"], "erp_orders"), constraints, parent_dfs
        )
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        webshop.web_orders_clean,
        stores.build_date_dimension,
        backoffice.sales_by_province_category,
        orders.revenue_restatement,
        orders.customer_order_summary,
    ],
)
def test_queries_deduplicate_ids_map_side(spark, feeds, plan_of, query):
    assert re.search(
        r"WindowGroupLimit \[(order|sale)_id.*Partial",
        plan_of(query(spark, feeds["supplied"])),
    )


def test_row_funnel_deduplicates_with_map_side_aggregation(spark, feeds, plan_of):
    assert re.search(
        r"key=\[order_id.*partial_min_by",
        plan_of(backoffice.row_funnel(spark, feeds["supplied"])),
    )


def test_cleaning_web_orders_uses_one_scan_and_one_shuffle(spark, feeds, plan_of):
    plan = plan_of(webshop.web_orders_clean(spark, feeds["supplied"]))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_validation_does_not_shuffle_orders_when_master_tables_are_small(
    spark, feeds, plan_of
):
    plan = plan_of(orders.reason_codes(spark, feeds["supplied"]))
    assert (
        plan.count("BroadcastHashJoin") == plan.count("Exchange hashpartitioning") == 2
    )


def test_no_broadcast_above_size_threshold(spark, feeds, plan_of, like_a_cluster):
    assert "Broadcast" not in plan_of(
        orders.segment_channel_sales(spark, feeds["supplied"])
    )


def test_csv_row_numbering_uses_no_join_or_shuffle(
    spark, tmp_path, plan_of, like_a_cluster
):
    plan = plan_of(
        read_raw_csv(spark, write_csv(tmp_path / "feed.csv", ["id"], zip("abc")))
    )
    assert "Join" not in plan and "Exchange" not in plan


def test_date_dimension_prunes_unused_columns(spark, feeds, plan_of):
    plan = plan_of(stores.build_date_dimension(spark, feeds["supplied"]))
    assert "ReadSchema: struct<line_no:bigint,sale_id:string,sale_date:string>" in plan


def test_profiles_use_one_scan_regardless_of_column_count(spark, feeds, plan_of):
    df = read_table(spark, feeds["supplied"], "web_orders").drop(LINE_NO_COL)
    profile_dfs = profile.null_profile(df), profile.categorical_profile(df, df.columns)
    for profile_df in (*profile_dfs, profile.duplicate_counts(df, "order_id")):
        assert plan_of(profile_df).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        webshop.web_orders_clean,
        backoffice.check_constraints,
        backoffice.row_funnel,
        orders.segment_channel_sales,
    ],
)
def test_parsing_codegen_stays_within_jit_method_size_limit(
    spark, feeds, configure, capsys, query
):
    configure({"spark.sql.adaptive.enabled": "false"})
    query(spark, feeds["supplied"]).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
