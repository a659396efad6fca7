"""Test exact quantiles and outliers against brute-force results, and approximations against their error bounds."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from martwright.functions.numbers import PRICE_TYPE
from martwright.functions.text import WHITE_SPACE
from martwright.operators import outliers, sketches
from martwright.operators.quantiles import exact_quantiles
from martwright.plans.audit.queries import approx_iqr_fences, seeded_sample
from martwright.plans.orders import id_counts
from martwright.plans.orders.queries import (
    approx_distinct_profile,
    approx_frequent_keys,
)
from martwright.plans.stores.queries import approx_store_quantiles
from martwright.sources.feeds import BATCH_SCHEMA, ORDER_BATCHES
from martwright.sources.warehouse import Warehouse
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    scale_folder,
)
from tests.samples import create_numbered_df, make_order


@pytest.fixture(params=["supplied", "odd"])
def folder(request, feeds):
    return scale_folder("sf0.1") if request.param == "supplied" else feeds["odd"]


def assert_within_rank_error(estimate, sorted_values, probability, rank_error):
    ranks = (
        math.floor((probability - rank_error) * len(sorted_values)),
        math.ceil((probability + rank_error) * len(sorted_values)) + 1,
    )
    lower_bound, upper_bound = (
        float(sorted_values[min(max(rank, 1), len(sorted_values)) - 1])
        for rank in ranks
    )
    assert lower_bound <= estimate <= upper_bound


def read_trimmed_ids(data_dir, column):
    rows = run_sql(
        f"SELECT batch_no, {column} FROM order_batches WHERE {column} IS NOT NULL",
        data_dir,
    )[1]
    return [
        (batch, value.strip(WHITE_SPACE))
        for batch, value in rows
        if value.strip(WHITE_SPACE)
    ]


def test_exact_quantiles_for_groups_spanning_partitions(spark, like_a_cluster):
    rng = random.Random(5)
    group_sizes = {"hot": 900, None: 40, "one": 1, "two": 2, "three": 3}
    groups = {
        key: [rng.randint(-200, 200) / 4 for _ in range(size)]
        for key, size in group_sizes.items()
    }
    groups["flat"] = [7.0] * 300
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("nothing", None)]
    probabilities = {"least": 0, "low": 0.1, "middle": 0.5, "high": 0.999, "most": 1}
    result_df = exact_quantiles(
        create_numbered_df(spark, {"key": "string", "x": "double"}, rows),
        "x",
        probabilities,
        by=["key"],
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_cap_outliers_preserves_exempt_values_and_nulls(spark):
    amounts = [
        ("1", None),
        ("2", False),
        ("3", False),
        ("10", False),
        ("100", True),
        (None, False),
    ]
    df = create_numbered_df(spark, {"amount": PRICE_TYPE, "exempt": "boolean"}, amounts)
    fences = outliers.exact_fences(df.filter("exempt IS NOT TRUE"), "amount")
    assert tuple(df.select(fences.lower, fences.upper).first()) == (
        Decimal("-2.75"),
        Decimal("9.25"),
    )
    capped_df = outliers.cap_outliers(df, "amount", fences, col("exempt"), "flag").drop(
        "exempt"
    )
    assert collect_sorted_rows(capped_df)[3:] == [
        (4, Decimal("9.25"), True, 10),
        (5, 100, False, 100),
        (6, None, True, None),
    ]


def test_iqr_fences_are_inclusive(spark):
    prices = "0.10", "0.10", "0.20", "0.30", "0.60"
    df = create_numbered_df(
        spark, {"key": "int", "price": PRICE_TYPE}, [(1, price) for price in prices]
    )
    assert outliers.outliers_by_group(df, "price", ["key"]).count() == 0
    assert tuple(outliers.boxplot_stats(df, "price").first()) == (
        5,
        0.1,
        0.2,
        0.3,
        0.1,
        0.6,
        0,
    )


def test_iterative_outlier_trimming_matches_brute_force(spark, like_a_cluster):
    rng = random.Random(2)
    values = np.array(
        [
            round(rng.lognormvariate(4, 1.2)) * rng.choice([1, 1, 1, -1])
            for _ in range(600)
        ]
    )
    result_df = outliers.trim_outliers(
        create_numbered_df(spark, {"x": "int"}, zip(values.tolist())), "x"
    )
    expected = []
    while not expected or expected[-1][-1]:
        q1, q3 = np.quantile(values, [0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        inliers = values[(lower <= values) & (values <= upper)]
        expected.append(
            (len(expected) + 1, len(values), lower, upper, len(values) - len(inliers))
        )
        values = inliers
    assert len(expected) > 3
    assert_same_rows(result_df.collect(), expected)


def test_approx_iqr_fences_within_error_bounds(spark, folder):
    sql = "SELECT transaction_amount FROM audit_transactions WHERE is_promotion IS DISTINCT FROM 'Y'"
    amounts = sorted(
        float(amount) for (amount,) in run_sql(sql, folder)[1] if amount is not None
    )
    (result,) = approx_iqr_fences(spark, folder).collect()
    assert result.value_count == len(amounts)
    assert_within_rank_error(result.q1, amounts, 0.25, 0.001)
    assert_within_rank_error(result.q3, amounts, 0.75, 0.001)
    fence_offset = 1.5 * (result.q3 - result.q1)
    assert (result.lower_fence, result.upper_fence) == (
        result.q1 - fence_offset,
        result.q3 + fence_offset,
    )
    assert result.outlier_count == sum(
        not result.lower_fence <= amount <= result.upper_fence for amount in amounts
    )


def test_approx_store_quantiles_within_error_bounds(spark, folder):
    amounts_by_store = defaultdict(list)
    for store, quantity, price in run_sql(
        "SELECT store_code, quantity, unit_price FROM store_logs", folder
    )[1]:
        if None not in (store, quantity, price):
            amounts_by_store[store].append(quantity * price)
    results = approx_store_quantiles(spark, folder).collect()
    assert {row.store_code for row in results} == set(amounts_by_store)
    for row in results:
        values = sorted(amounts_by_store[row.store_code])
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.p25 <= row.p50 <= row.p75 <= row.p99
        for percentile in (25, 50, 75, 99):
            assert_within_rank_error(
                row[f"p{percentile}"], values, percentile / 100, 0.005
            )


def test_approx_distinct_counts_within_error_bounds(spark, folder):
    results = approx_distinct_profile(spark, folder).collect()
    ids_by_column = {
        column: read_trimmed_ids(folder, column)
        for column in ("order_id", "customer_id", "product_id")
    }
    assert len(results) == 3 * len({batch for batch, _ in ids_by_column["order_id"]})
    for row in results:
        batch_values = [
            value
            for batch, value in ids_by_column[row.column_name]
            if batch == row.batch_no
        ]
        cumulative_values = {
            value
            for batch, value in ids_by_column[row.column_name]
            if batch <= row.batch_no
        }
        assert row.value_count == len(batch_values)
        assert row.batch_distinct == pytest.approx(
            len(set(batch_values)), rel=0.05, abs=2
        )
        assert row.running_distinct == pytest.approx(
            len(cumulative_values), rel=0.05, abs=2
        )


def test_batches_with_stored_sketches_are_not_recomputed(spark):
    schema = BATCH_SCHEMA | ORDER_BATCHES
    warehouse = Warehouse.temporary(spark)
    first_batch = [make_order("A", batch_no=1), make_order("B", batch_no=1)]
    second_batch = [make_order(" A", batch_no=2), make_order("C", batch_no=2)]
    id_counts.store_new_batch_sketches(
        warehouse, create_numbered_df(spark, schema, first_batch)
    )
    id_counts.store_new_batch_sketches(
        warehouse, create_numbered_df(spark, schema, first_batch[:1] + second_batch)
    )
    estimates_df = (
        id_counts.estimate_distinct_ids(warehouse)
        .filter("column_name = 'order_id'")
        .drop("column_name")
    )
    assert collect_sorted_rows(estimates_df) == [(1, 2, 2, 2), (2, 2, 2, 3)]


def test_all_null_batch_has_zero_distinct_count(spark):
    df = create_numbered_df(
        spark, {"batch": "int", "id": "string"}, [(1, None), (2, "a"), (3, None)]
    )
    result_df = sketches.running_distinct(
        sketches.build_hll_sketches(df, ["id"], "batch"), "batch"
    )
    assert collect_sorted_rows(result_df) == [
        (1, "id", 0, 0, 0),
        (2, "id", 1, 1, 1),
        (3, "id", 0, 0, 1),
    ]


def test_approx_frequent_keys_within_error_bounds(spark, folder):
    results = approx_frequent_keys(spark, folder).collect()
    for column in ("customer_id", "product_id"):
        counts = Counter(value for _, value in read_trimmed_ids(folder, column))
        frequent_keys = {
            row.key_value: row for row in results if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        } <= set(frequent_keys)
        for value, row in frequent_keys.items():
            assert (
                row.value_count == counts.total()
                and counts[value] >= 0.005 * counts.total()
            )
            assert abs(row.estimated_rows - counts[value]) <= 0.005 * counts.total()


def test_frequent_value_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "if(id % 200 = 0, 'hot', if(id % 2 = 0, string(id), NULL)) AS id"
    )
    ((_, value, estimate, value_count),) = sketches.find_frequent_values(
        df, ["id"], 0.01
    ).collect()
    assert (value, value_count) == ("hot", 200_000) and abs(estimate - 2_000) <= 1_000


def test_seeded_sample_returns_ten_distinct_source_rows(spark, folder):
    sample = collect_sorted_rows(seeded_sample(spark, folder))
    assert len(set(sample)) == 10
    assert set(sample) <= set(
        run_sql("SELECT line_no, order_date FROM audit_transactions", folder)[1]
    )
    assert (
        len(
            set(sample) & set(collect_sorted_rows(seeded_sample(spark, folder, seed=2)))
        )
        <= 2
    )
