"""Tests for the deduplication, numbering, lookup, rule, repair and check operators. Names and addresses are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit

from martwright.frames import (
    LINE_NO_COL,
    conform_to_schema,
    create_literal_df,
    create_empty_df,
    string_columns,
    union_all,
)
from martwright.operators import (
    checks,
    dedup,
    dimensions,
    lookups,
    numbering,
    repair,
    rules,
    versions,
)
from tests.comparison import collect_sorted_rows
from tests.samples import create_numbered_df


def test_deduplication_is_independent_of_partitioning(spark):
    df = create_numbered_df(
        spark,
        {"key": "string", "version": "int"},
        [("a", 2), (None, 1), ("a", 2), ("a", 1), (None, None)],
    )
    for input_df in (df, df.repartition(5), df.orderBy(desc(LINE_NO_COL))):
        assert collect_sorted_rows(
            dedup.keep_first(input_df, ["key"]).select(LINE_NO_COL)
        ) == [(1,), (2,)]
        assert collect_sorted_rows(
            dedup.keep_last(input_df, ["key"]).select(LINE_NO_COL)
        ) == [(4,), (5,)]
        assert collect_sorted_rows(
            dedup.keep_latest(input_df, ["key"], "version").select(LINE_NO_COL)
        ) == [(2,), (3,)]
        assert collect_sorted_rows(
            dedup.distinct_rows(input_df).select(LINE_NO_COL)
        ) == [(1,), (2,), (4,), (5,)]


def test_first_known_value_prefers_non_placeholder_values(spark):
    df = create_numbered_df(
        spark,
        string_columns("key", "label"),
        [("a", "?"), ("a", None), ("a", "x"), ("a", "b"), ("c", "?")],
    )
    assert collect_sorted_rows(
        df.groupBy("key").agg(dedup.first_known_value("label", "?"))
    ) == [("a", "x"), ("c", "?")]


def test_top_n_rows_are_ranked_in_sort_order(spark):
    top_df = dedup.top_n_rows(spark.range(100).repartition(7), [desc("id")], 3)
    assert collect_sorted_rows(top_df) == [(1, 99), (2, 98), (3, 97)]


def test_seeded_sample_is_deterministic_and_uniform(spark):
    df = spark.range(40).toDF(LINE_NO_COL)
    assert collect_sorted_rows(dedup.seeded_sample(df, 10, 1)) == collect_sorted_rows(
        dedup.seeded_sample(df.repartition(7), 10, 1)
    )
    assert dedup.seeded_sample(df, 99, 1).count() == 40
    samples_df = union_all(dedup.seeded_sample(df, 10, seed) for seed in range(60))
    counts = [count for _, count in samples_df.groupBy(LINE_NO_COL).count().collect()]
    assert len(counts) == 40 and 4 <= min(counts) and max(counts) <= 28


def test_row_numbers_are_consecutive_across_partitions(spark, like_a_cluster):
    labels = [f"{number * 7919 % 1000:03d}" for number in range(1000)] + [
        "Z",
        "é",
        "\N{FULLWIDTH DIGIT ONE}",
        "😀",
    ]
    numbered_df = numbering.add_row_number(
        create_numbered_df(spark, {"label": "string"}, zip(labels)),
        ["label"],
        "key",
        start=11,
    )
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df.select("key", "label")) == list(
        enumerate(sorted(labels), start=11)
    )


def test_row_number_per_key_handles_keys_spanning_partitions(spark, like_a_cluster):
    df = spark.range(300).selectExpr("id", "CASE WHEN id < 290 THEN 'hot' END AS key")
    numbered_df = numbering.add_row_number_per_key(
        df, ["key"], [desc("id")], "position", "size"
    )
    expected = [(i, 290 - i, 290) for i in range(290)] + [
        (i, 300 - i, 10) for i in range(290, 300)
    ]
    assert collect_sorted_rows(numbered_df.select("id", "position", "size")) == expected


def test_running_total_accumulates_across_partitions(spark, like_a_cluster):
    weights = random.Random(1).choices(range(5), k=500)
    totals_df, grand_total = numbering.running_total(
        create_numbered_df(spark, {"weight": "int"}, zip(weights)),
        [LINE_NO_COL],
        "weight",
        "before",
    )
    assert [row[-1] for row in collect_sorted_rows(totals_df)] + [grand_total] == list(
        accumulate(weights, initial=0)
    )


def test_lookup_is_null_safe_and_distinguishes_unmatched_rows_from_null_values(spark):
    df = create_numbered_df(
        spark, string_columns("a", "b"), [("x", None), ("x", ""), ("y", "z")]
    )
    lookup_df = create_literal_df(
        spark,
        string_columns("c", "d", "name"),
        [("x", None, "first"), ("y", "z", None)],
    )
    joined_df = lookups.lookup(df, lookup_df, {"a": "c", "b": "d"}, matched="found")
    assert collect_sorted_rows(joined_df.drop("a", "b")) == [
        (1, "first", True),
        (2, None, False),
        (3, None, True),
    ]


def test_fill_from_group_replaces_nulls_with_first_non_null_value(spark):
    rows = [
        ("a", None),
        ("a", "east"),
        ("a", "west"),
        ("b", None),
        (None, "north"),
        (None, None),
    ]
    filled_df = lookups.fill_from_group(
        create_numbered_df(spark, string_columns("province", "region"), rows),
        "region",
        "province",
    )
    assert [row[-1] for row in collect_sorted_rows(filled_df)] == [
        "east",
        "east",
        "west",
        None,
        "north",
        None,
    ]


def test_cross_fill_uses_first_match_in_each_direction(spark):
    rows = [
        ("Ann", None),
        ("Ann", "a1"),
        ("Ann", "a2"),
        (None, "a2"),
        ("Bo", "a2"),
        ("Cy", None),
        (None, None),
    ]
    filled_rows = collect_sorted_rows(
        lookups.cross_fill(
            create_numbered_df(spark, string_columns("name", "email"), rows),
            "name",
            "email",
        )
    )
    assert filled_rows[0] == (1, "Ann", "a1", False, True)
    assert filled_rows[3] == (4, "Ann", "a2", True, False)
    assert filled_rows[4:] == [
        (5, "Bo", "a2", False, False),
        (6, "Cy", None, False, False),
        (7, None, None, False, False),
    ]


def test_null_condition_fails_validation_rule(spark):
    df = create_numbered_df(
        spark, {"a": "int", "b": "int"}, [(1, 1), (None, 0), (1, None), (0, 0)]
    )
    validated_df = df.withColumn(
        "reason", rules.first_failing_rule({"bad a": "a > 0", "bad b": col("b") > 0})
    )
    valid_df, rejected_df = rules.split_rejects(validated_df, "reason")
    assert collect_sorted_rows(valid_df) == [(1, 1, 1)]
    assert [row[-1] for row in collect_sorted_rows(rejected_df)] == [
        "bad a",
        "bad b",
        "bad a",
    ]


def test_flags_are_never_null(spark):
    df = create_numbered_df(spark, {"value": "int"}, [(None,), (1,), (-2,)])
    flags_df = df.select(
        LINE_NO_COL,
        rules.out_of_range("value", 1, 20),
        rules.exceeds_tolerance("value", 1),
    )
    assert collect_sorted_rows(flags_df) == [
        (1, True, False),
        (2, False, False),
        (3, True, True),
    ]


def test_ambiguous_dates_are_resolved_by_load_timestamp(spark):
    cases = [
        (
            "02/01/2026",
            datetime(2026, 1, 3),
            date(2026, 1, 2),
            "dmy_resolved_by_load_ts",
            False,
        ),
        (
            "02-01/2026",
            datetime(2026, 2, 2, 0, 0, 0, 1),
            date(2026, 2, 1),
            "mdy_resolved_by_load_ts",
            True,
        ),
        (
            "02/01/2026",
            datetime(2026, 1, 17),
            date(2026, 1, 2),
            "dmy_resolved_by_load_ts",
            True,
        ),
        (
            "02/01/2026",
            None,
            date(2026, 1, 2),
            "dmy_resolved_by_load_ts_no_load_ts",
            False,
        ),
        ("13/01/2026", None, date(2026, 1, 13), "dmy_unambiguous", False),
        ("01/13/2026", None, date(2026, 1, 13), "mdy_unambiguous", False),
        (
            " 2026/03/08",
            datetime(2026, 3, 9, 0, 30),
            date(2026, 3, 8),
            "iso_format",
            True,
        ),
        (
            "31/04/2026",
            datetime(2026, 5, 1, 9),
            date(2026, 5, 1),
            "imputed_from_load_timestamp",
            False,
        ),
        ("2/1/2026", None, None, "imputed_from_load_timestamp", False),
    ]
    df = create_numbered_df(
        spark,
        {"day": "string", "loaded": "timestamp_ntz"},
        (case[:2] for case in cases),
    )
    resolved_df = repair.flag_late_loads(
        repair.resolve_dates(df, "day", "loaded"), "day", "loaded", 24
    )
    result = collect_sorted_rows(
        resolved_df.select(LINE_NO_COL, "day", "day_parse_method", "late_load")
    )
    assert [row[1:] for row in result] == [case[2:] for case in cases]


def test_constraints_count_invalid_rows_duplicate_values_and_orphans(spark):
    df = create_numbered_df(
        spark,
        {"id": "string", "qty": "int"},
        [("a", 0), ("a", 1), ("a", None), (None, 1), (None, 7)],
    )
    constraints = checks.Constraints(
        ["id"], ["id"], {"positive": "qty > 0", "small": "qty < 9"}, {"qty": "sizes"}
    )
    sizes_df = create_literal_df(spark, {"qty": "int"}, [(0,), (1,), (1,)])
    assert collect_sorted_rows(
        checks.check_constraints(df, constraints, {"sizes": sizes_df})
    ) == [
        ("id_not_null", 2, False),
        ("id_unique", 1, False),
        ("positive", 1, False),
        ("qty_foreign_key", 1, False),
        ("small", 0, True),
    ]
    with pytest.raises(ValueError, match="sizes"):
        checks.check_constraints(df, constraints)
    assert checks.count_invalid_rows(
        df, checks.Constraints(unique=["id"], checks=constraints.checks)
    ) == (5, 3)


def test_require_unique_keys_raises_on_duplicate_master_keys(spark):
    master_df = create_literal_df(spark, {"id": "string"}, [("a",), ("a",), ("b",)])
    checks.require_unique_keys({"products": (master_df.distinct(), "id")})
    with pytest.raises(checks.CheckFailed, match="products repeats 1 keys"):
        checks.require_unique_keys({"products": (master_df, "id")})


@pytest.mark.parametrize(
    ("stored", "statuses"),
    [
        ([("a", "1.01"), ("b", "2")], ["PASS", "PASS"]),
        ([("a", "1.02"), ("b", "2")], ["FAIL", "FAIL"]),
        ([("a", "1"), ("b", "2"), ("c", "0")], ["FAIL", "PASS"]),
        ([("a", "1"), ("a", "2")], ["FAIL", "FAIL"]),
    ],
)
def test_reconcile_reports_status_for_all_rows_and_source_keys(spark, stored, statuses):
    schema = {"id": "string", "amount": "decimal(38,2)"}
    source_df = create_literal_df(spark, schema, [("a", Decimal(1)), ("b", Decimal(2))])
    result_df = checks.reconcile(
        source_df, create_literal_df(spark, schema, stored), "id", "amount"
    )
    assert collect_sorted_rows(result_df.select("scope", "status")) == list(
        zip(["all", "source_keys"], statuses)
    )


def test_upsert_preserves_surrogate_keys_and_absent_members_and_overwrites_with_null(
    spark,
):
    schema = string_columns("id", "name")
    empty_dim_df = create_empty_df(
        spark, {"key": "bigint", **schema, **dimensions.HISTORY_COLUMNS}
    )
    initial_dim_df = dimensions.upsert_members(
        empty_dim_df,
        create_numbered_df(spark, schema, [("b", "Bo"), ("a", "Ann")]),
        "id",
        "key",
        1,
        1,
    )
    updates_df = create_numbered_df(spark, schema, [("c", "Cy"), ("b", None)])
    updated_dim_df = dimensions.upsert_members(
        initial_dim_df, updates_df, "id", "key", 3, 2
    )
    assert collect_sorted_rows(updated_dim_df) == [
        (1, "b", None, 1, 2, 1),
        (2, "a", "Ann", 1, 1, 0),
        (3, "c", "Cy", 2, 2, 0),
    ]
    assert collect_sorted_rows(
        dimensions.upsert_members(updated_dim_df, updates_df, "id", "key", 4, 2)
    ) == collect_sorted_rows(updated_dim_df)


def test_only_strictly_newer_versions_replace_stored_rows(spark):
    schema = {"id": "string", "version": "int"}
    stored_df = create_literal_df(
        spark, schema, [("equal", 5), ("newer", 5), ("older", 5)]
    )
    updates_df = create_literal_df(
        spark, schema, [("equal", 5), ("new", 1), ("newer", 6), ("older", 4)]
    )
    classified_df = versions.classify_updates(updates_df, stored_df, "id", "version")
    assert [row[-1] for row in collect_sorted_rows(classified_df)] == [
        "stale",
        "new",
        "newer",
        "stale",
    ]
    current_df = versions.apply_corrections(
        stored_df, classified_df.filter("outcome = 'newer'"), "id", "version"
    )
    assert collect_sorted_rows(current_df) == [("equal", 5), ("newer", 6), ("older", 5)]


def test_conform_to_schema_selects_renames_casts_and_adds_constants(spark):
    df = create_literal_df(
        spark, string_columns("a.b", "c", "unused"), [("1", "x", "y")]
    )
    result_df = conform_to_schema(
        df, {"source": "string", "a.b": "int", "d": "string"}, d="c", source=lit("till")
    )
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        ["source", "a.b", "d"],
        [("till", 1, "x")],
    )
