"""Tests for fuzzy name matching, connected components and customer entity resolution. All customers are synthetic."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import col, lit, xxhash64

from martwright.frames import LINE_NO_COL, create_literal_df
from martwright.operators.components import connected_components, star_edges
from martwright.operators.similarity import find_one_edit_pairs
from martwright.plans.audit import identity, queries
from martwright.scratch import materialize
from martwright.sources.feeds import AUDIT_TRANSACTIONS, read_table
from tests.comparison import collect_sorted_rows, scale_folder
from tests.samples import create_numbered_df


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def group_by_label(labelled_members):
    groups = {}
    for member, label in labelled_members:
        groups.setdefault(label, set()).add(member)
    return {frozenset(group) for group in groups.values()}


def count_pairs_within_groups(labels):
    return sum(size * (size - 1) // 2 for size in Counter(labels).values())


def test_one_edit_pairs_match_brute_force(spark, like_a_cluster):
    rng = random.Random(4)
    texts = sorted(
        {"".join(rng.choices("aab é😀ก\n", k=rng.randint(1, 5))) for _ in range(700)}
    )
    pairs_df = find_one_edit_pairs(
        create_literal_df(spark, {"text": "string"}, zip(texts)), "text"
    )
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    ]


def test_detects_edit_at_end_of_very_long_string(spark):
    prefix = "".join(random.Random(1).choices("abcdef ", k=60_000))
    texts_df = create_literal_df(
        spark, {"text": "string"}, zip([prefix + "xy", prefix + "xz", prefix + "yx"])
    )
    assert collect_sorted_rows(find_one_edit_pairs(texts_df, "text")) == [
        (prefix + "xy", prefix + "xz")
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, like_a_cluster):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1300))]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(140)]
    expected = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    degenerate_edges = [edges[0], edges[0][::-1], (5000, 5000), (5001, None)]
    components_df = connected_components(
        create_literal_df(
            spark, {"left": "bigint", "right": "bigint"}, edges + degenerate_edges
        )
    )
    rows = components_df.collect()
    assert len(rows) == sum(map(len, expected)) and group_by_label(rows) == set(
        map(frozenset, expected)
    )


def test_star_edges_link_each_member_to_group_minimum(spark):
    members_df = spark.range(1000).selectExpr(
        "id", "if(id = 0, 'alone', 'shared') AS email"
    )
    assert collect_sorted_rows(star_edges(members_df, ["email"], "id")) == [
        (member, 1) for member in range(2, 1000)
    ]


def test_matching_merges_variants_but_not_namesakes_or_households(spark):
    rng = random.Random(8)

    def make_transaction(customer_id, name, email, province="Bangkok"):
        return {
            "customer_id": customer_id,
            "customer_name": name,
            "customer_email": email,
            "province": province,
        }

    case_rows = [
        *[make_transaction("ANN", "Ann Leeward", "ann@shop.example")] * 3,
        make_transaction(None, "Ann Leewart", None, "BKK"),
        make_transaction("ANN2", "A. Leeward", "ANN@shop.example"),
        make_transaction("ANN2", "Ann Leeward", "ann@work.example"),
        make_transaction("TOM", "Tom Leeward", "ann@shop.example"),
        *(
            make_transaction(f"JO{i}", "Jo Smith", f"jo{i}@shop.example")
            for i in range(9)
        ),
        make_transaction(None, None, None, None),
    ]
    # Add enough ordinary customers for a match rule to be accepted despite the one duplicate account (ANN2) above.
    background_rows = []
    for i in range(300):
        name = " ".join("".join(rng.choices("bcdfghklmnprstv", k=7)) for _ in range(2))
        second_email = f"{i}@work.example" if i % 2 else None
        background_rows += [
            make_transaction(f"C{i}", name, f"{i}@shop.example"),
            make_transaction(f"C{i}", name, second_email),
            make_transaction(f"C{i}", name + "x", f"{i}@shop.example"),
        ]
        if i % 3 == 0:
            background_rows.append(
                make_transaction(f"P{i}", f"Partner {i}{i}", f"{i}@shop.example")
            )

    matched_df = identity.match_customers(
        identity.build_customer_records(
            create_numbered_df(spark, AUDIT_TRANSACTIONS, case_rows + background_rows)
        )
    )
    rows = (
        matched_df.filter(col(LINE_NO_COL) <= len(case_rows))
        .orderBy(LINE_NO_COL)
        .collect()
    )
    singletons = {frozenset([line_no]) for line_no in range(7, len(case_rows) + 1)}
    assert (
        group_by_label((row.line_no, row.member_key) for row in rows)
        == {frozenset([1, 4, 5, 6])} | singletons
    )
    assert rows[1][-5:] == (1, "ANN", "Ann Leeward", "ann@shop.example", 4)


def test_learned_rules_meet_precision_and_recall_on_held_out_customers(spark):
    records_df = identity.build_customer_records(
        read_table(spark, scale_folder("sf0.1"), "audit_transactions")
    )
    records_df = materialize(
        records_df.filter("customer_id IS NOT NULL AND name IS NOT NULL")
    )
    is_held_out = xxhash64("short_name") < 0
    rules_df = materialize(
        identity.learn_match_rules(
            identity.build_match_blocks(records_df.filter(~is_held_out))
        )
    )
    unlabelled_df = records_df.filter(is_held_out).withColumn(
        "customer_id", lit(None).cast("string")
    )
    matched_df = identity.match_customers(unlabelled_df, rules_df).select(
        LINE_NO_COL, "member_key"
    )
    labels = collect_sorted_rows(
        matched_df.join(records_df, LINE_NO_COL).select("member_key", "customer_id")
    )

    true_positives = count_pairs_within_groups(labels)
    assert (
        true_positives
        / count_pairs_within_groups(member_key for member_key, _ in labels)
        >= 0.98
    )
    assert (
        true_positives
        / count_pairs_within_groups(customer_id for _, customer_id in labels)
        >= 0.85
    )


def test_matching_accounts_for_every_edge_case_transaction(spark, feeds):
    rows = queries.fuzzy_customer_matching(spark, feeds["odd"]).collect()
    assert (
        sum(row.row_count for row in rows)
        == read_table(spark, feeds["odd"], "audit_transactions").count()
    )
    cluster_sizes = Counter(row.member_key for row in rows)
    assert sorted(cluster_sizes) == list(range(1, len(cluster_sizes) + 1))
    assert all(row.member_records == cluster_sizes[row.member_key] for row in rows)
    customer_member_pairs = {
        (row.customer_id, row.member_key) for row in rows if row.customer_id
    }
    assert len(customer_member_pairs) == len(dict(customer_member_pairs))


def test_email_rule_is_rejected_for_widely_shared_emails(spark):
    email_rules = (
        queries.customer_match_rules(spark, scale_folder("sf0.01"))
        .filter("rule = 'email'")
        .collect()
    )
    assert {row.ambiguity for row in email_rules if row.accepted} == {0} and len(
        email_rules
    ) > 1
