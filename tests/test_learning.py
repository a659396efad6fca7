"""Test the naive Bayes classifier against a reference implementation, and the ML jobs for accuracy on held-out rows."""

import math
import random
from collections import Counter
from decimal import Decimal

import pytest

from martwright.frames import LINE_NO_COL
from martwright.operators.bayes import area_under_roc, naive_bayes
from martwright.plans.audit.queries import learned_late_load_risk
from martwright.plans.backoffice.categories import fill_categories
from martwright.plans.backoffice.queries import learned_category_fill
from martwright.plans.backoffice.star import DIM_PRODUCT
from martwright.sqlfiles import load_sql
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    scale_folder,
)
from tests.samples import create_numbered_df


def pairwise_auc(scores_and_labels):
    positive_scores, negative_scores = (
        [score for score, label in scores_and_labels if label is target]
        for target in (True, False)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ) / (len(positive_scores) * len(negative_scores))


def test_naive_bayes_matches_leave_one_out_reference(spark, like_a_cluster):
    rng = random.Random(9)
    examples = [
        (rng.choice("aaabbc"), rng.sample("pqrstuvw", rng.randint(0, 3)))
        for _ in range(40)
    ]
    examples += [("rare", ["z"]), (None, ["p", "z"]), (None, ["unseen"]), (None, [])]
    expected = []
    for line_no, (_, features) in enumerate(examples, start=1):
        train_set = [
            example
            for other_line_no, example in enumerate(examples, start=1)
            if other_line_no != line_no and example[0]
        ]
        feature_counts = Counter(
            (label, feature)
            for label, train_features in train_set
            for feature in train_features
        )
        priors = {
            label: count / len(train_set)
            for label, count in sorted(Counter(label for label, _ in train_set).items())
        }
        scores = {
            label: prior
            * math.prod(
                1 + feature_counts[label, feature] / (5 * prior) for feature in features
            )
            for label, prior in priors.items()
        }
        expected.append(
            (
                line_no,
                max(scores, key=scores.get),
                max(scores.values()) / sum(scores.values()),
            )
        )

    df = create_numbered_df(
        spark, {"label": "string", "features": "array<string>"}, examples
    )
    assert_same_rows(
        naive_bayes(df.filter("label IS NOT NULL"), df, LINE_NO_COL, 5).collect(),
        expected,
    )


def test_auc_counts_ties_as_half(spark, like_a_cluster):
    rng = random.Random(1)
    scores_and_labels = [
        (rng.randint(0, 30) / 30, rng.random() < 0.3) for _ in range(200)
    ]
    df = create_numbered_df(
        spark, {"score": "double", "hit": "boolean"}, scores_and_labels
    )
    assert area_under_roc(df, "score", "hit") == pytest.approx(
        pairwise_auc(scores_and_labels)
    )
    assert area_under_roc(df.filter("hit"), "score", "hit") is None


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_predictions_meet_accuracy_threshold_on_held_out_products(
    spark, scale
):
    rows = learned_category_fill(spark, scale_folder(scale)).collect()
    labelled_rows = [row for row in rows if row.known_category]
    assert sum(
        row.predicted_category == row.known_category for row in labelled_rows
    ) >= 0.8 * len(labelled_rows)
    assert all(0 < row.confidence <= 1 for row in rows)
    assert all(
        row.category == (row.known_category or row.predicted_category) for row in rows
    )
    assert sum(row.was_imputed for row in rows) == len(rows) - len(labelled_rows) > 0


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [(9, (None, "Unknown", False)), (10, ("Mugs", "Mugs", True))],
)
def test_category_imputation_requires_ten_labelled_products(spark, labelled, expected):
    products = [(f"P{i}", "Mug", "Mugs", Decimal(-i)) for i in range(labelled)]
    filled_df = fill_categories(
        create_numbered_df(
            spark, DIM_PRODUCT.columns, [*products, ("blank", None, "Unknown", None)]
        )
    )
    unlabelled_df = filled_df.filter("product_id = 'blank'")
    assert collect_sorted_rows(
        unlabelled_df.select("predicted_category", "category", "was_imputed")
    ) == [expected]


def test_predictions_do_not_depend_on_partitioning(spark, feeds, request):
    jobs = learned_category_fill, learned_late_load_risk
    baseline_results = [collect_sorted_rows(job(spark, feeds["odd"])) for job in jobs]
    request.getfixturevalue("like_a_cluster")
    assert [
        collect_sorted_rows(job(spark, feeds["odd"])) for job in jobs
    ] == baseline_results


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_load_risk_meets_auc_and_calibration_thresholds_on_latest_transactions(
    spark, scale
):
    history_query = f"""SELECT line_no, late_load FROM ({load_sql("audited_transactions")})
                WHERE load_timestamp IS NOT NULL AND NOT order_date_was_imputed ORDER BY order_date, line_no"""
    history = run_sql(history_query, scale_folder(scale))[1]
    rows = learned_late_load_risk(spark, scale_folder(scale)).collect()
    assert_same_rows((row[:2] for row in rows), history[len(history) * 4 // 5 :])
    assert all(0 <= row.risk <= 1 for row in rows)
    assert pairwise_auc([(row.risk, row.late_load) for row in rows]) >= 0.65
    assert abs(sum(row.risk - row.late_load for row in rows)) <= 0.05 * len(rows)
