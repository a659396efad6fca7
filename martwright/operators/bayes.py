"""A naive Bayes classifier implemented as two aggregations and a join, and the area under the ROC curve.

The model is a table of counts, so it scales to any size, is deterministic, and supports leave-one-out prediction by
subtracting a row's own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, expr, lit

from martwright.frames import union_all
from martwright.operators.lookups import lookup
from martwright.operators.numbering import running_total
from martwright.scratch import materialize, materialize_with_metrics

# Floating-point sums depend on the order of their terms; decimal sums do not.
_EXACT_SUM_TYPE = "decimal(28,12)"


def naive_bayes(
    train_df: DataFrame, predict_df: DataFrame, key: str, smoothing: float
) -> DataFrame:
    """Return each row's ``predicted`` label and its probability, ``confidence``. Empty if there is no training data.

    Both DataFrames have a ``label`` and an array of distinct ``features``. A labelled row in ``predict_df`` must also
    be in ``train_df``, and is predicted leave-one-out. ``smoothing`` is the pseudo-count added to every feature,
    distributed according to the class priors. A label's score is then its prior times
    ``1 + count / (smoothing * prior)`` for each feature, so unseen feature-label pairs need no row.
    Ties go to the lowest label.
    """
    label_counts, metrics = materialize_with_metrics(
        train_df.groupBy(col("label").alias("predicted")).agg(
            count("*").alias("_examples")
        ),
        examples=F.sum("_examples"),
    )
    feature_counts = (
        train_df.select(
            col("label").alias("predicted"), explode("features").alias("_feature")
        )
        .groupBy("_feature", "predicted")
        .agg(count("*").alias("_count"))
    )
    matched_features = predict_df.select(
        key, "label", explode("features").alias("_feature")
    ).join(materialize(feature_counts), "_feature")
    self_count = "CAST(label <=> predicted AS int)"
    prior = f"try_divide(_examples - {self_count}, {metrics['examples'] or 0} - CAST(label IS NOT NULL AS int))"
    feature_score = f"CAST(log1p(coalesce(_count - {self_count}, 0) / ({smoothing}D * _share)) AS {_EXACT_SUM_TYPE})"
    scores = (
        lookup(
            union_all(
                [matched_features, _most_frequent_labels(predict_df, key, label_counts)]
            ),
            label_counts,
            ["predicted"],
        )
        .withColumn("_share", expr(prior))
        .filter("_share > 0")
        .groupBy(key, "predicted", "_share")
        .agg(expr(f"ln(_share) + sum({feature_score})").alias("_score"))
        .withColumn("_best", F.max("_score").over(Window.partitionBy(key)))
    )
    scored_mass = f"sum(CAST(exp(_score - _best) AS {_EXACT_SUM_TYPE}))"
    unscored_mass = (
        f"greatest(1 - sum(CAST(_share AS {_EXACT_SUM_TYPE})), 0) * exp(-max(_best))"
    )
    return scores.groupBy(key).agg(
        expr("min(predicted) FILTER (WHERE _best - _score < 1e-9)").alias("predicted"),
        expr(f"1 / ({scored_mass} + {unscored_mass})").alias("confidence"),
    )


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the probability that a positive outscores a negative (ties count half), or None if a class is missing."""
    counts = df.groupBy(score_col).agg(
        count_if(label_col).alias("_hits"), count_if(~col(label_col)).alias("_misses")
    )
    ranked, num_negatives = running_total(counts, [score_col], "_misses", "_lower")
    u_statistic, num_positives = ranked.selectExpr(
        "sum(_hits * (_lower + _misses / 2))", "sum(_hits)"
    ).first()
    return (
        u_statistic / (num_positives * num_negatives)
        if num_positives and num_negatives
        else None
    )


def _most_frequent_labels(
    predict_df: DataFrame, key: str, label_counts: DataFrame
) -> DataFrame:
    """Pair each row with the two most frequent labels, as fallback candidates when its features are uninformative.

    The second is needed in case the first is the row's own label, whose count is reduced by leave-one-out.
    """
    top_labels = [
        row.predicted
        for row in label_counts.orderBy(desc("_examples"), "predicted").take(2)
    ]
    label_type = label_counts.schema["predicted"].dataType.simpleString()
    return predict_df.select(
        key,
        "label",
        explode(lit(top_labels).cast(f"array<{label_type}>")).alias("predicted"),
    )
