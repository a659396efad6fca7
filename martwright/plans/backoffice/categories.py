"""Impute missing catalogue categories with a naive Bayes classifier trained on product names and prices."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    lit,
    log2,
    nullif,
    regexp_extract_all,
)

from martwright.functions.text import UNKNOWN, fill_null, to_lower
from martwright.operators.bayes import naive_bayes
from martwright.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

MIN_LABELLED_PRODUCTS = 10

# A token must appear in about this many products before its observed category distribution outweighs the prior.
SMOOTHING = 5


def fill_categories(products: DataFrame) -> DataFrame:
    """Predict a category for every cleaned product and use it to impute missing categories.

    Labelled products are predicted leave-one-out, so the logged accuracy is out-of-sample. No predictions are made
    with fewer than ``MIN_LABELLED_PRODUCTS`` labelled products.
    """
    label = nullif("category", lit(UNKNOWN))
    features_df = products.select(
        "product_id", label.alias("label"), _features().alias("features")
    )
    features_df, metrics = materialize_with_metrics(
        features_df, labelled=count("label")
    )
    train_df = features_df.filter(
        col("label").isNotNull() & lit(metrics["labelled"] >= MIN_LABELLED_PRODUCTS)
    )

    predictions = features_df.join(
        naive_bayes(train_df, features_df, "product_id", SMOOTHING),
        "product_id",
        "left",
    )
    imputed_df = predictions.select(
        "product_id",
        col("label").alias("known_category"),
        col("predicted").alias("predicted_category"),
        "confidence",
        fill_null(coalesce("label", "predicted")).alias("category"),
        expr("label IS NULL AND predicted IS NOT NULL").alias("was_imputed"),
    )
    imputed_df, metrics = materialize_with_metrics(
        imputed_df,
        accuracy=expr("avg(CAST(known_category = predicted_category AS int))"),
    )
    log.info(
        "Category accuracy on products that were not trained on: %s",
        metrics["accuracy"],
    )
    return imputed_df


def _features() -> Column:
    """Build the feature array: the distinct product name tokens and a log-scale price bucket (two per doubling)."""
    tokens = regexp_extract_all(
        to_lower(fill_null("product_name", "")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    price_band = concat(lit("price band "), floor(2 * log2("price")).cast("string"))
    return array_distinct(array_compact(array_append(tokens, price_band)))
