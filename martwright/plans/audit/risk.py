"""Predict late-arriving transactions to identify where recent data is likely to be incomplete."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, expr, lit, weekday

from martwright.frames import LINE_NO_COL
from martwright.functions.places import standard_province
from martwright.operators.bayes import area_under_roc, naive_bayes
from martwright.operators.lookups import disable_broadcast
from martwright.operators.numbering import add_row_number
from martwright.plans.audit.cleaning import IS_PROMOTION
from martwright.scratch import materialize

log = logging.getLogger(__name__)

TRAINING_PERCENT = 80

# A province or payment method needs about this many rows before its observed late rate outweighs the prior.
SMOOTHING = 30


def score_late_load_risk(flagged_df: DataFrame) -> DataFrame:
    """Train on earlier transactions and return the predicted ``risk`` and actual ``late_load`` of the most recent ones.

    Only rows with a load timestamp and a non-imputed order date are used. The features are province, payment method,
    promotion flag and weekday. Logs the ROC AUC of the scored rows.
    """
    feature_exprs = {
        "province": standard_province("province"),
        "payment": col("payment_method"),
        "promotion": expr(IS_PROMOTION),
        "weekday": weekday("order_date"),
    }
    features = array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in feature_exprs.items()
        )
    )
    eligible_df = flagged_df.filter(
        "load_timestamp IS NOT NULL AND NOT order_date_was_imputed"
    )
    history_df = add_row_number(
        eligible_df.select(
            LINE_NO_COL, "order_date", "late_load", features.alias("features")
        ),
        ["order_date", LINE_NO_COL],
        "_age",
    )
    is_training = col("_age") <= history_df.count() * TRAINING_PERCENT // 100

    test_df = history_df.filter(~is_training).withColumn(
        "label", lit(None).cast("boolean")
    )
    train_df = history_df.filter(is_training).withColumnRenamed("late_load", "label")
    risk = expr("coalesce(if(predicted, confidence, 1 - confidence), 0.5D)")
    predictions = disable_broadcast(
        naive_bayes(train_df, test_df, LINE_NO_COL, SMOOTHING)
    )
    scored_df = materialize(
        test_df.join(predictions, LINE_NO_COL, "left").select(
            LINE_NO_COL, "late_load", risk.alias("risk")
        )
    )
    log.info(
        "Late-load risk has an area under the ROC curve of %s",
        area_under_roc(scored_df, "risk", "late_load"),
    )
    return scored_df
