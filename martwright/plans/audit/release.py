"""Quality gate that decides which audited transactions can be loaded into a warehouse. No row is modified or dropped.

Rows that violate an expectation are held. A promotion whose amount does not match the price formula may be a genuine
discount or an error, so it is routed to manual review. All other rows are released.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    expr,
    find_in_set,
    lit,
    nullif,
    size,
    when,
)

from martwright.concurrency import run_concurrently
from martwright.operators.checks import Constraints, with_violated_rules
from martwright.plans.audit.cleaning import (
    IS_PROMOTION,
    QUANTITY_RANGE,
    audit_transactions,
)
from martwright.scratch import materialize_with_metrics, scratch_scope
from martwright.sources.csv_files import read_csv_feed
from martwright.sources.exports import new_export_folder
from martwright.sources.feeds import AUDIT_TRANSACTIONS

log = logging.getLogger(__name__)

EXPECTATIONS = Constraints(
    required=["transaction_id", "customer_id", "transaction_amount"],
    checks={
        "quantity_range": "quantity BETWEEN {} AND {}".format(*QUANTITY_RANGE),
        "discount_rate_range": "discount_rate BETWEEN 0 AND 1",
    },
    unique=["transaction_id"],
)
ROUTES = ("release", "review", "hold")


@dataclass(frozen=True)
class ReleaseResult:
    """The Parquet path and row count for each route, and the violation count for each rule."""

    paths: dict[str, str]
    rows_per_route: dict[str, int]
    violations: dict[str, int]


def run(
    spark: SparkSession, input_path: str, output_path: str, *, multiline: bool = True
) -> ReleaseResult:
    """Audit the CSV transactions at ``input_path`` and split them into release, review and hold datasets.

    The three datasets are written to a new subfolder of ``output_path``.
    """
    with scratch_scope(spark):
        raw_df = read_csv_feed(
            spark, input_path, AUDIT_TRANSACTIONS, multiline=multiline
        )
        return apply_quality_gate(audit_transactions(raw_df).clean_rows(), output_path)[
            1
        ]


def route_rows(audited_df: DataFrame) -> DataFrame:
    """Add the ``failed_rules`` (comma-separated, or null if none failed) and ``route`` columns."""
    validated_df = with_violated_rules(audited_df, EXPECTATIONS, "failed_rules")
    is_mispriced_promotion = col("accuracy_flag") & expr(IS_PROMOTION)
    route = (
        when(size("failed_rules") > 0, "hold")
        .when(is_mispriced_promotion, "review")
        .otherwise("release")
    )
    return validated_df.withColumns(
        {
            "failed_rules": nullif(array_join("failed_rules", ","), lit("")),
            "route": route,
        }
    )


def apply_quality_gate(
    audited_df: DataFrame, output_path: str
) -> tuple[DataFrame, ReleaseResult]:
    """Route the rows and write one dataset per route, even if empty. Only the hold dataset includes ``failed_rules``."""
    rules = EXPECTATIONS.rule_names()
    routed_df, counts = materialize_with_metrics(
        route_rows(audited_df),
        **{route: count_if(col("route") == route) for route in ROUTES},
        **{
            rule: count_if(find_in_set(lit(rule), "failed_rules") > 0) for rule in rules
        },
    )
    folder = new_export_folder(output_path)

    def write_route(route: str) -> str:
        drop_cols = ["route"] if route == "hold" else ["route", "failed_rules"]
        routed_df.filter(col("route") == route).drop(*drop_cols).write.parquet(
            f"{folder}/{route}.parquet"
        )
        return f"{folder}/{route}.parquet"

    paths = run_concurrently(
        audited_df.sparkSession, (partial(write_route, route) for route in ROUTES)
    )
    result = ReleaseResult(
        dict(zip(ROUTES, paths)),
        *({name: counts[name] for name in names} for names in (ROUTES, rules)),
    )
    log.info(
        "Rows per route: %s; violations per rule: %s",
        result.rows_per_route,
        result.violations,
    )
    return routed_df, result
