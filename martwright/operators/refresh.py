"""Full table refreshes that publish only if all constraint checks pass."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from martwright.concurrency import run_concurrently
from martwright.frames import union_with_label
from martwright.operators.checks import check_constraints, count_invalid_rows
from martwright.sources.warehouse import StagedWrite, Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """Result of a star schema rebuild: the fact table as built, row counts, and constraint violations."""

    fact: DataFrame
    counts: dict[str, int]
    violations: dict[str, int]

    @property
    def published(self) -> bool:
        """Whether the stored tables were replaced."""
        return not self.violations


def validate_and_refresh(
    warehouse: Warehouse, table_dfs: Mapping[Table, DataFrame]
) -> dict[str, int]:
    """Validate the DataFrames, then overwrite all their target tables in one atomic commit.

    Returns the violation count for each failed ``table.constraint``; if there are any, nothing is written.
    Foreign keys are checked against the other tables in ``table_dfs``. Each DataFrame is read twice, so it should
    be materialized.
    """
    if not (violations := _count_violations(warehouse, table_dfs)):
        _publish(warehouse, stage_star_schema(warehouse, table_dfs))
    return violations


def stage_star_schema(
    warehouse: Warehouse, table_dfs: Mapping[Table, DataFrame]
) -> dict[Table, StagedWrite]:
    """Stage the tables without exposing them to readers: dimensions first, then the tables that reference them."""
    staged = []
    for is_fact in (False, True):
        tables = [
            table
            for table in table_dfs
            if bool(table.constraints.foreign_keys) == is_fact
        ]
        staged += run_concurrently(
            warehouse.spark,
            (partial(warehouse.stage, table, table_dfs[table]) for table in tables),
        )
    return {write.table: write for write in staged}


def publish_if_valid(
    warehouse: Warehouse, staged: Mapping[Table, StagedWrite]
) -> dict[str, int]:
    """Like ``validate_and_refresh``, but validates the staged files, so a fact table is computed and written once."""
    staged_dfs = {
        table: warehouse.read_staged(write) for table, write in staged.items()
    }
    if not (violations := _count_violations(warehouse, staged_dfs)):
        _publish(warehouse, staged)
    return violations


def validate_and_replace(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> tuple[int, int]:
    """Overwrite one keyed table unless a row violates its constraints. Returns the total and invalid row counts."""
    total_count, invalid_count = count_invalid_rows(df, table.constraints)
    if invalid_count:
        log.error(
            "%s stays as it was: %d of %d offered rows break its constraints",
            table.name,
            invalid_count,
            total_count,
        )
    else:
        warehouse.replace(table, df)
    return total_count, invalid_count


def _count_violations(
    warehouse: Warehouse, table_dfs: Mapping[Table, DataFrame]
) -> dict[str, int]:
    dfs_by_name = {table.name: df for table, df in table_dfs.items()}
    check_results = {
        table.name: check_constraints(df, table.constraints, dfs_by_name)
        for table, df in table_dfs.items()
    }
    failed_checks = sorted(
        union_with_label("table_name", check_results).filter("NOT passed").collect()
    )
    violations = {
        f"{row.table_name}.{row.constraint_name}": row.violations
        for row in failed_checks
    }
    if violations:
        log.error(
            "Refresh refused, and the tables of %s stay as they were: %s",
            warehouse.path,
            violations,
        )
    return violations


def _publish(warehouse: Warehouse, staged: Mapping[Table, StagedWrite]) -> None:
    warehouse.publish(replace=list(staged.values()))
    log.info(
        "Refreshed %s",
        ", ".join(
            f"{table.name} ({write.row_count} rows)" for table, write in staged.items()
        ),
    )
