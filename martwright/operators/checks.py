"""Data quality checks for constraints that a database would enforce but Parquet does not, and load reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from martwright.frames import (
    LINE_NO_COL,
    aggregate_entries,
    create_literal_df,
    union_all,
    union_with_label,
)
from martwright.functions.numbers import AMOUNT_TYPE
from martwright.functions.text import fill_null
from martwright.operators.lookups import lookup, without_match
from martwright.operators.profile import find_duplicate_keys
from martwright.operators.rules import is_satisfied

_CONSTRAINT_NAME_COL = "constraint_name"
_RESULT_COLUMNS = {_CONSTRAINT_NAME_COL: "string", "violations": "bigint"}
_ENTRIES_TYPE = f"array<struct<{_CONSTRAINT_NAME_COL}:string,kind:string,key:string>>"


class CheckFailed(Exception):
    """Raised when data fails a blocking quality check."""


@dataclass(frozen=True)
class Constraints:
    """The constraints on one table. As in SQL, a null violates only ``required``.

    ``checks`` maps a name to a SQL condition. ``foreign_keys`` maps a column to the parent table that must contain
    its values under the same column name.
    """

    required: Sequence[str] = ()
    unique: Sequence[str] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    def row_conditions(self) -> dict[str, str]:
        """Map each row-level rule to the SQL condition that is true when a row violates it."""
        return {
            **{f"{column}_not_null": f"{column} IS NULL" for column in self.required},
            **{name: f"NOT ({condition})" for name, condition in self.checks.items()},
        }

    def rule_names(self) -> list[str]:
        """Return all rule names in order: row-level rules, unique constraints, then foreign keys."""
        unique_names = (f"{column}_unique" for column in self.unique)
        return [
            *self.row_conditions(),
            *unique_names,
            *(f"{column}_foreign_key" for column in self.foreign_keys),
        ]


def check_constraints(
    df: DataFrame,
    constraints: Constraints,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per constraint, with its number of ``violations`` and whether it ``passed``.

    A violation is an invalid row or, for a unique column, a duplicated value. ``df`` is scanned once. Foreign keys
    are unioned with their parent keys and aggregated instead of joined, so a hot key causes no skew.
    """
    if missing := set(constraints.foreign_keys.values()) - set(parents or ()):
        raise ValueError(
            f"Checking the foreign keys needs the table {', '.join(sorted(missing))}"
        )

    def build_entry(name: str, kind: str, key: Column) -> Column:
        return struct(
            lit(name).alias(_CONSTRAINT_NAME_COL),
            lit(kind).alias("kind"),
            key.cast("string").alias("key"),
        )

    entries = [
        *(
            build_entry(name, "row", when(F.expr(condition), ""))
            for name, condition in constraints.row_conditions().items()
        ),
        *(
            build_entry(f"{column}_unique", "unique", col(column))
            for column in constraints.unique
        ),
        *(
            build_entry(f"{column}_foreign_key", "foreign", col(column))
            for column in constraints.foreign_keys
        ),
    ]
    entry_dfs = [
        df.select(
            inline(array(*entries).cast(_ENTRIES_TYPE)), lit(True).alias("is_own")
        )
    ]
    for column, parent in constraints.foreign_keys.items():
        parent_entry = build_entry(f"{column}_foreign_key", "foreign", col(column))
        entry_dfs.append(
            parents[parent].select(
                inline(array(parent_entry)), lit(False).alias("is_own")
            )
        )

    violations = F.expr(
        "CASE WHEN kind = 'unique' THEN int(count(*) > 1) WHEN every(is_own) THEN count(*) ELSE 0 END AS violations"
    )
    key_violations = (
        union_all(entry_dfs)
        .filter("key IS NOT NULL")
        .groupBy(_CONSTRAINT_NAME_COL, "kind", "key")
        .agg(violations)
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        _RESULT_COLUMNS,
        ((name, 0) for name in constraints.rule_names()),
    )
    totals = (
        union_all([zero_counts, key_violations.select(*_RESULT_COLUMNS)])
        .groupBy(_CONSTRAINT_NAME_COL)
        .agg(F.sum("violations").alias("violations"))
    )
    return totals.withColumn("passed", col("violations") == 0)


def with_violated_rules(
    df: DataFrame,
    constraints: Constraints,
    output_col: str,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add an array column of the rules that each row violates, in the order of ``rule_names``.

    Every row with a duplicate key violates its unique rule. ``df`` is rescanned for each unique column, so it should
    be materialized.
    """
    flagged_df = df
    violation_flags = [
        F.expr(condition) for condition in constraints.row_conditions().values()
    ]
    for column in constraints.unique:
        duplicate_keys = find_duplicate_keys(
            df.filter(col(column).isNotNull()), [column]
        ).select(column)
        flagged_df = lookup(
            flagged_df, duplicate_keys, [column], matched=f"_{column}_repeats"
        )
        violation_flags.append(col(f"_{column}_repeats"))
    for column, parent in constraints.foreign_keys.items():
        flagged_df = lookup(
            flagged_df,
            parents[parent].select(column),
            [column],
            matched=f"_{column}_known",
        )
        violation_flags.append(col(column).isNotNull() & ~col(f"_{column}_known"))
    violated_rules = array(*map(when, violation_flags, constraints.rule_names()))
    return flagged_df.select(
        *df.columns, array_compact(violated_rules).alias(output_col)
    )


def count_invalid_rows(df: DataFrame, constraints: Constraints) -> tuple[int, int]:
    """Return the total and invalid row counts. For a duplicate key, every row after the first is invalid.

    This uses a single shuffle, so it is limited to tables with one unique column and no foreign keys.
    """
    if len(constraints.unique) != 1 or constraints.foreign_keys:
        raise ValueError(
            "Offending rows are counted only for one unique column and no foreign keys"
        )
    is_valid = ~is_satisfied(
        " OR ".join(["false", *constraints.row_conditions().values()])
    )
    (key,) = constraints.unique
    valid_count = when(col(key).isNull(), count_if(is_valid)).otherwise(
        min_by(is_valid.cast("int"), LINE_NO_COL)
    )
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("_rows"), valid_count.alias("_accepted")
    )
    return tuple(
        key_counts.selectExpr(
            "coalesce(sum(_rows), 0)", "coalesce(sum(_rows - _accepted), 0)"
        ).first()
    )


def find_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null ``key`` has no match in ``parent_df``."""
    return without_match(df.filter(col(key).isNotNull()), parent_df.select(key), [key])


def require_unique_keys(master_tables: Mapping[str, tuple[DataFrame, str]]) -> None:
    """Raise ``CheckFailed`` if any master table has duplicate keys, which would cause fan-out in a lookup."""
    duplicates = {
        name: find_duplicate_keys(master_df, [key]).select("copies")
        for name, (master_df, key) in master_tables.items()
    }
    if (
        failures := union_with_label("master", duplicates)
        .groupBy("master")
        .count()
        .collect()
    ):
        raise CheckFailed(
            "; ".join(
                f"{name} repeats {count} keys" for name, count in sorted(failures)
            )
        )


def join_cardinality(master_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Return one row reporting whether a lookup is many-to-one and how many rows it would add. Null keys are ignored.

    Both sides are counted per key rather than joined, so the check stays cheap even when the join would explode.
    """
    combined = union_with_label(
        "_is_master", {True: master_df.select(key), False: source_df.select(key)}
    )
    by_key = combined.filter(col(key).isNotNull()).groupBy(key)
    key_counts = by_key.agg(
        count_if("_is_master").alias("_master"),
        count_if(~col("_is_master")).alias("_feed"),
    )
    return key_counts.filter("_master > 0").selectExpr(
        "count(*) AS distinct_keys",
        "count_if(_master > 1) AS repeated_keys",
        "coalesce(max(_master), 0) AS max_rows_per_key",
        "coalesce(sum(_feed * (_master - 1)), 0) AS extra_rows",
        "count_if(_master > 1) = 0 AS many_to_one",
    )


def reconcile(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    amount_col: str,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Reconcile a source batch with the target fact table on row count, key uniqueness and total amount.

    Scope ``all`` covers the whole fact table, for full loads. Scope ``source_keys`` covers only the target rows whose
    key is in the source, for incremental loads. Both are computed in one shuffle. A ``FAIL`` status does not raise.
    """
    combined = union_with_label(
        "_stored",
        {
            False: source_df.select(key, amount_col),
            True: target_df.select(key, amount_col),
        },
    )
    is_target = col("_stored")
    key_totals = combined.groupBy(key).agg(
        count_if(~is_target).alias("_source_rows"),
        count_if(is_target).alias("_stored_rows"),
        F.sum(when(~is_target, col(amount_col))).alias("_source_total"),
        F.sum(when(is_target, col(amount_col))).alias("_stored_total"),
    )

    def build_metrics(scope_filter: str) -> dict[str, Column]:
        def sum_in_scope(expr: str) -> Column:
            return fill_null(F.expr(f"sum({expr}) FILTER (WHERE {scope_filter})"), 0)

        return {
            "source_valid_rows": sum_in_scope("_source_rows"),
            "warehouse_rows": sum_in_scope("_stored_rows"),
            f"duplicate_{key}s": sum_in_scope("CAST(_stored_rows > 1 AS int)"),
            "source_total_sales": sum_in_scope("_source_total").cast(AMOUNT_TYPE),
            "warehouse_total_sales": sum_in_scope("_stored_total").cast(AMOUNT_TYPE),
        }

    scope_metrics = aggregate_entries(
        key_totals,
        "scope",
        {
            "all": build_metrics("true"),
            "source_keys": build_metrics("_source_rows > 0"),
        },
    )
    is_reconciled = F.expr(
        f"source_valid_rows = warehouse_rows AND duplicate_{key}s = 0"
        f" AND abs(source_total_sales - warehouse_total_sales) <= {tolerance:f}"
    )
    return scope_metrics.withColumn(
        "status", when(is_reconciled, "PASS").otherwise("FAIL")
    )
