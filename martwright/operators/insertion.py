"""Insert-only loads that enforce table constraints as a database would, regardless of upstream validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from martwright.frames import LINE_NO_COL, conform_to_schema
from martwright.operators.lookups import lookup, bloom_prefilter
from martwright.operators.rules import is_satisfied
from martwright.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class InsertStats:
    """The table's row count before a load, and input row counts. Each row counts in the first category that applies."""

    rows_before: int
    rows_invalid: int
    rows_present: int
    rows_orphaned: int
    rows_new: int

    @property
    def published(self) -> bool:
        """Whether the new rows were committed."""
        return not self.rows_orphaned

    @property
    def rows_inserted(self) -> int:
        """The number of rows inserted by the load."""
        return self.rows_new if self.published else 0

    @property
    def rows_after(self) -> int:
        """The table's row count after the load."""
        return self.rows_before + self.rows_inserted


def insert_if_absent(
    warehouse: Warehouse, table: Table, df: DataFrame, parents: Sequence[Table] = ()
) -> InsertStats:
    """Insert rows whose key (the table's single unique column) does not exist yet, so reruns are idempotent.

    Rows that violate a not-null or range constraint are skipped. Among a key's valid rows, the one with the lowest
    ``line_no`` is inserted and the duplicates count as present. If a row to be inserted violates a foreign key, the
    whole load is rejected and no stored table changes. The key column of ``df`` is scanned twice.
    """
    (key,), constraints = table.constraints.unique, table.constraints
    is_valid = ~is_satisfied(
        " OR ".join(["false", *constraints.row_conditions().values()])
    )
    first_valid_row = min_by(
        struct(*(name for name in table.columns if name != key)),
        when(is_valid, col(LINE_NO_COL)),
    )
    candidates = (
        conform_to_schema(df, {**table.columns, LINE_NO_COL: "bigint"})
        .groupBy(key)
        .agg(
            first_valid_row.alias("_row"),
            count_if(is_valid).alias("_valid"),
            count_if(~is_valid).alias("_invalid"),
        )
        .select(key, "_row.*", "_valid", "_invalid")
    )
    candidates = lookup(
        candidates,
        bloom_prefilter(warehouse.read(table).select(key), df, key),
        [key],
        matched="_stored",
    )

    has_valid_fks = lit(True)
    parents_by_name = {parent.name: parent for parent in parents}
    for column, parent in constraints.foreign_keys.items():
        candidates = lookup(
            candidates,
            warehouse.read(parents_by_name[parent]).select(column),
            [column],
            matched=f"_has_{column}",
        )
        has_valid_fks &= col(column).isNull() | col(f"_has_{column}")

    is_new = expr("_valid > 0 AND NOT _stored")
    observation = Observation()
    observed = candidates.observe(
        observation,
        coalesce(F.sum("_invalid"), lit(0)).alias("rows_invalid"),
        coalesce(F.sum(col("_valid") - is_new.cast("int")), lit(0)).alias(
            "rows_present"
        ),
        count_if(is_new & ~has_valid_fks).alias("rows_orphaned"),
    )
    staged = warehouse.stage(table, observed.filter(is_new & has_valid_fks))
    stats = InsertStats(
        rows_before=warehouse.row_count(table),
        rows_new=staged.row_count,
        **observation.get,
    )
    if stats.published:
        warehouse.publish(append=[staged])
    return stats
