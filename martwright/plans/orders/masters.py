"""Customer and product master data for the order feed, delivered as successive exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, struct, when

from martwright.frames import LINE_NO_COL, aggregate_entries, unpivot_entries
from martwright.functions.numbers import plain_numeral
from martwright.functions.text import empty_to_null, trim_text
from martwright.operators.dedup import keep_last
from martwright.operators.dimensions import upsert_members
from martwright.operators.rules import is_satisfied
from martwright.plans.orders.tables import DIM_CUSTOMER, DIM_PRODUCT
from martwright.sources.warehouse import StagedWrite, Table, Warehouse

# Data dictionary rules: ID formats and the provinces in which the business operates.
CUSTOMER_ID_FORMAT = r"^C[0-9]{4,}\z"
PRODUCT_ID_FORMAT = r"^P[0-9]{3}\z"
APPROVED_PROVINCES = (
    "Bangkok",
    "Chonburi",
    "Rayong",
    "Chanthaburi",
    "Chachoengsao",
    "Samut Prakan",
)


@dataclass(frozen=True)
class MasterSpec:
    """A master data source and its dimension table. Attributes are trimmed only if listed in ``trimmed``."""

    table: Table
    member: str
    key: str
    attributes: Sequence[str]
    trimmed: Sequence[str] = ()

    def members(self, raw_df: DataFrame) -> DataFrame:
        """Return the last row for each non-blank ID. If ``raw_df`` has several exports, the latest takes precedence."""
        sort_columns = [
            name for name in ("export_no", LINE_NO_COL) if name in raw_df.columns
        ]
        return keep_last(self._tidy(raw_df), [self.member], sort_columns).select(
            LINE_NO_COL, self.member, *self.attributes
        )

    def changes(self, raw_df: DataFrame) -> DataFrame:
        """Return the old and new value of every attribute an export overwrites. The dimension keeps no old values."""
        deduped_df = keep_last(self._tidy(raw_df), [self.member, "export_no"])
        member_window = Window.partitionBy(self.member).orderBy("export_no")
        lagged_df = deduped_df.withColumn(
            "_before", lag(struct(*self.attributes)).over(member_window)
        )
        value_pairs = {
            name: {"old_value": col("_before")[name], "new_value": col(name)}
            for name in self.attributes
        }
        unpivoted_df = unpivot_entries(
            lagged_df.filter("_before IS NOT NULL"),
            [self.member, "export_no"],
            "column_name",
            value_pairs,
        )
        return unpivoted_df.filter(
            "old_value IS DISTINCT FROM new_value"
        ).withColumnRenamed(self.member, "member_id")

    def ids(self, raw_df: DataFrame) -> DataFrame:
        """Return the distinct non-blank IDs."""
        return (
            raw_df.select(trim_text(self.member).alias(self.member)).distinct().dropna()
        )

    def stage_export(
        self, warehouse: Warehouse, raw_df: DataFrame, export_no: int | None = None
    ) -> StagedWrite:
        """Stage the dimension with an export upserted. Surrogate keys have no gaps, so the max key is the row count."""
        existing_df = warehouse.read(self.table)
        next_key = warehouse.row_count(self.table) + 1
        merged_df = upsert_members(
            existing_df,
            self.members(raw_df),
            self.member,
            self.key,
            next_key,
            export_no,
        )
        return warehouse.stage(self.table, merged_df)

    def load_export(
        self,
        warehouse: Warehouse,
        raw_df: DataFrame,
        export_no: int | None = None,
        delivery: str | None = None,
    ) -> None:
        """Upsert an export into the stored dimension."""
        warehouse.publish(
            replace=[self.stage_export(warehouse, raw_df, export_no)], delivery=delivery
        )

    def _tidy(self, raw_df: DataFrame) -> DataFrame:
        cleaned_columns = {name: empty_to_null(name) for name in self.attributes}
        cleaned_columns |= {
            name: trim_text(name) for name in (self.member, *self.trimmed)
        }
        return raw_df.withColumns(cleaned_columns).filter(col(self.member).isNotNull())


CUSTOMERS = MasterSpec(
    DIM_CUSTOMER,
    "customer_id",
    "customer_key",
    ("customer_name", "province", "segment"),
    ["province"],
)
PRODUCTS = MasterSpec(
    DIM_PRODUCT, "product_id", "product_key", ("product_name", "category")
)


def check_data_dictionary(customers_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count violations of each data dictionary rule in the raw customer and product exports. No rows are dropped."""
    is_approved_province = is_satisfied(trim_text("province").isin(*APPROVED_PROVINCES))
    is_positive_price = is_satisfied(
        plain_numeral("unit_price").rlike(r"^\+?[0.]*+[1-9]")
    )
    return _check_master(
        customers_df,
        "customer_id",
        CUSTOMER_ID_FORMAT,
        "province_approved",
        is_approved_province,
    ).unionByName(
        _check_master(
            products_df,
            "product_id",
            PRODUCT_ID_FORMAT,
            "unit_price_positive",
            is_positive_price,
        )
    )


def _check_master(
    raw_df: DataFrame, id_column: str, id_format: str, rule_name: str, condition: Column
) -> DataFrame:
    id_counts_df = raw_df.groupBy(
        "export_no", trim_text(id_column).alias(id_column)
    ).agg(F.count("*").alias("_rows"), count_if(~condition).alias("_offenders"))
    member_id = col(id_column)
    row_count = col("_rows")
    violations = {
        f"{id_column}_required": when(member_id.isNull(), row_count),
        f"{id_column}_unique": when(member_id.isNotNull() & (row_count > 1), 1),
        f"{id_column}_format": when(~member_id.rlike(id_format), row_count),
        rule_name: col("_offenders"),
    }
    aggregations = {
        name: {
            "rows_checked": coalesce(F.sum(row_count), lit(0)),
            "violations": coalesce(F.sum(count), lit(0)),
        }
        for name, count in violations.items()
    }
    return aggregate_entries(id_counts_df, "rule_name", aggregations)
