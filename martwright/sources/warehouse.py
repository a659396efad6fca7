"""Parquet tables with atomic multi-table commits.

The directory layout supports a single writer at a time::

    <warehouse>/<table>/<write id>/       immutable Spark output, never modified or deleted
    <warehouse>/_commits/<number>.json    manifest of the folders that make up each table
    <warehouse>/_deliveries/<hash>        one marker per delivery applied by an earlier commit

A load stages its writes and then adds one commit file. Readers use the latest commit, so they never see a failed or
interrupted load, and a DataFrame that was read earlier keeps its snapshot.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from martwright.filesystem import HadoopDirectory
from martwright.frames import ColumnTypes, conform_to_schema, to_ddl, create_empty_df
from martwright.operators.checks import Constraints
from martwright.operators.versions import apply_corrections
from martwright.scratch import new_scratch_path, write_with_metrics

# ``compact`` limits an appended table to roughly this many folders, which also bounds the commit file size.
MAX_FOLDERS = 64

_EMPTY_COMMIT = {"number": 0, "tables": {}, "delivery": None}


@dataclass(frozen=True)
class VersioningSpec:
    """The backing tables of a versioned table: ``first`` holds initial versions and ``corrections`` holds updates."""

    first: str
    corrections: str
    key: str
    version: str


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    Each file is ``sorted_by`` the columns that readers filter on, so Parquet statistics enable data skipping. A
    ``versioned`` table is written through its two backing tables, and reads return the current version of each key.
    """

    name: str
    columns: ColumnTypes
    constraints: Constraints = field(default_factory=Constraints)
    sorted_by: Sequence[str] = ()
    versioned: VersioningSpec | None = None


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write to a table, not yet visible to readers."""

    table: Table
    folder: str = ""
    row_count: int = 0


class Warehouse:
    """A snapshot of the tables under ``path``, taken when opened and advanced by this instance's own commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = HadoopDirectory(spark, f"{path}/_commits")
        self._deliveries = HadoopDirectory(spark, f"{path}/_deliveries")
        latest_number = self._newest_commit()
        self._commit = (
            json.loads(self._commits.read_text(_commit_name(latest_number)))
            if latest_number
            else _EMPTY_COMMIT
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist yet."""
        folders = self._entry(table)["folders"]
        if (spec := table.versioned) and table.name in self._commit["tables"]:
            base_df, corrections_df = (
                self.read(self._stored(name)) for name in (spec.first, spec.corrections)
            )
            return apply_corrections(base_df, corrections_df, spec.key, spec.version)
        return self._scan(table, folders)

    def row_count(self, table: Table) -> int:
        """Return the table's row count from the metrics recorded at write time."""
        if table.versioned and table.name in self._commit["tables"]:
            table = self._stored(table.versioned.first)
        return sum(self._entry(table)["folders"].values())

    def last_written(self, table: Table) -> int:
        """Return the number of the last commit that wrote to the table, or 0. Rewrites of the same rows are ignored."""
        return self._entry(table)["commit"]

    def has_applied(self, delivery: str) -> bool:
        """Return whether this delivery has already been committed."""
        return delivery == self._commit["delivery"] or self._deliveries.has(
            _marker_name(delivery)
        )

    def create_views(self) -> None:
        """Register every stored table as a temporary view of the same name for ``spark.sql``."""
        for name in self._commit["tables"]:
            self.read(self._stored(name)).createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List replaced or never-published folders, which a retention job can delete while no load is running."""
        tables = self._commit["tables"]
        referenced = {
            "/".join(folder.split("/")[:2])
            for entry in tables.values()
            for folder in entry["folders"]
        }
        all_folders = (
            f"{name}/{write_id}"
            for name in tables
            for write_id in HadoopDirectory(self.spark, f"{self.path}/{name}").names()
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def ensure_tables(self, *tables: Table) -> None:
        """Create any missing tables as empty tables. Existing tables are unchanged."""
        if missing := [
            StagedWrite(table)
            for table in tables
            if table.name not in self._commit["tables"]
        ]:
            self.publish(append=missing)

    def stage(self, table: Table, df: DataFrame) -> StagedWrite:
        """Conform ``df`` to the table's schema and write it for a later ``publish``."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        df = conform_to_schema(df, table.columns)
        if table.sorted_by:
            df = df.sortWithinPartitions(*table.sorted_by)
        metrics = write_with_metrics(df, f"{self.path}/{folder}", {"rows": count("*")})
        return StagedWrite(table, folder, metrics["rows"])

    def stage_split(
        self, table: Table, other: Table, df: DataFrame, is_other: Column
    ) -> tuple[StagedWrite, StagedWrite]:
        """Split ``df`` between two tables in a single partitioned write, so it is computed only once."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        partition_col = when(is_other, other.name).otherwise(table.name)
        routed_df = conform_to_schema(
            df, {**table.columns, **other.columns, "part": "string"}, part=partition_col
        )
        routed_df = routed_df.sortWithinPartitions("part", *table.sorted_by)
        count_exprs = {
            target.name: count_if(col("part") == target.name)
            for target in (table, other)
        }
        metrics = write_with_metrics(
            routed_df, f"{self.path}/{folder}", count_exprs, partition_by="part"
        )
        return tuple(
            StagedWrite(target, f"{folder}/part={target.name}", metrics[target.name])
            for target in (table, other)
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, whether or not it has been published."""
        return self._scan(staged.table, [staged.folder] if staged.row_count else [])

    def publish(
        self,
        *,
        append: Sequence[StagedWrite] = (),
        replace: Sequence[StagedWrite] = (),
        rewrite: Sequence[StagedWrite] = (),
        delivery: str | None = None,
    ) -> None:
        """Atomically commit staged writes and record the ``delivery`` they came from.

        ``rewrite`` replaces a table's files without changing query results. Raises ``FileExistsError`` if another
        writer has committed since this warehouse was opened.
        """
        commit_number = self._commit["number"] + 1
        truncated = {
            staged.table.name: {**self._entry(staged.table), "folders": {}}
            for staged in [*replace, *rewrite]
        }
        tables = self._commit["tables"] | truncated
        for staged in [*replace, *rewrite, *append]:
            if staged.table.versioned and staged.row_count:
                raise ValueError(f"{staged.table.name} is written through its parts")
            entry = tables.get(staged.table.name, self._entry(staged.table))
            new_folders = {staged.folder: staged.row_count} if staged.row_count else {}
            last_write_commit = entry["commit"] if staged in rewrite else commit_number
            tables[staged.table.name] = {
                **entry,
                "commit": last_write_commit,
                "folders": entry["folders"] | new_folders,
            }

        if (previous_delivery := self._commit["delivery"]) and not self._deliveries.has(
            _marker_name(previous_delivery)
        ):
            self._deliveries.add_text(
                _marker_name(previous_delivery), previous_delivery
            )
        commit = {"number": commit_number, "tables": tables, "delivery": delivery}
        self._commits.add_text(
            _commit_name(commit_number), json.dumps(commit, indent=1)
        )
        self._commit = commit

    def compact(self, max_folders: int = MAX_FOLDERS) -> None:
        """Merge the smaller folders of each table that exceeds ``max_folders``. The largest are not rewritten."""
        for name, entry in self._commit["tables"].items():
            if len(entry["folders"]) > max_folders:
                table, folders_by_size = self._stored(name), sorted(
                    entry["folders"], key=entry["folders"].get, reverse=True
                )
                retained = [
                    StagedWrite(table, folder, entry["folders"][folder])
                    for folder in folders_by_size[: max_folders // 2]
                ]
                self.publish(
                    rewrite=[
                        *retained,
                        self.stage(
                            table, self._scan(table, folders_by_size[len(retained) :])
                        ),
                    ]
                )

    def append(self, table: Table, df: DataFrame, delivery: str | None = None) -> int:
        """Append ``df`` to a table and return the number of rows written."""
        staged = self.stage(table, df)
        self.publish(append=[staged], delivery=delivery)
        return staged.row_count

    def replace(self, table: Table, df: DataFrame, delivery: str | None = None) -> int:
        """Overwrite a table with ``df`` and return the number of rows written. ``df`` may read from the same table."""
        staged = self.stage(table, df)
        self.publish(replace=[staged], delivery=delivery)
        return staged.row_count

    def _newest_commit(self) -> int:
        """Find the latest commit number by exponential search, which relies on commits being numbered without gaps."""
        upper_bound = 1
        while self._commits.has(_commit_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._commits.has(_commit_name(number)),
        )

    def _entry(self, table: Table) -> dict:
        declared = {
            "columns": table.columns,
            "versioned": table.versioned and asdict(table.versioned),
        }
        default_entry = {
            **declared,
            "sorted_by": list(table.sorted_by),
            "commit": 0,
            "folders": {},
        }
        entry = self._commit["tables"].get(table.name, default_entry)
        if any(entry.get(key) != value for key, value in declared.items()):
            raise ValueError(
                f"{self.path} holds a table {table.name} with other columns; is it another job's?"
            )
        return entry

    def _stored(self, name: str) -> Table:
        entry = self._commit["tables"][name]
        versioned = entry["versioned"] and VersioningSpec(**entry["versioned"])
        return Table(
            name, entry["columns"], sorted_by=entry["sorted_by"], versioned=versioned
        )

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, table.columns)
        return self.spark.read.schema(to_ddl(table.columns)).parquet(*paths)


def _commit_name(number: int) -> str:
    return f"{number:010d}.json"


def _marker_name(delivery: str) -> str:
    return hashlib.sha256(delivery.encode()).hexdigest()
