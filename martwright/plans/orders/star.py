"""Load order batches into the warehouse. Each batch commits atomically; a failed batch only adds a run log entry.

A load has two steps. The prepare step parses and validates a batch, which is most of the work and depends only on the
dimensions. The commit step compares it with the stored fact table, so it must wait for the previous batch. Later
batches are therefore prepared while earlier ones commit.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import astuple, dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, count_if, expr, lit

from martwright.concurrency import run_with_prefetch, run_concurrently
from martwright.filesystem import TemporaryHadoopDirectory
from martwright.frames import (
    LINE_NO_COL,
    conform_to_schema,
    create_literal_df,
    union_all,
    union_with_label,
)
from martwright.functions.dates import date_of_key
from martwright.operators.checks import CheckFailed, check_constraints
from martwright.operators.dedup import keep_latest
from martwright.operators.dimensions import build_date_dimension
from martwright.operators.lookups import (
    lookup,
    bloom_prefilter,
    with_match,
    without_match,
)
from martwright.operators.numbering import add_row_number
from martwright.operators.rules import split_rejects
from martwright.operators.versions import REPLACES, classify_updates
from martwright.plans.orders.masters import CUSTOMERS, PRODUCTS, MasterSpec
from martwright.plans.orders.tables import (
    BASE_VERSIONS,
    CORRECTIONS,
    DIM_DATE,
    FACT_SALES,
    QUARANTINE,
    RECOVERED,
    RUN_LOG,
    SALE_COLUMNS,
)
from martwright.plans.orders.validation import (
    to_fact_rows,
    validate_orders,
    restore_raw_values,
)
from martwright.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_folder,
    scratch_in,
)
from martwright.sources.warehouse import StagedWrite, Table, Warehouse

log = logging.getLogger(__name__)

ErrorMode = Literal["continue", "strict"]

# Computes a summary table's new rows from its current rows, the fact rows a batch adds, and the fact rows it replaces.
SummaryFn = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

PREFETCH_BATCHES = 3

# Corrections are compacted into the fact table once they reach this fraction of its row count.
COMPACTION_THRESHOLD = 0.1

# Prefilter stored versions by order id when a batch is below this fraction of the fact table.
# Larger batches gain too little from the filter.
SMALL_BATCH_RATIO = 0.1

_OTHER_TABLES = (
    CUSTOMERS.table,
    PRODUCTS.table,
    DIM_DATE,
    QUARANTINE,
    RECOVERED,
    RUN_LOG,
)


@dataclass(frozen=True)
class Batch:
    """A validated batch: its valid rows, one upsert candidate per order (``offers``), and its numbered rejects.

    ``offers`` is a lazy plan over the valid rows, so one shuffle serves both deduplication and the fact comparison.
    """

    label: str
    started_at: datetime
    counts: Mapping[str, int]
    valid: DataFrame
    offers: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class Run:
    """The run log record for one attempt to load a batch. Timestamps are in UTC."""

    run_id: int
    batch: str
    started_at: datetime
    ended_at: datetime
    fact_rows_after: int
    quarantine_rows_after: int
    rows_read: int = 0
    rows_valid: int = 0
    rows_rejected: int = 0
    rows_duplicated: int = 0
    rows_loaded: int = 0
    rows_stale: int = 0
    status: str = "success"
    error_message: str | None = None


class OrderStar:
    """The order star schema in a warehouse. All state is persisted in the warehouse tables."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def facts(self) -> DataFrame:
        """Return the current version of every order."""
        return self.warehouse.read(FACT_SALES)

    def versions(self) -> DataFrame:
        """Return all stored order versions, including superseded ones."""
        return self.warehouse.read(BASE_VERSIONS).unionByName(
            self.warehouse.read(CORRECTIONS).drop(REPLACES)
        )

    def versions_near(self, batch: Batch) -> DataFrame:
        """Return the stored versions of a batch's orders, using a Bloom filter to avoid shuffling the rest.

        The result may include false positives.
        """
        return bloom_prefilter(self.versions(), batch.valid, "order_id")

    def sales(self) -> DataFrame:
        """Return the current orders with their customer and product ids. A non-numeric ``source_batch`` is null."""
        sales = self.facts()
        for master in (CUSTOMERS, PRODUCTS):
            sales = lookup(sales, self._keys(master), [master.key])
        return conform_to_schema(
            sales, SALE_COLUMNS, source_batch=col("source_batch").try_cast("int")
        )

    def load_masters(self, customers: DataFrame, products: DataFrame) -> None:
        """Create missing tables and upsert both dimensions from the raw master data in one commit."""
        self.warehouse.ensure_tables(
            FACT_SALES, BASE_VERSIONS, CORRECTIONS, *_OTHER_TABLES
        )
        write_tasks = [
            lambda: CUSTOMERS.stage_export(self.warehouse, customers),
            lambda: PRODUCTS.stage_export(self.warehouse, products),
        ]
        self.warehouse.publish(replace=run_concurrently(self.spark, write_tasks))

    def load_batches(
        self,
        labels: Iterable[object],
        read: Callable[[object], DataFrame],
        error_mode: ErrorMode = "strict",
        resume: bool = False,
        on_run: Callable[[object, Run], None] | None = None,
    ) -> list[Run]:
        """Read, prepare and commit batches in the given order, which need not be chronological.

        A failed batch is logged and changes no data. ``strict`` mode then re-raises the error, while ``continue`` mode
        moves on to the next batch. With ``resume``, batches committed by an earlier job are skipped instead of
        replayed. A batch's scratch tables are removed as soon as it finishes. ``on_run`` is then called with its label
        and run, before the next batch is committed.
        """
        if error_mode not in ("continue", "strict"):
            raise ValueError(f"Unknown error mode {error_mode!r}")
        pending = [
            label
            for label in labels
            if not (resume and self.warehouse.has_applied(f"batch {label}"))
        ]

        def prepare_batch(
            label: object, scratch_dir: TemporaryHadoopDirectory
        ) -> Batch:
            with scratch_in(scratch_dir):
                return self.prepare(str(label), read(label))

        runs = []
        scratch_dirs = [new_scratch_folder(self.spark) for _ in pending]
        with ExitStack() as cleanup:
            for scratch_dir in scratch_dirs:
                cleanup.callback(scratch_dir.remove)
            tasks = (
                partial(prepare_batch, label, scratch_dir)
                for label, scratch_dir in zip(pending, scratch_dirs)
            )
            futures = cleanup.enter_context(
                closing(run_with_prefetch(self.spark, tasks, PREFETCH_BATCHES))
            )
            for label, scratch_dir, future in zip(pending, scratch_dirs, futures):
                started_at = _utc_now()
                try:
                    runs.append(self.commit(future.result(), delivery=f"batch {label}"))
                except Exception as error:
                    runs.append(self._log_failure(str(label), started_at, error))
                    if error_mode == "strict":
                        raise
                scratch_dir.remove()
                if on_run:
                    on_run(label, runs[-1])
        return runs

    def prepare(
        self, label: str, raw: DataFrame, order_by: Sequence[str] = (LINE_NO_COL,)
    ) -> Batch:
        """Validate raw rows against the stored dimensions without modifying the warehouse.

        Valid rows are deduplicated to the latest version of each order; ties go to the last row by ``order_by``.
        ``source_batch`` is set to ``label`` unless the input already has that column.
        """
        started_at = _utc_now()
        reason_code = col("reason_code")
        if "source_batch" not in raw.columns:
            raw = raw.withColumn("source_batch", lit(label))
        validated_df, counts = materialize_with_metrics(
            validate_orders(raw, self._keys(CUSTOMERS), self._keys(PRODUCTS)),
            rows_read=count("*"),
            rows_valid=count_if(reason_code.isNull()),
            rows_rejected=count(reason_code),
        )
        valid_df, rejected_df = split_rejects(validated_df, "reason_code")
        candidates = to_fact_rows(
            keep_latest(valid_df.drop("unparsed"), ["order_id"], "updated_at", order_by)
        )
        return Batch(
            label,
            started_at,
            counts,
            valid_df,
            candidates,
            add_row_number(restore_raw_values(rejected_df), order_by, "reject_no"),
        )

    def commit(
        self,
        batch: Batch,
        delivery: str | None = None,
        summaries: Mapping[Table, SummaryFn] | None = None,
    ) -> Run:
        """Write a batch's dates, facts, rejects and run log entry, and update ``summaries``, in one atomic commit.

        A candidate row is written only if its order is new or its version is newer at second precision, so a replay
        writes no facts. If a candidate violates a not-null or range constraint of the fact table,
        ``CheckFailed`` is raised and nothing is published.
        """
        run_id, fact_rows_before, quarantine_rows_before = self._next_run()
        rejects = batch.rejects.withColumns(
            {
                "quarantine_id": col("reject_no") + quarantine_rows_before,
                "run_id": lit(run_id),
            }
        )
        is_small_batch = (
            batch.counts["rows_valid"] < SMALL_BATCH_RATIO * fact_rows_before
        )
        if summaries:
            stored_df = materialize(self.versions_near(batch))
        else:
            stored_df = self.versions_near(batch) if is_small_batch else self.versions()
        (
            (candidate_count, stale_count, inserts, updates, date_write),
            quarantine_write,
            recovered_write,
        ) = run_concurrently(
            self.spark,
            [
                lambda: self._stage_offers(batch, stored_df),
                lambda: self.warehouse.stage(QUARANTINE, rejects),
                lambda: self._stage_recovered(batch, run_id),
            ],
        )
        run = Run(
            run_id,
            batch.label,
            batch.started_at,
            ended_at=_utc_now(),
            fact_rows_after=fact_rows_before + inserts.row_count,
            quarantine_rows_after=quarantine_rows_before + quarantine_write.row_count,
            rows_duplicated=batch.counts["rows_valid"] - candidate_count,
            rows_loaded=inserts.row_count + updates.row_count,
            rows_stale=stale_count,
            **batch.counts,
        )
        if run.rows_read != run.rows_valid + quarantine_write.row_count:
            raise CheckFailed(f"Some rows are neither valid nor in quarantine: {run}")

        summary_tasks = [
            partial(self._stage_summary, *item, stored_df, inserts, updates)
            for item in (summaries or {}).items()
        ]
        log_write, *summary_writes = run_concurrently(
            self.spark, [lambda: self._stage_log(run), *summary_tasks]
        )
        append_writes = [
            date_write,
            inserts,
            updates,
            quarantine_write,
            recovered_write,
            log_write,
        ]
        self.warehouse.publish(
            append=append_writes, replace=summary_writes, delivery=delivery
        )
        log.info("Loaded batch %s: %s", batch.label, run)
        return run

    def fold_corrections(self, at_share: float = COMPACTION_THRESHOLD) -> None:
        """Compact corrections into the fact table if they reach ``at_share`` of its rows. Results are unchanged."""
        correction_count = self.warehouse.row_count(CORRECTIONS)
        if (
            correction_count
            and correction_count >= at_share * self.warehouse.row_count(FACT_SALES)
        ):
            self.warehouse.publish(
                rewrite=[
                    self.warehouse.stage(BASE_VERSIONS, self.facts()),
                    StagedWrite(CORRECTIONS),
                ]
            )

    def check(self) -> DataFrame:
        """Return the violation count for every constraint on the stored tables. All counts should be zero."""
        table_dfs = {
            table: self.warehouse.read(table) for table in (FACT_SALES, *_OTHER_TABLES)
        }
        dfs_by_name = {table.name: df for table, df in table_dfs.items()}
        results = {
            table.name: check_constraints(df, table.constraints, dfs_by_name)
            for table, df in table_dfs.items()
        }
        return union_with_label("table_name", results)

    def _keys(self, master: MasterSpec) -> DataFrame:
        return self.warehouse.read(master.table).select(master.member, master.key)

    def _next_run(self) -> tuple[int, int, int]:
        """Return the next run id and the current row counts of the fact and quarantine tables."""
        run_count, fact_count, quarantine_count = map(
            self.warehouse.row_count, (RUN_LOG, FACT_SALES, QUARANTINE)
        )
        return run_count + 1, fact_count, quarantine_count

    def _stage_offers(
        self, batch: Batch, stored_df: DataFrame
    ) -> tuple[int, int, StagedWrite, StagedWrite, StagedWrite]:
        """Return the total and stale candidate counts, and the staged writes for inserts, updates and new dates.

        The candidates are computed once. Their distinct date keys are collected in the same pass, which is safe
        because there is at most one per calendar day.
        """
        rules = FACT_SALES.constraints.row_conditions()
        observation = Observation()
        conditions = {**rules, "offered": "true", "stale": "outcome = 'stale'"}
        count_exprs = (
            count_if(expr(condition)).alias(name)
            for name, condition in conditions.items()
        )
        classified_df = classify_updates(
            batch.offers.select(*FACT_SALES.columns),
            stored_df,
            "order_id",
            "updated_at",
        )
        observed_df = classified_df.observe(
            observation, *count_exprs, collect_set("date_key").alias("days")
        )
        accepted_df = observed_df.filter("outcome != 'stale'")
        inserts, updates = self.warehouse.stage_split(
            BASE_VERSIONS, CORRECTIONS, accepted_df, col(REPLACES).isNotNull()
        )
        metrics = observation.get
        if violations := {name: metrics[name] for name in rules if metrics[name]}:
            raise CheckFailed(
                f"Batch {batch.label} breaks rules of {FACT_SALES.name}: {violations}"
            )
        return (
            metrics["offered"],
            metrics["stale"],
            inserts,
            updates,
            self._stage_dates(metrics["days"]),
        )

    def _stage_recovered(self, batch: Batch, run_id: int) -> StagedWrite:
        if "quarantine_id" not in batch.valid.columns:
            return StagedWrite(RECOVERED)
        return self.warehouse.stage(
            RECOVERED, batch.valid.withColumn("run_id", lit(run_id))
        )

    def _stage_dates(self, date_keys: Iterable[int]) -> StagedWrite:
        existing_dates = self.warehouse.read(DIM_DATE).select("full_date")
        date_keys_df = create_literal_df(
            self.spark, {"date_key": "int"}, zip(date_keys)
        )
        missing_dates = without_match(
            build_date_dimension(date_keys_df, date_of_key("date_key")),
            existing_dates,
            ["full_date"],
        )
        return self.warehouse.stage(DIM_DATE, missing_dates)

    def _stage_summary(
        self,
        table: Table,
        update_fn: SummaryFn,
        stored_df: DataFrame,
        inserts: StagedWrite,
        updates: StagedWrite,
    ) -> StagedWrite:
        """Stage an incremental summary update. A new or stale summary is first rebuilt from the full fact table."""
        summary_df = self.warehouse.read(table)
        if self.warehouse.last_written(table) < self.warehouse.last_written(
            BASE_VERSIONS
        ):
            facts = self.facts()
            summary_df = update_fn(
                summary_df.filter("false"), facts, facts.filter("false")
            )
        corrections = self.warehouse.read_staged(updates)
        added_df = union_all([self.warehouse.read_staged(inserts), corrections])
        replaced_keys = corrections.select(
            "order_id", col(REPLACES).alias("updated_at")
        )
        removed_df = with_match(stored_df, replaced_keys, ["order_id", "updated_at"])
        return self.warehouse.stage(table, update_fn(summary_df, added_df, removed_df))

    def _stage_log(self, run: Run) -> StagedWrite:
        return self.warehouse.stage(
            RUN_LOG, create_literal_df(self.spark, RUN_LOG.columns, [astuple(run)])
        )

    def _log_failure(self, label: str, started_at: datetime, error: Exception) -> Run:
        run_id, *row_counts = self._next_run()
        message = f"{type(error).__name__}: {error}"
        run = Run(
            run_id,
            label,
            started_at,
            _utc_now(),
            *row_counts,
            status="failed",
            error_message=message,
        )
        self.warehouse.publish(append=[self._stage_log(run)])
        log.error(
            "Run %d could not load batch %s: %s", run_id, label, message.splitlines()[0]
        )
        return run


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
