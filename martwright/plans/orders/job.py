"""Load order batch files into the star schema, and export the quarantine table and the run log."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_concurrently
from martwright.filesystem import HadoopDirectory
from martwright.frames import string_columns
from martwright.plans.orders.masters import CUSTOMERS, PRODUCTS, MasterSpec
from martwright.plans.orders.reports import summarize_kpis
from martwright.plans.orders.star import ErrorMode, OrderStar, Run
from martwright.plans.orders.tables import QUARANTINE, RUN_LOG
from martwright.scratch import scratch_scope
from martwright.sources.csv_files import read_csv_feed
from martwright.sources.exports import export_csv_set, new_export_folder
from martwright.sources.feeds import ORDER_BATCHES, label_order
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BATCH_PREFIX = "orders_batch_"


@dataclass(frozen=True)
class Load:
    """The result of a job: its load attempts, the resulting warehouse KPIs, and the export paths keyed by name."""

    runs: list[Run]
    kpis: dict[str, object]
    exports: dict[str, str]


def run(
    spark: SparkSession,
    input_path: str,
    warehouse_path: str,
    export_path: str,
    batches: Sequence[str] | None = None,
    error_mode: ErrorMode = "continue",
    *,
    resume: bool = False,
    multiline: bool = True,
) -> Load:
    """Load ``customers.csv``, ``products.csv`` and each ``orders_batch_<label>.csv`` from the folder ``input_path``.

    ``batches`` lists the labels in the order to apply them; by default, all that the folder holds, ascending. See
    ``OrderStar.load_batches`` for ``error_mode`` and ``resume``. Exports go to a new subfolder of ``export_path``.
    """
    star = OrderStar(Warehouse(spark, warehouse_path))
    load_master_files(star, input_path, multiline=multiline)
    runs = star.load_batches(
        list_batch_labels(spark, input_path) if batches is None else batches,
        lambda label: read_batch(spark, input_path, label, multiline=multiline),
        error_mode,
        resume,
    )

    def compact_and_summarize() -> dict[str, object]:
        star.fold_corrections()
        star.warehouse.compact()
        return summarize_kpis(star).first().asDict()

    quarantine_df = star.warehouse.read(QUARANTINE)
    run_log_df = star.warehouse.read(RUN_LOG)
    audit_exports = {
        "quarantine": lambda: quarantine_df,
        "run_log": lambda: run_log_df.orderBy("run_id"),
    }
    kpis, exports = run_concurrently(
        spark,
        [
            compact_and_summarize,
            lambda: export_csv_set(
                spark, new_export_folder(export_path), audit_exports
            ),
        ],
    )
    log.info("KPIs: %s", kpis)
    return Load(runs, kpis, exports)


def load_master_files(star: OrderStar, folder: str, *, multiline: bool = True) -> None:
    """Upsert the dimensions from a folder's ``customers.csv`` and ``products.csv``."""

    def read_master(name: str, spec: MasterSpec) -> DataFrame:
        columns = string_columns(spec.member, *spec.attributes)
        return read_csv_feed(
            star.spark, f"{folder}/{name}.csv", columns, multiline=multiline
        )

    with scratch_scope(star.spark):
        master_dfs = run_concurrently(
            star.spark,
            [
                lambda: read_master("customers", CUSTOMERS),
                lambda: read_master("products", PRODUCTS),
            ],
        )
        star.load_masters(*master_dfs)


def read_batch(
    spark: SparkSession, folder: str, label: object, *, multiline: bool = True
) -> DataFrame:
    """Read one batch file as string columns, checking for malformed lines before any row is validated."""
    path = f"{folder}/{BATCH_PREFIX}{label}.csv"
    return read_csv_feed(
        spark, path, ORDER_BATCHES, multiline=multiline, fail_early=True
    )


def list_batch_labels(spark: SparkSession, folder: str) -> list[str]:
    """Return the labels of the batch files in a folder, in ascending order."""
    file_names = HadoopDirectory(spark, folder).names(f"{BATCH_PREFIX}*.csv")
    return sorted(
        (name.removeprefix(BATCH_PREFIX).removesuffix(".csv") for name in file_names),
        key=label_order,
    )
