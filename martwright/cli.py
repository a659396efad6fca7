"""Command-line interface: ``python -m martwright <command> ...``, or the same arguments after ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.checks import CheckFailed
from martwright.operators.refresh import Refresh
from martwright.plans.audit import job as audit_job
from martwright.plans.audit import queries as audit_queries
from martwright.plans.audit import release
from martwright.plans.backoffice import job as backoffice_job
from martwright.plans.backoffice import queries as backoffice_queries
from martwright.plans.feeds import queries as feed_queries
from martwright.plans.orders import job as orders_job
from martwright.plans.orders import queries as order_queries
from martwright.plans.orders.recovery import reprocess_quarantine
from martwright.plans.orders.star import OrderStar
from martwright.plans.stores import job as stores_job
from martwright.plans.stores import queries as store_queries
from martwright.plans.webshop import job as webshop_job
from martwright.plans.webshop import queries as webshop_queries
from martwright.session import build_session
from martwright.sources.csv_files import infer_column_kinds
from martwright.sources.exports import export_csv
from martwright.sources.warehouse import Warehouse
from martwright.streaming import customers, orders, tills, timeliness

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        webshop_queries,
        store_queries,
        audit_queries,
        backoffice_queries,
        order_queries,
        feed_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def reprocess_orders(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Retry the quarantined orders whose customer or product was unknown."""
    return reprocess_quarantine(OrderStar(Warehouse(spark, warehouse_path)))


def check_orders(spark: SparkSession, warehouse_path: str) -> None:
    """Check every constraint of the order warehouse, and fail if any is violated."""
    if (
        failed := OrderStar(Warehouse(spark, warehouse_path))
        .check()
        .filter("NOT passed")
        .collect()
    ):
        raise CheckFailed(
            ", ".join(
                f"{row.table_name}.{row.constraint_name}: {row.violations}"
                for row in failed
            )
        )


def list_unused_folders(spark: SparkSession, warehouse_path: str) -> None:
    """Print the warehouse folders that no table references any more, one per line. Nothing is deleted."""
    for folder in Warehouse(spark, warehouse_path).unused_folders():
        print(folder)


def run_query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a named query over a folder of Parquet feeds."""
    return QUERIES[name](spark, folder)


def run_sql(spark: SparkSession, warehouse_path: str, statement: str) -> DataFrame:
    """Run Spark SQL over the tables of any warehouse."""
    Warehouse(spark, warehouse_path).create_views()
    return spark.sql(statement)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a refresh was not published or a batch failed."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)

    command = args.pop("command")
    export_path = args.pop("export", None)
    result = command(SparkSession.getActiveSession() or build_session(), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and export_path:
        export_csv(result, export_path)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=60)
    elif isinstance(result, Refresh):
        return int(not result.published)
    elif isinstance(result, orders_job.Load):
        return int(any(run.status == "failed" for run in result.runs))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Clean sales feeds into star schemas."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    webshop_cmd = add_command(
        "webshop", webshop_job.run, "input_path", "warehouse_path"
    )
    stores_cmd = add_command("stores", stores_job.run, "input_path", "warehouse_path")
    audit_cmd = add_command("audit", audit_job.run, "input_path", "output_path")
    release_cmd = add_command("release", release.run, "input_path", "output_path")

    backoffice_cmd = add_command(
        "backoffice", backoffice_job.run, "source_path", "warehouse_path", "output_path"
    )
    backoffice_cmd.add_argument("--stores", help="a JDBC URL or a Parquet path")
    backoffice_cmd.add_argument(
        "--json-layout", choices=["array", "lines"], default="array"
    )

    orders_cmd = add_command(
        "orders", orders_job.run, "input_path", "warehouse_path", "export_path"
    )
    orders_cmd.add_argument(
        "--batches",
        nargs="*",
        metavar="LABEL",
        help="with no label, only the masters are loaded",
    )
    orders_cmd.add_argument(
        "--error-mode", choices=["continue", "strict"], default="continue"
    )
    orders_cmd.add_argument(
        "--resume",
        action="store_true",
        help="skip the batches that are already committed",
    )

    csv_cmds = [
        webshop_cmd,
        stores_cmd,
        audit_cmd,
        release_cmd,
        backoffice_cmd,
        orders_cmd,
    ]
    for name, module in {
        "orders": orders,
        "customers": customers,
        "tills": tills,
        "timeliness": timeliness,
    }.items():
        stream_cmd = add_command(
            f"stream-{name}",
            module.run,
            "input_path",
            "warehouse_path",
            "progress_path",
        )
        stream_cmd.add_argument(
            "--poll-interval",
            help='keep running, and look for files this often, e.g. "1 minute"',
        )
        if module is orders:
            stream_cmd.add_argument(
                "--daily-totals",
                action="store_true",
                help="also keep net sales per day and channel",
            )
        else:
            stream_cmd.add_argument(
                "--file-format", choices=["csv", "parquet"], default="csv"
            )
        csv_cmds.append(stream_cmd)

    for csv_cmd in csv_cmds:
        csv_cmd.add_argument(
            "--single-line",
            dest="multiline",
            action="store_false",
            help="split CSV files; no field has a line break",
        )

    add_command("check-orders", check_orders, "warehouse_path")
    add_command("unused-folders", list_unused_folders, "warehouse_path")
    infer_cmd = add_command("infer-types", infer_column_kinds, "path")
    reprocess_cmd = add_command("reprocess-orders", reprocess_orders, "warehouse_path")
    sql_cmd = add_command("sql", run_sql, "warehouse_path", "statement")
    query_cmd = add_command("query", run_query)
    query_cmd.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_cmd.add_argument("folder")
    for report_cmd in (infer_cmd, reprocess_cmd, sql_cmd, query_cmd):
        report_cmd.add_argument(
            "--export",
            metavar="PATH",
            help="write all rows as CSV instead of showing the first",
        )
    return parser
