"""Exactly-once ingestion of file deliveries from a landing folder into the warehouse.

Spark's file stream source only discovers new files. Each delivery is then loaded with the same reader as the batch
jobs, so headers, line numbers, malformed records and file splitting are handled consistently.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.frames import LINE_NO_COL, ColumnTypes, conform_to_schema
from martwright.scratch import scratch_scope
from martwright.sources.csv_files import label_pattern, read_csv_feed
from martwright.sources.feeds import POSITION_SCHEMA, label_order
from martwright.sources.positions import number_records
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FileFormat = Literal["csv", "parquet"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Inbox:
    """A landing folder of deliveries named ``<prefix><label>.<format>``, each a file or a folder of files.

    A delivery should appear atomically, for example through a rename. Its ``columns`` are resolved by name. Records
    are ordered by ``line_no`` if present, otherwise by file name and position. With ``multiline`` disabled, CSV fields
    must not contain line breaks, and large files are split.
    """

    folder: str
    prefix: str
    columns: ColumnTypes
    file_format: FileFormat = "csv"
    multiline: bool = True

    def arriving_files(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with the ``path`` of each new file, without opening any file."""
        # By default Spark ignores files more than a week older than the latest file it has seen.
        reader = (
            spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("maxFileAge", "36500d")
        )
        return reader.load(f"{self.folder}/{self.prefix}*.{self.file_format}").select(
            "path"
        )

    def read(self, spark: SparkSession, files: list[str]) -> DataFrame:
        """Read the given files into a DataFrame with ``line_no`` and the declared columns."""
        escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file) for file in files]
        if self.file_format == "csv":
            return read_csv_feed(
                spark, escaped_paths, self.columns, multiline=self.multiline
            )
        df = spark.read.parquet(*escaped_paths)
        return conform_to_schema(
            df if LINE_NO_COL in df.columns else number_records(df),
            POSITION_SCHEMA | self.columns,
        )


@dataclass(frozen=True)
class Delivery:
    """The rows of one delivery. ``token`` is its idempotency key and must be recorded in the commit that applies it."""

    label: str
    token: str
    rows: DataFrame


def for_each_delivery(
    inbox: Inbox,
    warehouse: Warehouse,
    progress_path: str,
    handler: Callable[[Delivery], None],
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` for each delivery. Deliveries in the same micro-batch are applied sequentially, in label order.

    Spark commits a micro-batch to its checkpoint only after processing it, so a crash in between replays the same
    files. Deliveries whose token is already in the warehouse are skipped. Without ``poll_interval``, the query stops
    once all available files are processed.
    """
    spark = warehouse.spark
    label_regex = re.compile(label_pattern(inbox.prefix, f".{inbox.file_format}"))

    def process_micro_batch(batch_df: DataFrame, _batch_id: int) -> None:
        files_by_label = defaultdict(list)
        for (path,) in sorted(batch_df.select("path").collect()):
            files_by_label[label_regex.search(path)[1]].append(path)
        for label in sorted(files_by_label, key=label_order):
            file_names = "/".join(
                path.rpartition("/")[2] for path in files_by_label[label]
            )
            token = f"{inbox.prefix}{label} {hashlib.sha256(file_names.encode()).hexdigest()[:16]}"
            if warehouse.has_applied(token):
                log.info(
                    "Skipping delivery %s, which is already in the warehouse", label
                )
                continue
            with scratch_scope(spark):
                handler(
                    Delivery(label, token, inbox.read(spark, files_by_label[label]))
                )
        warehouse.compact()

    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    writer = inbox.arriving_files(spark).writeStream.foreachBatch(process_micro_batch)
    return writer.option("checkpointLocation", progress_path).trigger(**trigger).start()
