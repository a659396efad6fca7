"""Intermediate tables in the cluster's shared checkpoint folder.

A DataFrame with several consumers is written once and read back. Unlike a cache, the copy survives executor loss,
supports column pruning, and has accurate size statistics, so Spark broadcasts it only when it really is small.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright.filesystem import TemporaryHadoopDirectory

_scope: ContextVar[TemporaryHadoopDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access until the application or the current scope ends."""
    folder = _scope.get() or _application_folder(spark, _shared_folder(spark))
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. Long-running jobs need this to free storage."""
    folder = new_scratch_folder(spark)
    try:
        with scratch_in(folder):
            yield
    finally:
        folder.remove()


def new_scratch_folder(spark: SparkSession) -> TemporaryHadoopDirectory:
    """Create a folder to use with ``scratch_in`` when work starts in one thread and finishes in another."""
    return TemporaryHadoopDirectory(spark, _shared_folder(spark))


@contextmanager
def scratch_in(folder: TemporaryHadoopDirectory) -> Iterator[None]:
    """Write the scratch tables created in the block to ``folder``. They persist until the folder is removed."""
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return the aggregate metrics observed during the write."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    metric_values = write_with_metrics(rows, path, metrics)
    return spark.read.schema(rows.schema).parquet(path), metric_values


def write_with_metrics(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    partition_by: str | None = None,
) -> dict:
    """Write Parquet to a new folder and compute aggregate ``metrics`` in the same pass.

    The metrics are observed in the write stage, where Spark does not double-count retried tasks.
    """
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.parquet(path, partitionBy=partition_by)
    return observation.get if metrics else {}


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    # In local mode all tasks run on this machine, so they share its temp directory.
    return Path(tempfile.gettempdir()).resolve().as_uri()


@cache
def _application_folder(
    spark: SparkSession, shared_folder: str
) -> TemporaryHadoopDirectory:
    return TemporaryHadoopDirectory(spark, shared_folder)
