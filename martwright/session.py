"""Build a SparkSession with the settings that the jobs are tuned for.

Results never depend on these settings, so the library also works with an externally created session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # A walk-in account can be a hot key with a third of a feed's rows. Split its skewed join partition even if that
    # adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports average shuffle block sizes, which would hide the skewed partition.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Parsing is CPU-intensive, so even a small shuffle is worth spreading across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "200k",
    # Every batch runs the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("martwright").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
