"""Shared fixtures for the Spark session and test feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from martwright.session import build_session
from tests.comparison import scale_folder
from tests.odd_feeds import write_empty_feeds, write_edge_case_feeds

UNUSED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session that logs query plans. Results must not depend on its DST time zone or Turkish locale."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Duser.language=tr",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.excludedPatterns": ",".join(UNUSED_EVENTS),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def feeds(tmp_path_factory) -> dict[str, str]:
    """Return the folders of the supplied, edge-case and empty feeds."""
    return {
        "supplied": scale_folder("sf0.001"),
        "odd": write_edge_case_feeds(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_feeds(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Provide a function that overrides Spark settings until the end of the test."""
    original_conf = {}

    def override_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Make small inputs execute like large ones: many partitions and Arrow batches, and no automatic broadcasts."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        }
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, feeds) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the module's ``check(spark, name, folder)`` concurrently for its selected test cases.

    A single query on so little data would leave most cores idle.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params for item in module_items if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    check = request.module.check
    yield {
        (case["name"], case["feed"]): pool.submit(
            check, spark, case["name"], feeds[case["feed"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
