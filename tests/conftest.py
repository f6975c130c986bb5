from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from cupel.session import SHARED_DIR_SETTING, build_session
from cupel.sources.lake import Lake
from tests.awkward import write_edge_case_dataset

# These events contain full query plans and would dominate the event log.
PLAN_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)

# The tests run thousands of tiny jobs that finish too quickly to benefit from the JVM's optimizing JIT compiler.
TINY_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.memory": "4g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Every Hypothesis example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def event_log(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """The Spark event log directory for the test session."""
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, event_log: Path
) -> Iterator[SparkSession]:
    """A SparkSession in a time zone that observes DST. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            **TINY_JOB_SETTINGS,
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_log),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Iterator[Lake]:
    """An empty lake in a directory whose name requires URI escaping."""
    temp_lake = Lake(spark, str(tmp_path / "the lake's"))
    yield temp_lake
    for table in temp_lake.tables():
        spark.sql(f"DROP TABLE IF EXISTS {table.name}")


@pytest.fixture(params=["broadcast", "shuffled"])
def any_table_size(
    request: pytest.FixtureRequest, configure: Callable[[str, str], None]
) -> None:
    """Run a test with and without auto-broadcast, to cover the shuffle joins that merges use on very large tables."""
    if request.param == "shuffled":
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def _dataset_path(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir, control_from=Path(small_data))
    return str(data_dir)
