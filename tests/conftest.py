"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from fridayrank.frames import literal_frame
from fridayrank.session import build_session
from fridayrank.settings import RUN_DATE_ENV_VAR, TICKER_ENV_VAR
from tests import made_up


@pytest.fixture(scope="session", autouse=True)
def run_defaults() -> Iterator[None]:
    """Set the run date and index fund ticker to match the sample and synthetic tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_DATE_ENV_VAR, made_up.RUN_DATE.isoformat())
        patch.setenv(TICKER_ENV_VAR, "ZZIDX XA")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        # maxFailures=2 allows one retry per task, which the task failure tests rely on.
        "local[*, 2]",
        {
            "spark.driver.memory": "2g",
            # Small inputs run fastest with small memory allocations.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[list[tuple], str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(literal_frame, spark)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[tuple]]:
    return made_up.make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, awkward_tables: dict) -> str:
    """Create an input directory of small tables with edge-case rows."""
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def configured(spark: SparkSession) -> Callable:
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]) -> Iterator[None]:
        original_conf = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def many_partitions(configured: Callable) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    with configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        yield
