"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from plumeline import settings
from plumeline.session import get_local_session
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Some tests read stage metrics. By default, Spark retains only 1,000 stages and evicts skipped
    # stages first, however recent they are.
    retention_conf = {"spark.ui.retainedStages": "100000"}
    return get_local_session(
        4, {"spark.driver.memory": "4g", "spark.log.level": "FATAL", **retention_conf}
    )


@pytest.fixture(scope="session")
def given_dir() -> str:
    """Return the path to the medium-sized (sf0.01) copy of the monitoring network's tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["given", "awkward"])
def data_dir(request: pytest.FixtureRequest, configure: Callable) -> str:
    """Parametrize over both datasets. The edge-case dataset uses a UTC+05:45 session time zone."""
    if request.param == "awkward":
        configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable) -> None:
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    configure(
        {
            settings.MIN_SLICE_ROWS.key: 2,
            settings.MAX_BROADCAST_ROWS.key: 1,
            settings.MAX_MERGE_EDGES.key: 20,
            settings.MAX_MATRIX_PERIODS.key: 1,
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
