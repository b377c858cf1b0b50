"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from dockledger import build_session
from dockledger.operators.hot_keys import SMALL_GROUP_CONFIG_KEY
from dockledger.sources.data_folder import DataFolder
from tests import awkward, made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Build a session in a time zone with DST to verify that results are time zone independent."""
    return build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def slice_small_groups(settings) -> None:
    """Force the hot-key code path, even for tiny inputs."""
    settings({SMALL_GROUP_CONFIG_KEY: "1"})


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Write a copy of the small dataset with edge-case rows added to each table."""
    return awkward.write(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tables(spark, tmp_path_factory) -> Callable[..., DataFolder]:
    """Return a DataFolder factory that takes row lists by table name. Omitted tables are empty."""
    return lambda **rows_by_table: DataFolder(
        spark, made_up.write(tmp_path_factory.mktemp("data"), rows_by_table)
    )


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "work")
