from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from civicspark.session import CHECKPOINT_SETTING, build_session
from tests.awkward_tables import write_awkward_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a large UTC offset and daylight saving time. Results must not depend on the time zone."""
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Provide a function that overrides Spark config values for one test, and restore them on teardown."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def any_data_dir(
    request: pytest.FixtureRequest,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Provide a data directory, parametrized over the sample, edge-case and empty datasets."""
    writers = {"awkward": write_awkward_tables, "empty": write_empty_tables}
    if request.param not in writers:
        return str(data_root / request.param)
    dataset_dir = tmp_path_factory.mktemp(request.param)
    writers[request.param](dataset_dir)
    return str(dataset_dir)
