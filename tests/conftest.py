import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_dataset
from wetlane.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use an unusual UTC offset with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return build_session("local[*]", conf)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(set_conf: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so small inputs span all shuffle partitions, as large ones do."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the datasets")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_dataset(data_dir, output_dir)
    return output_dir
