from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from orderloom.session import LOCAL_JAVA_OPTIONS, local_session
from orderloom.sources.dataset import Dataset
from tests.datasets import EdgeCaseGenerator, write_dataset

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session with task and stage retries enabled and a time zone that observes DST."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        settings={
            "spark.master": "local[*, 2]",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.extraJavaOptions": f"{LOCAL_JAVA_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return EdgeCaseGenerator(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf: dict[str, str] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(setting: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins so that every job takes its large-table code path."""
    setting(BROADCAST_THRESHOLD_KEY, -1)


@pytest.fixture(params=["sample", "odd-and-large"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the smallest sample dataset and the edge-case dataset (the latter with auto-broadcast off)."""
    if request.param == "sample":
        return f"{request.getfixturevalue('data_root')}/sf0.001"
    request.getfixturevalue("nothing_is_small")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def dataset_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Dataset]:
    """Return a factory that builds a dataset from rows keyed by table name."""
    return lambda **tables: Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("dataset"), **tables)
    )
