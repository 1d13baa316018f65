from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from specimenflow import Destination, Inventory, build_session
from tests import inventories


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Edmonton",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so small test data spans several tasks, as at scale."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def clinic_folder(tmp_path_factory) -> str:
    return inventories.write(
        tmp_path_factory.mktemp("clinic"), inventories.CLINIC_INVENTORY
    )


@pytest.fixture(scope="session")
def clinic(spark, clinic_folder) -> Inventory:
    return Inventory.open(spark, clinic_folder)


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return inventories.write(
        tmp_path_factory.mktemp("messy"), inventories.messy(seed=7)
    )


@pytest.fixture(scope="session")
def messy(spark, messy_folder) -> Inventory:
    return Inventory.open(spark, messy_folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return inventories.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def destination(spark, tmp_path) -> Destination:
    return Destination(spark, str(tmp_path / "published results"))
