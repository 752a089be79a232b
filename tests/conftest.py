from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rosterlake import LeagueTables, Warehouse
from rosterlake.sources.database import SETTINGS_PREFIX
from tests.awkward import write_edge_case_leagues
from tests.helpers import start_spark


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    return start_spark()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_leagues(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def awkward(spark, awkward_dir) -> LeagueTables:
    return LeagueTables.open(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def database_settings(spark, tmp_path) -> dict[str, str]:
    """Return settings for a new in-memory Derby database embedded in the test JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return {f"{SETTINGS_PREFIX}url": f"jdbc:derby:memory:{tmp_path.name};create=true"}
