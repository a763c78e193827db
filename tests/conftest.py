import os
from functools import cache
from pathlib import Path

import pytest

from dishledger.session import build_session
from dishledger.warehouse.store import Warehouse
from tests import awkward_data
from tests.brute_force.sources import Sources
from tests.builders import LandingBuilder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "8g",
        # Tests run many short jobs, where the JVM's optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Keep several partitions even for small inputs, so that groups are actually split across partitions.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        # Use a zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.build_landing().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return LandingBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sources_in():
    return cache(Sources.load)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)


@pytest.fixture
def many_slices(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
