from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barwright.runtime import build_session
from barwright.settings import Settings
from tests.odd_market import build


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_market(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Build a directory with small versions of all input tables, filled with edge cases."""
    return build(tmp_path_factory.mktemp("odd_market"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def output(tmp_path: Path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def settings(output: Path) -> Settings:
    return Settings(output_dir=str(output))
