"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from pricepanel.session import build_session
from tests import awkward_market


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session that rejects cross joins and uses a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.crossJoin.enabled": "false",
        # Most queries run on several datasets, and compiling their generated code takes longer than running it.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # One test parses a 140 MB download, so limit the driver memory held by the plans of completed queries.
        "spark.driver.memory": "10g",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample market dataset (about 100 tickers)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case market dataset and return its directory."""
    return awkward_market.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def session_settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        # Any explicitly set value overrides the library's defaults, even if it equals Spark's default.
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
