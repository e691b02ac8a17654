"""Shared fixtures for the Spark session and the test table directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a daylight saving time zone, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillroll tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(settings: dict[str, str]):
        original_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def stored_steps(spark, monkeypatch):
    """Capture the intermediate DataFrames a job writes, as its final plan omits their lineage."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), scale=0)
