"""Shared fixtures for the Spark session and the sample tables."""

from contextlib import contextmanager

import pytest

from salesvane.session import ROWS_PER_TASK_CONF_KEY, build_session
from salesvane.sources.tables import SalesTables
from tests import small_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual time zone and locale to expose results that depend on them.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.extraJavaOptions": "-Duser.language=de -Duser.country=DE",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(overrides: dict):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(params=[1_000_000, 60, 7], ids=["one task", "few tasks", "many tasks"])
def any_task_size(request, settings):
    """Vary the rows per task to cover the ranking code paths for both small and large inputs."""
    with settings({ROWS_PER_TASK_CONF_KEY: request.param}):
        yield


@pytest.fixture(scope="session")
def shop_folder(tmp_path_factory):
    return small_tables.write_tables(
        tmp_path_factory.mktemp("shop"), small_tables.SAMPLE_TABLES
    )


@pytest.fixture(scope="session")
def shop(spark, shop_folder):
    return SalesTables.from_folder(spark, shop_folder)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return small_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), small_tables.awkward()
    )
