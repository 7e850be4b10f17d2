import os
from pathlib import Path

import pytest

from ordermill.session import build_session
from ordermill.sources.schemas import SCHEMAS
from tests.datasets import to_arrow_table, make_edge_case_tables, write_tables
from tests.settings import TEST_SPARK_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **TEST_SPARK_SETTINGS,
        # Use a zone with DST transitions; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a source table DataFrame from rows."""
    return lambda name, rows: spark.createDataFrame(
        to_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture(scope="session")
def typical_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
