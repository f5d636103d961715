import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollcall.session import build_session
from rollcall.sources.tables import TABLES
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, add_file


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # A UTC offset of +05:45 exposes any job that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("rollcall-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Override Spark session settings for one test. A value of ``None`` unsets the key."""
    original_settings = {}

    def apply_settings(settings: dict[str, str | None]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_CONF)


@pytest.fixture
def few_state_partitions(configure) -> None:
    """Reduce shuffle partitions, since each state store partition writes files in every batch."""
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        add_file(data_dir, table, [])
    return str(data_dir)
