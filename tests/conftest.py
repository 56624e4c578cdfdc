"""Shared pytest fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stayspark.session import build_session
from stayspark.sources.warehouse import Warehouse
from tests.odd_data import generate_edge_case_tables
from tests.rows import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session in a time zone with midnight DST changes, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Asuncion",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of edge-case data with frequent ties, collisions and malformed values."""
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def root(tmp_path) -> str:
    """The root path of a warehouse that does not exist yet."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, root)
