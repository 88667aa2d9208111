"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from cabcarbon import Dataset, Warehouse
from cabcarbon.queries.shared_sql import WITH_CO2
from cabcarbon.session import create_local_session
from tests.awkward import write_edge_case_dataset
from tests.comparison import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    session = create_local_session(
        4,
        {
            "spark.sql.session.timeZone": "America/New_York",
            # Test queries are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample datasets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_trips(sample_folder):
    """Return the sample trips with reference ``kg`` values computed by DuckDB."""
    return run_sql(f"{WITH_CO2} SELECT * FROM co2", sample_folder).to_pandas()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
