import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_data
from tickwright.session import build_local_session
from tickwright.sources.scratch import cleaned_up
from tickwright.streaming.control import StreamSettings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("scratch")
    spark_conf = {
        # Use a zone with DST, far from the exchange's, to catch dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(scratch_dir),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir}",
    }
    session = build_local_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with cleaned_up(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Root directory of the datasets for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def market_data(data_root: str) -> str:
    """Path to a dataset with roughly 10,000 rows per table."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_market_data(data_root: str) -> str:
    """Path to a dataset large enough to evaluate estimates and forecasts."""
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small dataset with many ties, nulls, duplicates and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir)
    return str(data_dir)


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    """Stream settings that process all available data and then stop."""
    return StreamSettings(
        str(tmp_path / "checkpoint"), trigger=None, state_partitions=2
    )


@pytest.fixture
def database_url() -> str:
    """JDBC URL of an empty in-memory Derby database in the Spark JVM; needs no server or port."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
