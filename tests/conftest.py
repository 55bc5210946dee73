import os
from pathlib import Path

import pytest

from tests.building import write_tables
from tests.running import large_data_paths
from wattloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    log_path = tmp_path_factory.mktemp("database") / "derby.log"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={log_path}",
            "spark.ui.showConsoleProgress": "false",
            # Use a fractional-hour UTC offset to expose any dependence on local time.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a factory that writes input tables from rows and returns their directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "tables", **rows_by_table)


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Provide the sample dataset, then the edge-case dataset with large-data code paths enabled."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
