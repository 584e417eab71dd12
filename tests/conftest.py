import os

import pytest

from tests import odd_tables
from tests.support import NO_COALESCE_CONF, append_input_file, settings
from zonelens.session import build_session
from zonelens.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession.

    Its time zone has a half-hour offset and a DST transition in March, neither of which should affect any result.
    """
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("odd")
    for table, rows in odd_tables.build().items():
        append_input_file(directory, table, rows[::2])
        append_input_file(directory, table, rows[1::2])
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_input_file(directory, table, [])
    return str(directory)


@pytest.fixture
def many_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Run a test on the sample tables, then on the edge-case tables with partition coalescing disabled."""
    if request.param == "odd":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_dir")
