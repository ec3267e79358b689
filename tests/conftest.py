"""Shared Spark session and test data fixtures."""

import os

import pytest

from peerfence.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import with_tiny_tasks


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-Xmn600m",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session whose per-task row limit is low enough for small groups to exceed it."""
    return with_tiny_tasks(spark)


@pytest.fixture(params=["small groups", "large groups"])
def either_spark(request, spark, crowded_spark):
    """Parametrize a test over the default and large-group code paths."""
    return spark if request.param == "small groups" else crowded_spark


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(params=["sample", "awkward"])
def either_folder(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_folder")
