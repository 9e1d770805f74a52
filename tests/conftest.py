import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("salesmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    """A new folder per test for written tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
