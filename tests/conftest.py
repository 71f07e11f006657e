import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    # Tests run in local mode, where no shared checkpoint folder is configured;
    # each session takes a fresh temporary one.
    ck = tempfile.mkdtemp(prefix="adscope-test-ck-")
    session = (SparkSession.builder.master("local[4]").appName("adscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", ck)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ck)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="adscope-test-")
