import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwire-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def bag(rows):
    """Rows as a sorted list of tuples, for order-free comparison."""
    return sorted((tuple(r) for r in rows), key=repr)
