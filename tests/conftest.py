import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    """A new folder for one test's output files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def sf(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def edges_frame(spark, text: str):
    """``src, dst`` frame from 'a>b a>b ...' notation."""
    pairs = [tuple(int(x) for x in e.split(">")) for e in text.split()]
    return spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")
