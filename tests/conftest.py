import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from marketloom.session import prepare


def data_dir(name: str) -> str:
    """A folder of landing tables under TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="marketloom-tests-")
    s = (SparkSession.builder.master("local[4]")
         .appName("marketloom-tests")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    prepare(s)
    yield s
    s.stop()
