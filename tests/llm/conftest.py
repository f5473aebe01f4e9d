import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="vetta-test-ck-")
    s = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", folder)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def table(spark):
    """Reads a table of the smallest test data."""
    return lambda name, size="sf0.001": spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, f"{name}.parquet"))
