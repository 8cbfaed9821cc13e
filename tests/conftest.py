import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    chk = tempfile.mkdtemp(prefix="dumpworks-test-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("dumpworks-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", chk)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


def lines_frame(spark, values, file_name="f.csv", mtime="2012-01-01 00:00:00"):
    """A line table built from invented lines, numbered from 1."""
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, value string")
    from pyspark.sql import functions as F

    return df.withColumn("file_mtime", F.lit(mtime).cast("timestamp")).select("file_name", "line_no", "file_mtime", "value")


def files_frame(spark, files, mtime="2012-01-01 00:00:00"):
    """A file table (``file_name, file_mtime, body``) built from invented bodies."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(list(files.items()), "file_name string, body string")
    return df.withColumn("file_mtime", F.lit(mtime).cast("timestamp")).select("file_name", "file_mtime", "body")
