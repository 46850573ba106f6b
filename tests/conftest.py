import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spoorwatch.operators.hot_keys import HOT_KEY_ROWS_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The suite runs thousands of tiny jobs, which finish faster with the C2 JIT compiler disabled.
    jvm_options = "-Xmx6g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("_JAVA_OPTIONS", jvm_options)
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with DST and a large UTC offset to verify results are time zone independent.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def split_keys_above(spark):
    """Yield a function that overrides the hot key row threshold for the duration of one test."""
    yield lambda row_threshold: spark.conf.set(HOT_KEY_ROWS_CONF, row_threshold)
    spark.conf.unset(HOT_KEY_ROWS_CONF)


@pytest.fixture(params=["whole_keys", "split_keys"])
def key_layout(request, split_keys_above):
    """Run a test with default settings, then with nearly every key split into two-row segments."""
    if request.param == "split_keys":
        split_keys_above(8)
