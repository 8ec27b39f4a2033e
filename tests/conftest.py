import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dimledger import FolderStore
from dimledger.scratch import CHECKPOINT_DIR_SETTING
from tests import messy_warehouse
from tests.support import FORCE_SKEW_HANDLING_CONF, settings

# The suite runs thousands of tiny jobs, so JIT optimization costs more than it saves. With the
# C2 compiler disabled, the JVM's default code cache is too small for Spark.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("messy")
    messy_warehouse.write(folder, seed=1)
    return str(folder)


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def split_everything(spark):
    """Force skew handling so that small tables exercise the hot key code paths."""
    with settings(spark, FORCE_SKEW_HANDLING_CONF):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_path(request, spark):
    with settings(
        spark, FORCE_SKEW_HANDLING_CONF if request.param == "split keys" else {}
    ):
        yield
