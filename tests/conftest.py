import os
import time

import pytest

from tests import awkward_tables
from viewmart.session import build_session
from viewmart.sources.lake import Lake, Target

# PySpark converts timestamps to Python datetimes in the process's time zone.
os.environ["TZ"] = "UTC"
time.tzset()

# The suite runs thousands of tiny jobs, so compilation and memory allocation dominate the runtime.
SMALL_JOB_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a non-default time zone and overwrite mode, to check that results depend on neither.

    Failed tasks are retried, as they would be on a cluster.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    session = build_session(
        "viewmart-tests", "local[8,2]", settings | SMALL_JOB_SETTINGS
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _test_data_path(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, tmp_path / "target")
