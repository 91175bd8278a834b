import os

import pytest

from goalmouth.operators.groups import GROUP_LIMIT_SETTING
from goalmouth.session import SHARED_FOLDER_SETTING, build_session
from tests.unruly import generate_dirty_tables, write_tables

# The JVM's optimising JIT compiler costs more time than it saves in short runs on small tables.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_folder} {_FAST_STARTUP_JVM_OPTIONS}",
        "spark.sql.warehouse.dir": str(scratch_folder / "catalog"),
        # A time zone with daylight saving exposes code that treats timezone-naive timestamps as instants.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        SHARED_FOLDER_SETTING: str(scratch_folder / "shared"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    """Path to the sample tables for one league."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data():
    """Path to the sample tables for ten leagues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    """Path to the sample tables for a hundred leagues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def unruly_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("unruly"), generate_dirty_tables())


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data", "unruly_data"])
def any_data(request):
    """Run the test against both the sample tables and the dirty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def limit_groups(spark):
    """Lower the threshold for splitting a group across tasks, so that small tables exercise skew handling."""
    yield lambda row_limit: spark.conf.set(GROUP_LIMIT_SETTING, str(row_limit))
    spark.conf.unset(GROUP_LIMIT_SETTING)
