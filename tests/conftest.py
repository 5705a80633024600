"""Shared fixtures for the Spark session and test data directories."""

import os
import time
import uuid

import pytest

from lotbook.reports import REPORTS
from lotbook.session import start_session
from lotbook.sources.scratch import scratch_scope
from lotbook.warehouse.layout import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import FeedBuilder


@pytest.fixture(scope="session")
def session():
    # Collected timestamps are converted to this process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_session = start_session(
        "lotbook-tests",
        {
            # Retry failed tasks, as a cluster would (two attempts per task).
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # A single JVM compiles the query plans for the whole suite.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return _data_folder("sf0.1")


@pytest.fixture
def made_up(tmp_path):
    return FeedBuilder(tmp_path / "data")


@pytest.fixture
def expect(spark, made_up):
    """Provide an assertion on a report's rows for the synthetic feeds, limited to ``columns``."""

    def assert_report_rows(name, *rows, columns="*"):
        report = REPORTS[name](spark, made_up.deliver())
        assert_same_rows(report.select(*columns.split()).collect(), rows)

    return assert_report_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` in ViewFS and yield a URI that only Hadoop can resolve."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./store"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/store"
    spark._jsc.hadoopConfiguration().unset(link_key)


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark configuration for one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
