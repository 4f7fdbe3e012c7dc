import os
from shutil import copy

import pytest

from ledgerlake.functions.dates import truncate_to_month
from ledgerlake.operators.running import MIN_SLICE_ROWS_SETTING
from ledgerlake.schemas import MONTH, TABLES
from ledgerlake.session import build_session, default_settings
from ledgerlake.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans once each, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task, as on a cluster that loses an executor.
    with build_session("local[*, 2]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def partitioned_dir(spark, small_dir, tmp_path_factory):
    """Copy the small dataset with invoices partitioned by month, the recommended layout for large tables."""
    data_dir = tmp_path_factory.mktemp("partitioned")
    for table in TABLES.keys() - {"invoices"}:
        copy(os.path.join(small_dir, f"{table}.parquet"), data_dir)
    invoices = read_table(spark, small_dir, "invoices").withColumn(
        MONTH, truncate_to_month("issue_date")
    )
    invoices.write.parquet(f"{data_dir}/invoices.parquet", partitionBy=MONTH)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path):
    """Return a temporary path that does not exist yet."""
    return str(tmp_path / "table")


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice threshold so that even small groups are split across tasks."""
    with default_settings(spark, {MIN_SLICE_ROWS_SETTING: "3"}):
        yield


@pytest.fixture
def many_files(spark):
    """Disable partition coalescing so that small tables are written as multiple files, like large ones."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
