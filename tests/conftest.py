import os

import pytest
from pyspark.sql import SparkSession

from staylens.operators.skew import ROWS_PER_SALT_SETTING
from staylens.runtime import build_session
from tests.building import write_warehouse
from tests.odd_warehouse import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def unusual_spark(spark: SparkSession) -> SparkSession:
    """A non-UTC session that forces multiple partitions, salting and shuffle joins even on small tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set(ROWS_PER_SALT_SETTING, "5")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to a sample warehouse of realistic exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample warehouse sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small warehouse of edge cases: nulls, ties, duplicates and boundary values."""
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))
