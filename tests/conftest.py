import os

import pytest
from pyspark.sql import SparkSession

from nextclick.operators.joins import BROADCAST_BYTES_SETTING
from tests import made_up

# Force large-data query plans on small tables by disabling broadcasts and partition coalescing.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.stage.maxConsecutiveAttempts", "25")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("worked"), made_up.make_worked_example_tables()
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("planted"), made_up.make_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark):
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def large_data_session(spark):
    session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session
