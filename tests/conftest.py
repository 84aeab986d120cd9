import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfpulse.operators.lookup import BROADCAST_BYTES_SETTING, STREAM_SALTS_SETTING
from shelfpulse.session import settings
from tests import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a non-UTC time zone, since results must not depend on the session time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join runs as if both sides were large."""
    conf = {
        BROADCAST_BYTES_SETTING: "-1",
        STREAM_SALTS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield
