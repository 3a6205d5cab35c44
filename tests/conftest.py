import logging
import os
from pathlib import Path

import pytest

from kerbline.operators.graph import EDGES_PER_BLOCK_SETTING
from kerbline.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from kerbline.session import build_session
from kerbline.sources.store import Target
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01").split(",")
)
def data_dir(request, data_root):
    """Return the path of a full dataset for result comparisons. TEST_DATA_SETS takes a comma-separated list."""
    return str(data_root / request.param)


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture
def reported(caplog):
    """Return a function that lists the args of every library log message containing a substring."""
    caplog.set_level(logging.INFO, "kerbline")
    return lambda substring: [
        record.args for record in caplog.records if substring in record.getMessage()
    ]


@pytest.fixture(params=["small", "large"])
def either_scale(request, spark):
    """Run a test with the default settings, and with thresholds low enough to force the large-data code paths."""
    thresholds = {
        BROADCAST_BYTES_SETTING: "-1",
        ROWS_PER_SALT_SETTING: "5",
        EDGES_PER_BLOCK_SETTING: "60",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds if request.param == "large" else {}):
        yield request.param
