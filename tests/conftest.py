from __future__ import annotations

import os

import pytest
from eventstate.model import EVENT_TYPES
from eventstate.settings import build_session
from tests.samples import edge_case_tables, write_data_folder
from tests.sessions import LARGE_SCALE_CONF, session_with

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a DST time zone, to catch results that depend on the zone."""
    session = build_session(
        "eventstate-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def scaled_spark(spark):
    return session_with(spark, LARGE_SCALE_CONF)


@pytest.fixture(params=["spark", "scaled_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def data_folders(data_dir, tmp_path_factory):
    edge_cases = edge_case_tables()
    return {
        "ordinary": data_dir,
        "odd": write_data_folder(tmp_path_factory.mktemp("odd"), edge_cases),
        "empty": write_data_folder(
            tmp_path_factory.mktemp("empty"), {table: [] for table in edge_cases}
        ),
    }
