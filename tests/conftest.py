"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallyband.session import start_session
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # DST starts in this zone on 2025-10-05 at 02:00, within the test data's date range. It must not affect results.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = start_session("tallyband tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Run the test against both the realistic dataset and the small edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> str:
    """Return an empty output directory."""
    return str(tmp_path)


@pytest.fixture
def set_conf(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_setting(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_setting
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
