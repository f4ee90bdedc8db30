"""Shared fixtures for the Spark session and test data directories."""

import pytest
from hirelake.session import build_session
from tests import odd_tables
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.ui.showConsoleProgress": "false",
            # DST and a half-hour offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(small_folder, tmp_path_factory):
    return odd_tables.write_corrupted_tables(
        small_folder, tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_folder(small_folder, tmp_path_factory):
    return odd_tables.write_empty_tables(small_folder, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["medium_folder", "odd_folder"])
def folder(request):
    """Parametrize a test over the regular and corrupted data directories."""
    return request.getfixturevalue(request.param)
