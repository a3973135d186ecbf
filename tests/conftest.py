import os
from contextlib import contextmanager

import pytest

from riskloom import settings
from riskloom.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--full-training",
        action="store_true",
        help="train the tree models and grids at their full size",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--full-training"):
        for item in items:
            if item.get_closest_marker("full_training"):
                item.add_marker(
                    pytest.mark.skip(reason="takes minutes; run with --full-training")
                )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "riskloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@contextmanager
def _session_settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, str(value))
    yield
    for key in values:
        spark.conf.unset(key)


@pytest.fixture
def tight_limits(spark):
    """Lower the size limits so small inputs exercise the large-table code paths: slicing, blocking and shuffle joins."""
    limits = {
        settings.TASK_ROWS.key: 24,
        settings.BLOCK_POINTS.key: 40,
        settings.BROADCAST_BYTES.key: 4_000,
    }
    with _session_settings(
        spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
