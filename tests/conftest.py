"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from hypothesis import Phase, settings

from moodtide.session import CHECKPOINT_DIR_KEY, build_session
from tests import odd_data, support

# Each example is a Spark job over many values, so a few are enough, and shrinking one would take minutes.
settings.register_profile(
    "spark", max_examples=10, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return support.write_inputs(tmp_path_factory.mktemp("odd"), **odd_data.TABLES)


@pytest.fixture
def make_inputs(spark, tmp_path_factory):
    """Return a factory that writes the edge-case tables to a data directory, with optional per-table overrides."""
    return lambda **overrides: support.write_inputs(
        tmp_path_factory.mktemp("inputs"), **odd_data.TABLES | overrides
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins, since a production article table is too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
