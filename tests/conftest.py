"""Shared fixtures for the Spark session and source data directories."""

import os

import pytest

from chalkline.session import build_session
from tests.messy import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler; its overhead outweighs the gain on small queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session's time zone, so the tests avoid UTC.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_source_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the directory of a dataset with a few schools."""
    return get_source_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of a dataset with about 80 schools."""
    return get_source_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory):
    """Write a copy of the small dataset with nulls, duplicates, hot keys and edge-case names."""
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(small_dir, output_dir)
    return str(output_dir)
