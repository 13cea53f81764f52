"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import os

import pytest

from eventide.session import build_session


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("eventide-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    """The smallest scale of the shared test tables."""
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01_dir():
    return os.path.join(tables_root(), "sf0.01")
