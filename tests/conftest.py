"""Shared fixtures: one local Spark session per test run and the folders of the test tables."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

import pytest

from quaycast.session import build_session

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    # Work tables of this test run stay apart from any earlier run, so models are trained afresh.
    session.conf.set("spark.quaycast.run", f"test-{uuid.uuid4().hex[:12]}")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
