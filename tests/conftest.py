"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    from conveyance.session import build_session

    scratch = tempfile.mkdtemp(prefix="conveyance-tests-")
    session = build_session("local[4]", "conveyance-tests", 4,
                            {"spark.driver.memory": "4g",
                             "spark.local.dir": scratch})
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")
