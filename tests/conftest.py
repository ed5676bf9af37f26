"""Shared fixtures: one local session for the whole run and the test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``); it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from flowscope.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="flowscope-tests-")
    session = build_session("flowscope-tests", master="local[8]", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": f"{scratch}/checkpoints",
                               "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch_dir(spark) -> str:
    """A new folder under the session's checkpoint root for one test."""
    from flowscope.session import work_folder
    return work_folder(spark, "test")
