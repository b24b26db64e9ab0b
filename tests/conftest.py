"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``;
the small copy with nulls, repeated rows and repeated keys sits beside them as
``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from brewlens.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_root(name: str) -> str:
    """``sf0.001`` etc. below TEST_DATA_DIR; ``odd`` is its sibling copy."""
    base = data_dir()
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(base.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="brewlens-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.driver.memory": "6g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return table_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return table_root("odd")
