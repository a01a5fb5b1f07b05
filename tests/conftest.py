"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from knotwork import local_session


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="knotwork-tests-")
    session = local_session(cores=8, shuffle_partitions=8, app_name="knotwork-tests", checkpoint_dir=shared)
    yield session
    session.stop()


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
