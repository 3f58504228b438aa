"""Shared fixtures: one local Spark session and the folders of landed test tables."""

from __future__ import annotations

import os

import pytest

from qaflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app="qaflow-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy beside them)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
