"""Test session and data folders.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01, sf0.1 and odd
table folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    from paperflow.session import build_session
    session = build_session("local[8]", "paperflow-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="paperflow-ckpt-", dir="/tmp"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return folder("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return folder("odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return folder("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return folder("sf0.1")
