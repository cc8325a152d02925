"""Shared fixtures: one local session for the whole test run."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from linkrank.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "linkrank-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a fresh temporary folder stands in for
        # the cluster's shared checkpoint storage.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-ckpt-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for files one test writes."""
    return tempfile.mkdtemp(prefix="linkrank-test-")


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ["TEST_DATA_DIR"]
    return root


def ts(text: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
