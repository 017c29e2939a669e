"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from duelboard.session import OUTPUT_DIR_CONF, apply_recommended_conf

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A dataset folder under TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd' (a small
    copy with NULLs, repeated rows and repeated keys); skips the test when it is absent."""
    path = os.path.join(DATA_ROOT, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test data folder {name}")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("duelboard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    # a test session has no cluster folder configured: give it its own
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set(OUTPUT_DIR_CONF, str(tmp_path_factory.mktemp("output")))
    yield session
    session.stop()
