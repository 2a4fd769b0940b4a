"""Shared Spark session and data folders for the tests.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
landing folders (and the small ``odd`` folder next to them).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF_SMALL = os.path.join(DATA_DIR, "sf0.001")
SF_MEDIUM = os.path.join(DATA_DIR, "sf0.01")
ODD = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd") if not os.path.isdir(os.path.join(DATA_DIR, "odd")) else os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("ghgpanel")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ghgpanel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(root / "warehouse"))
        .config("spark.ghgpanel.outputRoot", str(root / "out"))
        .config("spark.checkpoint.dir", str(root / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
