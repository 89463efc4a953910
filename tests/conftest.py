from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lexitide.session import RECOMMENDED_CONF

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("lexitide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexitide-test-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return DATA_ROOT


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="lexitide-test-", dir="/tmp")
