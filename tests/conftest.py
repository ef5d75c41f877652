"""Shared fixture: one local Spark session for the whole run."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

import helpers  # sets the process clock to UTC


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pagepulse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pagepulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "work"))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


