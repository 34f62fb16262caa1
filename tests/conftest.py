"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from faretide.jobs.fact import FactTable
from faretide.schemas import TABLE_SCHEMAS
from faretide.sources.scratch import CHECKPOINT_DIR_CONF_KEY
from tests import awkward_data

settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")

# The tests run thousands of tiny queries, so setup overhead dominates the runtime.
FAST_TEST_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, so time zone dependence shows up as an incorrect hour."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config(map=FAST_TEST_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_CONF_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample_dir(spark, tmp_path_factory) -> str:
    """Return a directory with a small six-week sample dataset and its fact table."""
    data_dir = tmp_path_factory.mktemp("sample")
    for table in TABLE_SCHEMAS:
        source = Path(os.environ["TEST_DATA_DIR"], "sf0.01", f"{table}.parquet")
        (shutil.copytree if source.is_dir() else shutil.copyfile)(
            source, data_dir / source.name
        )
    FactTable(spark, str(data_dir)).build_from(str(data_dir))
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory with a small edge-case dataset (ties, nulls, hot keys, invalid values) and its fact table."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(data_dir)
    FactTable(spark, str(data_dir)).build_from(str(data_dir))
    return str(data_dir)
