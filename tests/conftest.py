"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tempolake.lake import Lake
from tempolake.session import build_session
from tests import odd_tables

# Test jobs are too short to benefit from the JVM's optimizing compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow one retry per task, so a task can recover as it would after executor loss.
        "local[*, 2]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={spark_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            # Use a time zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def at_scale(spark):
    """A session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def any_session(request):
    """Run a test both with and without automatic broadcast joins."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Source data directories: two sample datasets, one with edge cases, and one with empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    small_dir = data_dir / "sf0.001"
    return {
        "small": str(small_dir),
        "medium": str(data_dir / "sf0.01"),
        "odd": odd_tables.write(
            tmp_path_factory.mktemp("odd"), small_dir, odd_tables.rows()
        ),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), small_dir, {}),
    }
