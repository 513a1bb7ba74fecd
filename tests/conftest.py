from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from cohortflow import Studio, build_session
from cohortflow.jobs.run import Run
from cohortflow.sources.landing import LandingZone
from tests.support import TODAY, connect_duckdb


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("cohortflow-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def studio() -> Studio:
    return Studio.load()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory. Set TEST_SAMPLE to use another subdirectory of TEST_DATA_DIR."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SAMPLE", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(sample_dir: str) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(sample_dir)


@pytest.fixture
def landing_dir(tmp_path: Path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def run(spark: SparkSession, studio: Studio, landing_dir: Path, tmp_path: Path) -> Run:
    """Create a run with an empty landing directory and a new warehouse."""
    return Run(
        LandingZone(spark, str(landing_dir), files_per_batch=1),
        str(tmp_path / "warehouse"),
        TODAY,
        studio,
    )
