"""Settings for the named queries, read from the Spark session config."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from cohortflow.config import Studio
from cohortflow.jobs.run import Run
from cohortflow.operators.cohorts import Cohorts, Grain
from cohortflow.session import new_scratch_path
from cohortflow.sources.database import Database
from cohortflow.sources.landing import LandingZone

AS_OF_CONF = "spark.cohortflow.asOf"
STUDIO_CONF = "spark.cohortflow.studio"
WAREHOUSE_CONF = "spark.cohortflow.warehouse"
JDBC_URL_CONF = "spark.cohortflow.jdbcUrl"

# End date of the sample studio's data.
SAMPLE_AS_OF = "2017-03-01"


def open_run(spark: SparkSession, data_dir: str) -> Run:
    """Create a run over the tables in ``data_dir``. The warehouse defaults to a new path in the shared directory."""
    return Run(
        landing=LandingZone(spark, data_dir),
        warehouse_path=spark.conf.get(WAREHOUSE_CONF, None)
        or new_scratch_path(spark, "warehouse"),
        as_of=date.fromisoformat(spark.conf.get(AS_OF_CONF, SAMPLE_AS_OF)),
        studio=Studio.load(spark.conf.get(STUDIO_CONF, None)),
    )


def open_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a new in-process database in local mode."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    return Database(url) if url else Database.in_process(spark)


def read_stored_cohorts(run: Run, grain: Grain) -> Cohorts:
    """Build cohorts from the stored input tables, before any load is applied."""
    return Cohorts(
        run.read("stored_installs"),
        run.read("stored_revenue"),
        grain,
        run.as_of,
        run.studio,
    )
