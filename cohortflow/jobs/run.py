"""Run context passed to every job: data locations, the run date and the studio's business rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_date

from cohortflow.config import Studio
from cohortflow.functions.dates import DateRange
from cohortflow.operators.cohorts import Cohorts, Grain
from cohortflow.session import run_concurrently
from cohortflow.sources.files import Folder
from cohortflow.sources.landing import LandingZone
from cohortflow.sources.warehouse import Warehouse

HISTORY_TABLES = ("spending", "installs", "revenue", "ad_revenue")


@dataclass(frozen=True)
class Run:
    """Context for one daily run over a landing zone and a warehouse.

    With ``follows_calendar``, streams use the current date, so they can keep running past their start date.
    With ``sweeps``, the run also rescans closed delivery folders and ingests any late-arriving files.
    """

    landing: LandingZone
    warehouse_path: str
    as_of: date
    studio: Studio
    follows_calendar: bool = False
    sweeps: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.landing.spark

    @property
    def stream_day(self) -> date | Column:
        """The latest valid event date for streams. Later dates are attributed to clock skew."""
        return current_date() if self.follows_calendar else self.as_of

    @property
    def window(self) -> DateRange:
        """The lookback window of dates that this run restates."""
        return DateRange.ending(self.as_of, self.studio.look_back_days)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse, which is created on first use."""
        return Warehouse(self.spark, self.warehouse_path, daily_from=self.window.first)

    def read(self, name: str) -> DataFrame:
        """Read a table from the landing zone."""
        return self.landing.read(name)

    def progress(self, consumer: str) -> Folder:
        """Return the checkpoint folder for a consumer of landed files. ``consumer`` is its path in the warehouse."""
        return Folder(self.spark, f"{self.warehouse.path}/{consumer}/progress")

    def loaded_cohorts(self, grain: Grain) -> Cohorts:
        """Build cohorts from the current state of the warehouse's installs and revenue tables."""
        installs, revenue = (
            self.warehouse.facts(name).read() for name in ("installs", "revenue")
        )
        return Cohorts(installs, revenue, grain, self.as_of, self.studio)


def import_history(run: Run, *names: str) -> None:
    """Seed each named table from ``stored_<name>`` in the landing zone, skipping tables already written to."""

    def seed_table(name: str) -> None:
        table = run.warehouse.facts(name)
        if not table.version:
            table.append(run.read(f"stored_{name}"), regroup=False)

    run_concurrently(run.spark, *(partial(seed_table, name) for name in names))
