"""Marketing data loads, cohort lifetime value and spend reporting for mobile apps, on Spark."""

from cohortflow.config import Studio
from cohortflow.session import build_session

__all__ = ["Studio", "build_session"]
