"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans import (
    advertising,
    app_events,
    attribution,
    audits,
    ingest,
    lifetime_value,
    loads,
    predictions,
    steps,
    streams,
)

_PLAN_MODULES = (
    loads,
    ingest,
    lifetime_value,
    advertising,
    app_events,
    attribution,
    audits,
    streams,
    predictions,
    steps,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
