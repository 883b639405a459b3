"""Registry of built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulselake.queries import (
    curation,
    health,
    loading,
    models,
    steps,
    streams,
    uploads,
    workouts,
    zones,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (loading, curation, steps, uploads, zones, health, workouts, streams, models)


def all_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
