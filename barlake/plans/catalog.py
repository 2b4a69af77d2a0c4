"""Discover the built-in jobs and index them by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingestion",
    "lake",
    "bars",
    "universe",
    "fundamentals",
    "quality",
    "strategies",
    "patterns",
    "market",
    "models",
    "streams",
)


def discover_jobs(area: str) -> dict[str, Job]:
    """Return the public functions defined in a job module, keyed by name."""
    module = importlib.import_module(f"{__package__}.{area}")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in discover_jobs(area).items()}
