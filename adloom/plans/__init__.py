"""Runnable jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Pass ``schema:NAME`` instead of a directory to read the input tables from that catalog schema.
Jobs that save tables also take ``schema_name``. If it is omitted, they create a new schema under
the cluster's shared directory. Each job module has a ``*_sql`` module with a DuckDB SQL reference
implementation, written for clarity rather than scale, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from adloom.plans import (
    attribution,
    audience,
    datasets,
    facts,
    history,
    kpis,
    learning,
    recipients,
    shares,
)

_MODULES = (
    datasets,
    facts,
    kpis,
    shares,
    recipients,
    history,
    attribution,
    audience,
    learning,
)


def collect_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs keyed by name. Every public function defined in ``modules`` is a job."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__
        if not name.startswith("_")
    }


JOBS = collect_jobs(*_MODULES)
