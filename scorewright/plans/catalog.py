"""Discover runnable jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scorewright.plans import (
    audits,
    cleaning,
    costs,
    dashboards,
    exchange,
    fitting,
    loading,
    reports,
    runs,
    streams,
    work_lists,
)

JOB_MODULES = (
    runs,
    loading,
    exchange,
    cleaning,
    audits,
    reports,
    costs,
    dashboards,
    work_lists,
    fitting,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_MODULES`` that take ``(spark, data_dir)`` first."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
