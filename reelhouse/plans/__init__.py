"""Named jobs over a folder of catalog tables; each takes ``(spark, base_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the plan modules, by name."""
    from reelhouse.plans import (
        analytics,
        catalog_history,
        catalog_lists,
        catalog_reports,
        export_repair,
        recommendations,
        streams,
    )

    jobs = {}
    for module in (analytics, catalog_history, catalog_lists, catalog_reports, export_repair, recommendations, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs
