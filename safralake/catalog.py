"""Registry of runnable jobs."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("safralake.plans", "safralake.streaming")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, source)`` as a job, keyed by its name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
