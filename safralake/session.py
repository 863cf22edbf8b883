"""Spark session setup and helpers for running independent Spark actions concurrently."""

import sys
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow rows that fan out, or that each open a directory, cost far more than their size implies.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The larger jobs generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds artifacts, and a per-session class loader slows down every stage compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the full plan description after each stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for each expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("safralake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_together(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps one action's straggler tasks with work from the others. All actions run to
    completion before the first failure, if any, is raised.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(thread_targets) or 1) as pool:
        futures = [pool.submit(action) for action in thread_targets]
    return [future.result() for future in futures]


def run_once(action: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize ``action`` across threads: the first caller runs it while the others block."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> Any:
        with lock:
            return cached_action()

    return get_result


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
