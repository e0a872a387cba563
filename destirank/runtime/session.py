"""SparkSession setup for the CLI and helpers for running concurrent jobs in one session."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that are fixed when Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Enlarge the codegen cache because jobs reuse the same plans across folds, batches and models.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # These two features target shared, interactive sessions and slow down plan building and compilation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that the cluster configuration or the command line can override.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Event logs compress to a few bytes per row, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Most aggregations here have a group per user, far more than the first-level hash map holds.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Split skewed join keys when a lookup table is too large to broadcast, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

MAX_CONCURRENT_JOBS = 12
_SETTINGS_LOCK = threading.Lock()


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the `settings` that are not already configured and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults, overridden by `settings`. The library also accepts other sessions."""
    builder = SparkSession.builder.appName("destirank").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, SQL_DEFAULTS)
    return spark


@contextmanager
def temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the `settings` that are not already configured and unset them on exit."""
    with _SETTINGS_LOCK:
        applied_keys = apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run an independent Spark action per item concurrently, so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run `actions` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
