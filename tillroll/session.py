"""Helpers for creating a SparkSession for the CLI and temporarily changing session config."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str,
    master: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Cluster size and master default to those of `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Clean up checkpoints once no DataFrame references them.
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Let a task write valid and quarantined rows concurrently to avoid a sort.
            "spark.sql.maxConcurrentOutputFileWriters": "4",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_configured(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` to unset session config keys for the duration of a `with` block.

    The change is visible to other threads. Use this only for settings that a query reads once, not
    for those that must stay consistent between planning and execution.
    """
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently for better cluster utilisation; return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
