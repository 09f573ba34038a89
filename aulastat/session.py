"""SparkSession setup for the CLI, and configuration helpers that work with any session."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash joins to sort-merge joins when every partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative and streaming jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CATALOGUE_SIZE_SETTING = "spark.aulastat.catalogueSize"
HOT_KEY_ROWS_SETTING = "spark.aulastat.hotKeyRows"
TASK_ROWS_SETTING = "spark.aulastat.taskRows"
CONCURRENT_ACTIONS = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("aulastat")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run `action` on each item in a thread pool so small stages do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's automatic broadcast join threshold in bytes."""
    return _bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def catalogue_limit(spark: SparkSession) -> int:
    """Return the maximum on-disk size in bytes for broadcasting a lookup table, such as places."""
    return _bytes(spark.conf.get(CATALOGUE_SIZE_SETTING, "32m"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a hot key across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, "50000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target maximum number of rows per sort or aggregation task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "500000"))


def _bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
