"""Spark session helpers."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Plans are rendered for listeners after every stage. The default explain mode takes a tenth of planning time.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # This threshold applies to the measured size of a completed shuffle, never to an estimate.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Writing one file per month partition is slow even for little data, so spread small results across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # List ten years of monthly partitions on the driver without launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Let each task write accepted and rejected rows concurrently, avoiding a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # One full load compiles several hundred classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Let identical stages reuse a compiled class, regardless of the order in which AQE runs them.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per-session reference count of active settings_within contexts, and the original config values to restore.
_settings_lock = threading.Lock()
_holders: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    app_name: str = "fundmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings_within(
    spark: SparkSession, at_least: Mapping[str, int], at_most: Mapping[str, int]
) -> Iterator[None]:
    """Clamp settings to the given bounds (sizes in bytes), and restore them when the last thread exits the context."""
    with _settings_lock:
        original_values = _saved_settings.setdefault(spark, {})
        to_increase = {
            name: limit
            for name, limit in at_least.items()
            if _parse_byte_size(spark.conf.get(name)) < limit
        }
        to_decrease = {
            name: limit
            for name, limit in at_most.items()
            if _parse_byte_size(spark.conf.get(name)) > limit
        }
        for name, limit in (to_increase | to_decrease).items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, limit)
        _holders[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _holders[spark] -= 1
            if not _holders[spark]:
                del _holders[spark]
                for name, value in _saved_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
