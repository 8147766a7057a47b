"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Results never depend on these settings; they only affect speed and memory.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Let adaptive query execution split skewed join partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid a sort when writing tables partitioned by wave.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Keep the sketches for a few thousand expense items from falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs run many short queries, so keep plan construction and codegen overhead low.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings needed to write survey tables, including in externally created sessions.
WIDE_ROW_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": SETTINGS[
        "spark.sql.maxConcurrentOutputFileWriters"
    ],
    # The JVM won't JIT-compile methods above this size, so skip whole-stage codegen for very wide stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS`. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("rollcall").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned_for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Apply any `WIDE_ROW_SETTINGS` not already set, and unset them when the last thread exits the context."""
    with _settings_lock:
        names = [
            name
            for name in WIDE_ROW_SETTINGS
            if _setting_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in names:
            spark.conf.set(name, WIDE_ROW_SETTINGS[name])
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for name in names:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` on all items concurrently, so that a small table doesn't leave the cluster idle."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def together(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in argument order."""
    return list(run_concurrently(spark, lambda job: job(), jobs).values())
