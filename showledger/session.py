"""Spark session configuration for the warehouse, and helpers for running independent actions concurrently.

Jobs accept any session. Their results do not depend on the session time zone or ANSI mode.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from graphlib import TopologicalSorter
from threading import Semaphore
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression takes longer than planning most reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports share most of their stages, so cache all generated code and use stable class names to allow reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

LOCAL_SETTINGS = {
    # Listing a year of daily partitions on local disk is faster than launching a Spark job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # With a class loader per session, every stream restart recompiles all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_PARALLEL_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the warehouse's settings. If `master` is omitted, spark-submit provides it."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("showledger").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with `settings` overridden, so a job can change its config without affecting other jobs."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action per item in a thread pool, so small jobs can use capacity that large jobs leave idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_with_dependencies(
    spark: SparkSession,
    action: Callable[[Item], object],
    dependencies: Mapping[Item, Collection[Item]],
) -> None:
    """Like `run_in_parallel`, but each item waits for its `dependencies` and is skipped if any of them fails."""
    futures: dict[Item, Future] = {}
    semaphore = Semaphore(MAX_PARALLEL_ACTIONS)

    def run_when_ready(item: Item) -> None:
        for dependency in dependencies[item]:
            futures[dependency].result()
        with semaphore:
            action(item)

    with ThreadPoolExecutor(max(len(dependencies), 1)) as pool:
        for item in TopologicalSorter(dependencies).static_order():
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), item
            )
        for future in futures.values():
            future.result()
