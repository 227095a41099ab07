"""Spark session setup for the CLI, and concurrent execution of independent actions."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Streaming state retains every key ever seen, so it must be stored on disk, not on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Applied only to settings that the cluster or the caller has not configured.
SQL_DEFAULTS = {
    **STATE_STORE_DEFAULTS,
    # Sketches per genre and year produce a few hundred groups; above this threshold Spark falls
    # back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Lets loop iterations reuse one generated class instead of recompiling on each iteration.
    "spark.sql.codegen.useIdInClassName": "false",
}

MAX_CONCURRENT_ACTIONS = 8
PACKAGE_PARENT = Path(__file__).resolve().parents[2]


def build_session(
    app_name: str = "starword", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults.

    The master, memory and (on a cluster) shuffle partition count are left to the caller.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    defaults = dict(SQL_DEFAULTS)
    if is_single_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults to the config keys that are not already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def with_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value, restoring its previous state on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def make_importable(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode, for any working directory.

    On a cluster, the package is installed or shipped with ``--py-files``.
    """
    if is_single_machine(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            str(PACKAGE_PARENT),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after the
    others finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
