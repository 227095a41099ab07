"""Helpers for measuring Spark shuffle and scan metrics from the event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

NUM_RATINGS = 40_000


class IOMetrics(NamedTuple):
    rows: int
    most_read_by_a_task: int
    bytes: int
    rows_scanned: int


def measure_io(spark: SparkSession, action: Callable[[], object]) -> IOMetrics:
    spark_context, jvm = spark._jsc.sc(), spark._jvm
    conf = spark_context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            action()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open(encoding="utf-8") as lines:
            tasks = [
                json.loads(line)["Task Metrics"]
                for line in lines
                if '"Task Metrics"' in line
            ]
    return IOMetrics(
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks),
        sum(task["Input Metrics"]["Records Read"] for task in tasks),
    )


def create_uniform_ratings(spark: SparkSession) -> DataFrame:
    """Generate synthetic ratings in which each user rates 20 of 101 movies."""
    return spark.range(0, NUM_RATINGS, numPartitions=4).selectExpr(
        "id div 20 AS user_id", "id * 7 % 101 AS movie_id", "(id % 9 + 2) / 2 AS rating"
    )
