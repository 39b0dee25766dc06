"""Capture Spark task metrics for a block of code using a per-test event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Task:
    scanned: int
    fetched: int
    shuffled: int


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with each task's input, shuffle read and shuffle write row counts."""
    folder.mkdir()
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        log_uri,
        conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    tasks: list[Task] = []
    try:
        yield tasks
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "tasks").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            input_records = metrics["Input Metrics"]["Records Read"]
            shuffle_read_records = metrics["Shuffle Read Metrics"]["Total Records Read"]
            tasks.append(
                Task(
                    input_records,
                    shuffle_read_records,
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                )
            )
