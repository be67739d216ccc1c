"""Task input and shuffle metrics parsed from a Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def collect_task_metrics(
    spark: SparkSession, folder: Path, work: Callable[[], object]
) -> dict[int, list[dict]]:
    """Run ``work`` with event logging to the new directory ``folder`` and return task metrics by stage id."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        work()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()

    stages = defaultdict(list)
    with (folder / "events").open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                stages[event["Stage ID"]].append(event["Task Metrics"])
    return stages


def rows_read(spark: SparkSession, folder: Path, work: Callable[[], object]) -> int:
    """Return the number of rows that ``work`` reads from files."""
    stages = collect_task_metrics(spark, folder, work)
    return sum(
        task["Input Metrics"]["Records Read"]
        for tasks in stages.values()
        for task in tasks
    )


def shuffled(
    spark: SparkSession, folder: Path, work: Callable[[], object], unit: str = "Records"
) -> int:
    """Return the total shuffle write of ``work``, in ``Records`` or ``Bytes``."""
    stages = collect_task_metrics(spark, folder, work)
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for tasks in stages.values()
        for task in tasks
    )


def max_shuffle_read_rows(
    spark: SparkSession, folder: Path, work: Callable[[], object]
) -> int:
    """Return the maximum number of shuffle records read by any single task of ``work``."""
    stages = collect_task_metrics(spark, folder, work)
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"]
        for tasks in stages.values()
        for task in tasks
    )
