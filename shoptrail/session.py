"""SparkSession creation and configuration."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROWS_PER_TASK = 500_000

SESSION_DEFAULTS = {
    # The session time zone only affects how timestamps are displayed, not query results.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every Column takes longer than planning the queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the legacy INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each micro-batch runs several queries, which would cause codegen cache evictions at the default size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "shoptrail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        # Stateful streams open a state store per partition, and the default of 200 is too many for one machine.
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Count ``rows`` and temporarily raise scan and shuffle parallelism to one task per 500,000 rows.

    Spark sizes scan tasks by compressed bytes, but the rows can be 20 times larger in a sort or hash table.
    Parquet row groups are never split, and configs already set on the session are not overridden.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(rows.count() / _ROWS_PER_TASK)
    default_parallelism = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, int(default_parallelism))
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
    }
    with default_settings(spark, settings):
        yield
