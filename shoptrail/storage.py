"""Utilities for Hadoop-compatible file systems, and scratch space shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

# The scratch directory of each DataFrame returned by `materialize`; `release` deletes only these.
_materialized_paths: WeakKeyDictionary[DataFrame, ManagedPath] = WeakKeyDictionary()
_materialization_trackers: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "watchers", default=()
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory ``path`` contains the success marker of a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a string written by :func:`write_text_file`, or return ``None`` if the file does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readUTF()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file without running a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.writeUTF(text)


class ManagedPath:
    """A file or directory created by this module in the current run, which the caller may therefore delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def remove(self) -> None:
        """Delete the path recursively and permanently."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def write_once(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> ManagedPath | None:
    """Write ``rows`` as Parquet unless an earlier attempt completed, making retries idempotent.

    Returns the directory if this call wrote it. Any other content at ``path`` is not owned by this run, so instead
    of being deleted it is moved to a sibling path prefixed with ``_unfinished``, which readers ignore.
    """
    spark = rows.sparkSession
    if is_write_complete(spark, path):
        return None
    if exists(spark, path):
        _move(spark, path, _hidden_sibling_path(spark, path, "unfinished"))
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**(options or {})).parquet(path)
    return ManagedPath(spark, path)


def _hidden_sibling_path(spark: SparkSession, path: str, label: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return f"{fs.makeQualified(hadoop_path).getParent()}/_{label}-{uuid.uuid4().hex}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_if_absent(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet to a staging directory, then rename it to ``path``. Do nothing if ``path`` exists."""
    spark = rows.sparkSession
    if exists(spark, path):
        return
    staging_dir = _hidden_sibling_path(spark, path, "staging")
    try:
        rows.write.parquet(staging_dir)
        _move(spark, staging_dir, path)
    finally:
        ManagedPath(spark, staging_dir).remove()


def append_files(rows: DataFrame, path: str) -> list[ManagedPath]:
    """Append ``rows`` to a Parquet directory that may have concurrent writers, and return the new files.

    Spark's built-in append stages all writers in one subdirectory, where they clobber each other's output, and
    leaves an empty file behind when there are no rows. Here each call uses its own staging directory.
    """
    spark = rows.sparkSession
    observation = Observation()
    staging_dir = f"{path}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_staging_path = _resolve_hadoop_path(spark, staging_dir)
    try:
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(staging_dir)
        if not observation.get["rows"]:
            return []
        file_names = [
            name
            for name in list_directory(spark, staging_dir)
            if name.endswith(".parquet")
        ]
        for name in file_names:
            _move(spark, f"{staging_dir}/{name}", f"{path}/{name}")
        return [ManagedPath(spark, f"{path}/{name}") for name in file_names]
    finally:
        fs.delete(hadoop_staging_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits.

    It is created under ``spark.checkpoint.dir``. Only a local session may leave that setting
    unset, in which case the system temporary directory is used.
    """
    path = f"{_get_scratch_root(spark)}/shoptrail-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch space and return a DataFrame that reads the result.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics for choosing between a broadcast and a shuffle join.
    ``options`` are passed to the Parquet writer.
    """
    scratch_dir = create_scratch_dir(rows.sparkSession, label)
    rows.write.options(**(options or {})).parquet(f"{scratch_dir}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{scratch_dir}/rows"
    )
    _materialized_paths[materialized_df] = ManagedPath(rows.sparkSession, scratch_dir)
    for tracked_dfs in _materialization_trackers.get():
        tracked_dfs.append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame,
    label: str,
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label, options), observation.get


@contextmanager
def tables_made() -> Iterator[list[DataFrame]]:
    """Track the DataFrames that this thread materializes within the block, so they can be released after use."""
    tracked_dfs: list[DataFrame] = []
    token = _materialization_trackers.set(
        (*_materialization_trackers.get(), tracked_dfs)
    )
    try:
        yield tracked_dfs
    finally:
        _materialization_trackers.reset(token)


def release(*dfs: DataFrame) -> None:
    """Delete the scratch data of materialized DataFrames that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _materialized_paths.pop(df, None):
            scratch_dir.remove()
