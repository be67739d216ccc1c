"""Persistent, append-only user blacklist."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import storage
from shoptrail.schemas import cast_to_schema, to_ddl, create_empty_df

_SCHEMA = {"user_id": "string", "banned_at": "timestamp", "carried_over": "boolean"}


class Blacklist:
    """A blacklist stored as a directory of Parquet files that multiple jobs can share.

    Any writer can ban users by adding a file with a ``user_id`` column. Every read refreshes the file listing,
    so a running job picks up new bans in its next micro-batch. The optional ``banned_at`` is the arrival time
    up to which a user's clicks still count; if it is null, all of their unprocessed clicks are dropped.

    Each writer compacts its own files after every ``merge_after`` new files. Superseded files are not deleted
    until the next compaction, so a concurrent reader that misses one still finds its rows in the compacted output.
    """

    def __init__(self, spark: SparkSession, path: str, merge_after: int = 32) -> None:
        self._spark = spark
        self.path = path
        self._merge_after = merge_after
        self._added: list[storage.ManagedPath] = []
        self._merged: list[storage.ManagedPath] = []
        self._superseded: list[storage.ManagedPath] = []
        self._lock = Lock()

    def entries(self) -> DataFrame:
        """Return the raw rows, which may have duplicates from different writers but suffice for an anti join."""
        if not storage.exists(self._spark, self.path):
            return create_empty_df(self._spark, _SCHEMA)
        return (
            self._spark.read.schema(to_ddl(_SCHEMA))
            .option("ignoreMissingFiles", True)
            .parquet(self.path)
        )

    def members(self) -> DataFrame:
        """Return one row per blacklisted user, with ``user_id``, ``banned_at`` and ``carried_over``."""
        return _deduplicate_bans(self.entries())

    def add(self, users_df: DataFrame) -> None:
        """Append the users that are not already blacklisted. This operation is idempotent."""
        candidates_df = users_df.withColumns(
            {name: F.lit(None) for name in _SCHEMA if name not in users_df.columns}
        )
        new_bans_df = _deduplicate_bans(cast_to_schema(candidates_df, _SCHEMA)).join(
            self.entries(), "user_id", "left_anti"
        )
        new_files = storage.append_files(new_bans_df, self.path)
        with self._lock:
            self._added += new_files
            if len(self._added) >= self._merge_after:
                self._merge_own_files()

    def _merge_own_files(self) -> None:
        active_files = self._merged + self._added
        entries_df = self._spark.read.schema(to_ddl(_SCHEMA)).parquet(
            *(file.path for file in active_files)
        )
        compacted_files = storage.append_files(entries_df.hint("rebalance"), self.path)
        for file in self._superseded:
            file.remove()
        self._added, self._merged, self._superseded = [], compacted_files, active_files

    def carry_over(self, users_df: DataFrame) -> None:
        """Seed the blacklist with previously banned users, flagged as ``carried_over``."""
        self.add(users_df.selectExpr("user_id", "true as carried_over"))


def _deduplicate_bans(entries_df: DataFrame) -> DataFrame:
    """Deduplicate entries by user, keeping the strictest ``banned_at``: null if any is null, else the earliest."""
    return entries_df.groupBy("user_id").agg(
        F.expr("if(count(banned_at) = count(*), min(banned_at), null) as banned_at"),
        F.expr("count_if(carried_over) > 0 as carried_over"),
    )
