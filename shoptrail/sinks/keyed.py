"""Keyed serving tables on plain Parquet, with exactly-once updates from micro-batches.

Structured Streaming may pass the same batch to ``foreachBatch`` twice. To keep writes idempotent, each batch
writes its changes to its own directory, which is immutable once complete, and readers merge the directories
with an aggregation (merge-on-read). Write cost scales with the size of the batch, not of the table.

To keep reads fast, every ``fan_in`` directories of one level are compacted into a directory of the next:
``level-1/3`` covers batches 48 to 63. Readers prefer the higher level. After a grace period for in-flight reads,
the writer deletes the superseded directories that it wrote itself; those left by an earlier run must be expired
by a retention policy. Each table is tied to one stream checkpoint, whose batch ids count up from 0.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import storage
from shoptrail.operators.aggregates import aggregate_for_skew_join
from shoptrail.schemas import Schema, cast_to_schema, to_ddl, create_empty_df

logger = logging.getLogger(__name__)

CLICK_COUNT_SCHEMA: Schema = {"click_count": "bigint"}
_LEVEL_PREFIX = "level-"
_BUCKET_COLUMN = "_bucket"
_LOOKUP_RANGES = 64
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}


def string_key_schema(*names: str) -> Schema:
    """Build a schema in which every key column is a string."""
    return dict.fromkeys(names, "string")


@dataclass(frozen=True)
class TableLayout:
    """Sort order and compaction settings for a table's files.

    Files are sorted by the ``period`` key, such as a day or an hour, and then by a hash of the ``lookup`` keys.
    A lookup by those keys therefore scans only the requested periods, reading one small page per key and file.
    A directory superseded by compaction is deleted ``grace_batches`` batches later.
    ``disjoint_seed`` declares that no batch writes a key present in the seed, so the seed alone requires no merge.
    """

    lookup: Sequence[str] = ()
    period: str = "day"
    fan_in: int = 16
    grace_batches: int = 120
    disjoint_seed: bool = False

    def bucket(self) -> Column:
        """Return the hash used to sort rows within a period."""
        return F.hash(*self.lookup) if self.lookup else F.lit(0)


class KeyedTable(ABC):
    """A table with one row per key. Subclasses define how rows with the same key are merged."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Schema,
        values: Schema,
        layout: TableLayout,
    ) -> None:
        if layout.fan_in < 2 or layout.grace_batches < 1:
            raise ValueError("fan_in must be at least 2, and grace_batches at least 1")
        self._spark = spark
        self.path = path
        self.keys = list(keys)
        self.values = list(values)
        self._schema = {**keys, **values}
        self._layout = layout
        self._axes = [layout.period] * (layout.period in keys) + [
            _BUCKET_COLUMN
        ] * bool(layout.lookup)
        self._written: dict[str, storage.ManagedPath] = {}
        self._covered: deque[tuple[int, storage.ManagedPath]] = deque()

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge stored rows into one row per key."""

    @abstractmethod
    def _prepare(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Convert a batch's changes to the storage schema, with one row per key."""

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial contents, which precede the first batch. Later calls are no-ops."""
        self._store(self._prepare(df, -1), self._seed_folder())

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch's changes, unless that batch has already been applied."""
        _, next_batch_id = self._batch_folders(before=batch_id)
        if next_batch_id != batch_id:
            raise ValueError(
                f"{self.path} expects batch {next_batch_id}, not {batch_id}"
            )
        if storage.is_write_complete(self._spark, self._folder(0, batch_id)):
            logger.warning(
                "%s has had batch %d before, and keeps what it stored then",
                self.path,
                batch_id,
            )
            # Spark commits streaming state only when the batch is evaluated, so a replayed batch cannot be skipped.
            changes_df.write.format("noop").mode("append").save()
        else:
            self._store(self._prepare(changes_df, batch_id), self._folder(0, batch_id))
        self._compact(batch_id)

    def _compact(self, batch_id: int) -> None:
        level, num_completed, fan_in = 0, batch_id + 1, self._layout.fan_in
        while num_completed % fan_in == 0:
            input_paths = [
                self._folder(level, index)
                for index in range(num_completed - fan_in, num_completed)
            ]
            level, num_completed = level + 1, num_completed // fan_in
            self._store(
                self._merge(self._load(input_paths)),
                self._folder(level, num_completed - 1),
            )
            self._covered += (
                (batch_id, self._written.pop(path))
                for path in input_paths
                if path in self._written
            )
        while (
            self._covered
            and self._covered[0][0] <= batch_id - self._layout.grace_batches
        ):
            self._covered.popleft()[1].remove()

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch. Unlike the batch's input, these are stable across replays."""
        return self._load([self._folder(0, batch_id)])

    def read(
        self, keys_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot from just before the batch id ``before``.

        ``keys_df`` holds a subset of the key columns and restricts the result to rows with matching
        values. This is cheaper than joining afterwards.
        """
        paths, _ = self._batch_folders(before)
        if storage.is_write_complete(self._spark, self._seed_folder()):
            if self._layout.disjoint_seed and len(paths) == 1:
                return self._load([*paths, self._seed_folder()], keys_df)
            paths.append(self._seed_folder())
        df = self._load(paths, keys_df)
        return self._merge(df) if len(paths) > 1 else df

    def touched(
        self, batch_id: int, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows, as of a batch, that match its changes on ``join_keys`` (all keys by default)."""
        changes_df = self.changes(batch_id)
        if batch_id == 0 and not storage.is_write_complete(
            self._spark, self._seed_folder()
        ):
            # The changes are the whole table, so skip the join for a potentially large first batch.
            return changes_df
        return self.read(
            changes_df.select(*(join_keys or self.keys)), before=batch_id + 1
        )

    def _seed_folder(self) -> str:
        return f"{self.path}/seed"

    def _folder(self, level: int, index: int) -> str:
        return f"{self.path}/{_LEVEL_PREFIX}{level}/{index}"

    def _batch_folders(self, before: int | None) -> tuple[list[str], int]:
        """Return the fewest complete directories covering the batches from 0 on, and the first uncovered batch id."""
        names = storage.list_directory(self._spark, self.path)
        levels = [
            int(name.removeprefix(_LEVEL_PREFIX))
            for name in names
            if name.startswith(_LEVEL_PREFIX)
        ]
        paths, next_batch_id = [], 0
        for level in sorted(levels, reverse=True):
            batches_per_dir = self._layout.fan_in**level
            while before is None or next_batch_id + batches_per_dir <= before:
                path = self._folder(level, next_batch_id // batches_per_dir)
                if not storage.is_write_complete(self._spark, path):
                    break
                paths.append(path)
                next_batch_id += batches_per_dir
        return paths, next_batch_id

    def _load(
        self, paths: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, self._schema)
        df = self._spark.read.schema(
            to_ddl({**self._schema, _BUCKET_COLUMN: "int"})
        ).parquet(*paths)
        if keys_df is not None:
            lookup_df = cast_to_schema(
                keys_df, {name: self._schema[name] for name in keys_df.columns}
            )
            distinct_keys_df = aggregate_for_skew_join(
                lookup_df, lookup_df.columns, F.count("*")
            )
            df = df.filter(self._around(lookup_df)).join(
                distinct_keys_df, lookup_df.columns, "left_semi"
            )
        return df.select(*self._schema)

    def _around(self, lookup_df: DataFrame) -> str:
        """Build a predicate that covers all lookup keys with a bounded number of ranges.

        The bounds are inlined because Parquet predicate pushdown works only with literals.
        """
        available_cols = {
            *lookup_df.columns,
            *[_BUCKET_COLUMN] * set(self._layout.lookup).issubset(lookup_df.columns),
        }
        sort_cols = [col for col in self._axes if col in available_cols]
        if not sort_cols:
            return "true"
        bucketed_df = lookup_df.dropna().withColumn(
            _BUCKET_COLUMN,
            self._layout.bucket() if _BUCKET_COLUMN in sort_cols else F.lit(0),
        )
        bounds_df = bucketed_df.groupBy(
            F.floor(F.col(_BUCKET_COLUMN) / (2**32 // _LOOKUP_RANGES))
        ).agg(*(F.array(F.min(col), F.max(col)).alias(col) for col in sort_cols))
        range_predicates = (
            " and ".join(
                f"{col} >= {bounds[col][0]!r} and {col} <= {bounds[col][1]!r}"
                for col in sort_cols
            )
            for bounds in bounds_df.collect()
        )
        return " or ".join(range_predicates) or "false"

    def _store(self, df: DataFrame, path: str) -> None:
        if self._layout.lookup:
            df = df.withColumn(_BUCKET_COLUMN, self._layout.bucket())
        sorted_df = df.sortWithinPartitions(*self._axes, *self.keys)
        if written_path := storage.write_once(
            sorted_df, path, _SMALL_PAGE_OPTIONS if self._layout.lookup else None
        ):
            self._written[path] = written_path


class AppendTable(KeyedTable):
    """An append-only table whose records each have a unique ``record_id``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        layout: TableLayout = TableLayout(),
    ) -> None:
        super().__init__(
            spark, path, {"record_id": schema["record_id"]}, schema, layout
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _prepare(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        return cast_to_schema(changes_df, self._schema)


class CounterTable(KeyedTable):
    """A table of running aggregates. Values are summed unless ``combine`` maps a column to another SQL aggregate."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Schema,
        values: Schema = CLICK_COUNT_SCHEMA,
        combine: Mapping[str, str] | None = None,
        layout: TableLayout = TableLayout(),
    ) -> None:
        super().__init__(spark, path, keys, values, layout)
        self._combine = {**dict.fromkeys(values, "sum"), **(combine or {})}

    def _merge(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}({name}) as {name}")
            for name, agg_func in self._combine.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _prepare(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        return self._merge(cast_to_schema(changes_df, self._schema))


class UpsertTable(KeyedTable):
    """A table whose rows are upserted by key. Each stored row also records the ``batch_id`` that wrote it.

    The row with the highest ``version`` columns is kept, with ties broken by the latest batch. Without a
    version, a batch must contain at most one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Schema,
        values: Schema,
        version: Sequence[str] = (),
        layout: TableLayout = TableLayout(),
    ) -> None:
        super().__init__(spark, path, keys, {**values, "batch_id": "bigint"}, layout)
        self._version = list(version)

    def current(self) -> DataFrame:
        """Read the current table without the ``batch_id`` column."""
        return self.read().drop("batch_id")

    def _merge(self, df: DataFrame) -> DataFrame:
        latest_values = F.max_by(
            F.struct(*self.values), F.struct(*self._version, "batch_id")
        )
        return (
            df.groupBy(*self.keys)
            .agg(latest_values.alias("winner"))
            .select(*self.keys, "winner.*")
        )

    def _prepare(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        df = cast_to_schema(
            changes_df.withColumn("batch_id", F.lit(batch_id)), self._schema
        )
        return self._merge(df) if self._version else df
