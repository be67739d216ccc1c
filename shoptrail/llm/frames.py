"""Skew-resistant DataFrame utilities that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.aggregates import salted_join
from shoptrail.session import default_settings, get_shuffle_partitions
from shoptrail.storage import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Small row groups keep reader memory low and let a single file be split across several read tasks.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SAMPLES_PER_RANGE = 64


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label, _PARQUET_WRITE_OPTIONS)


def wrap_with_row_ids(
    df: DataFrame, label: str, **derived_columns: Column
) -> DataFrame:
    """Materialize each row as an ``input`` struct, with a unique ``row`` ID and the ``derived_columns``.

    The ID distinguishes duplicate rows and is stable across task retries. The struct prevents name
    collisions between the caller's columns and an operator's internal columns.
    """
    aliased_columns = (column.alias(name) for name, column in derived_columns.items())
    wrapped_df = df.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct("*").alias("input"),
        *aliased_columns,
    )
    return store(wrapped_df, label)


def unwrap_rows(wrapped_df: DataFrame, *added_columns: str) -> DataFrame:
    """Select the columns wrapped by :func:`wrap_with_row_ids`, followed by ``added_columns``.

    An added column replaces any input column with the same name.
    """
    input_columns = [
        name
        for name in wrapped_df.schema["input"].dataType.names
        if name.lower() not in added_columns
    ]
    return wrapped_df.select(
        *(F.col("input")[name].alias(name) for name in input_columns), *added_columns
    )


def sanitize_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, treating null as an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_digest(column: str = "text") -> Column:
    """Return a 128-bit hash for grouping identical texts, treating null as an empty string."""
    return F.unhex(
        F.substring(
            F.sha2(F.coalesce(F.col(column).cast("string"), F.lit("")), 256), 1, 32
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a higher-order function."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, which is empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def bisect_right_column(column: str, boundaries: Sequence[int]) -> Column:
    """Count the ascending integer ``boundaries`` that are less than or equal to ``column``, using binary search."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({column} >= {int(boundaries[mid])}, {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    return F.expr(build_search_sql(0, len(boundaries)))


def with_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], **amounts: Column
) -> DataFrame:
    """Add a column for each entry in ``amounts`` with its sum over all preceding rows.

    ``order_by`` must define a total order. The rows are split into range partitions of roughly equal size,
    and each is summed by a separate task. Only one subtotal per shuffle partition is gathered into a single
    task, which also bounds the broadcast size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = store(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    preceding_ranges = (
        Window.partitionBy(F.lit(0))
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(amount).alias(f"_{name}") for name, amount in amounts.items()))
        .withColumns(
            {
                f"_{name}": F.zeroifnull(F.sum(f"_{name}").over(preceding_ranges))
                for name in amounts
            }
        )
    )
    running_totals = {
        name: F.col(f"_{name}") + F.zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_range").repartitionById(
        num_partitions, "_range"
    )
    return joined_df.withColumns(running_totals).drop(*offsets_df.columns)


def with_cyclic_lead(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Add ``next``, the ``value`` of the following row by integer ``key``, wrapping from the last row to the first.

    Null keys sort last, and ties are broken by value. The rows are shuffled into range partitions of roughly
    equal size, and the first row of each range is replicated to the previous range. Only rows with a boundary
    key are numbered in advance. A hot key is a boundary key, so it is split across as many ranges as it can fill.
    """
    keyed_df = df.withColumn(
        "_key", F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1))
    )
    order_by = "_key", F.isnull(key), value
    rows_per_range, boundaries = _sample_range_boundaries(keyed_df.select("_key"))
    is_boundary = _is_in_integers("_key", boundaries)
    boundary_df = store(
        keyed_df.filter(is_boundary).withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        "range-borders",
    )

    start_keys, start_positions, position = [], [], 0
    for boundary_key, count in sorted(
        boundary_df.groupBy("_key").count().collect()
    ) or [(0, 1)]:
        starts = range(position, position + count, rows_per_range)
        start_keys += [boundary_key] * len(starts)
        start_positions += starts
        position += count

    numbered_df = with_running_totals(boundary_df, [*order_by, "_row"], _place=F.lit(1))
    range_offsets = F.when(
        _is_in_integers("_place", start_positions), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    replicated_df = numbered_df.select(
        *keyed_df.columns,
        bisect_right_column("_place", start_positions[1:]),
        F.explode(range_offsets),
    )
    interior_df = keyed_df.filter(~is_boundary).withColumns(
        {"_home": bisect_right_column("_key", start_keys[1:]), "_away": F.lit(0)}
    )
    assigned_df = interior_df.union(replicated_df).withColumn(
        "_range", F.expr(f"pmod(_home - _away, {len(start_keys)})")
    )
    range_window = Window.partitionBy("_range").orderBy("_away", *order_by)
    lead_df = assigned_df.repartitionById(len(start_keys), "_range").withColumn(
        "next", F.lead(value).over(range_window)
    )
    return lead_df.filter("_away = 0").select(*df.columns, "next")


def _sample_range_boundaries(keys_df: DataFrame) -> tuple[int, list[int]]:
    """Return the target rows per range and the starting ``_key`` of each, with one range per shuffle partition.

    The boundaries come from a fixed-size sample per range. They affect only the partitioning, not the result.
    """
    row_count, min_key = keys_df.agg(F.count("*"), F.zeroifnull(F.min("_key"))).first()
    rows_per_range = row_count // get_shuffle_partitions(keys_df.sparkSession) + 1
    step = min(rows_per_range, _SAMPLES_PER_RANGE)
    sampled_keys = sorted(
        key for (key,) in keys_df.sample(step / rows_per_range, seed=0).collect()
    )
    return rows_per_range, sorted({min_key, *sampled_keys[step::step]})


def _is_in_integers(column: str, integers: Sequence[int]) -> Column:
    return F.expr(f"{column} in ({', '.join(f'{integer}L' for integer in integers)})")


def tiles(
    df: DataFrame, keys: Sequence[str], member_column: str, capacity: int
) -> DataFrame:
    """Split each key's rows into tiles of bounded load, so that each probe-target pair shares exactly one tile.

    ``df`` has one row per key and ``member_column``, with its ``load`` and the flags ``is_probe`` and ``is_target``.
    Probes and targets are each hashed into buckets with a load of about ``capacity``, and a ``tile`` is a pair
    of buckets. In the result, the flags give a row's roles within that tile. A non-skewed key fits in one tile,
    and a key with a single row is dropped.
    """
    bucket_count_exprs = (
        F.expr(
            f"least(count_if(is_{role}), ceil(sum(load) filter (where is_{role}) / {capacity})) as _{role}s"
        )
        for role in ("probe", "target")
    )
    bucket_counts_df = df.groupBy(*keys).agg(
        F.count("*").alias("_members"), *bucket_count_exprs
    )
    bucket_counts_df = bucket_counts_df.filter(
        "_members > 1 and _probes > 0 and _targets > 0"
    )
    bucketed_df = salted_join(df, bucket_counts_df, keys, member_column).withColumns(
        {
            "_probe": F.when(
                F.col("is_probe"), F.pmod(F.xxhash64(member_column), "_probes")
            ),
            "_target": F.when(
                F.col("is_target"), F.pmod(F.xxhash64(member_column), "_targets")
            ),
        }
    )
    probe_tiles = F.expr(
        "transform(sequence(0, _targets - 1), target -> _probe * _targets + target)"
    )
    target_tiles = F.expr(
        "transform(sequence(0, _probes - 1), probe -> probe * _targets + _target)"
    )
    role_flags = {
        "is_probe": F.expr("_probe <=> tile div _targets"),
        "is_target": F.expr("_target <=> tile % _targets"),
    }
    tiled_df = bucketed_df.withColumn(
        "tile", F.explode(F.array_compact(F.array_union(probe_tiles, target_tiles)))
    )
    return tiled_df.withColumns(role_flags).select(*df.columns, "tile")
