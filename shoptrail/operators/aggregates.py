"""Aggregation helpers for weighted rows and skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.session import get_shuffle_partitions


def truncated_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Compute ``sample_count`` and the ``mean`` of an integer column per key, truncated to an integer.

    The sum uses a wide decimal to avoid overflow and rounding, so the arithmetic is exact. Rows are
    weighted by ``weight_col`` if given, and null values are ignored.
    """
    weight_sql = weight_col or "1"
    return (
        df.filter(f"{value_col} is not null")
        .groupBy(*keys)
        .agg(
            F.expr(f"sum({weight_sql}) as sample_count"),
            F.expr(
                f"sum(cast({value_col} as decimal(38, 0)) * {weight_sql}) div sum({weight_sql}) as mean"
            ),
        )
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` so that the result can be used in a skew-optimized join.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. A plain
    aggregate is already partitioned by its keys and would skip that shuffle; also grouping by their hash forces it.
    """
    return df.groupBy(*keys, F.hash(*keys).alias("_hash")).agg(*agg_exprs).drop("_hash")


def with_share(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of the ``value_col`` total for its key. Unlike a window, this can split a hot key."""
    return with_shares(df, keys, {output_col: value_col})


def with_shares(
    df: DataFrame, keys: Sequence[str], share_cols: Mapping[str, str]
) -> DataFrame:
    """Apply :func:`with_share` to several columns in one join. ``share_cols`` maps output to source columns."""
    totals_df = aggregate_for_skew_join(
        df,
        keys,
        *(F.sum(source).alias(f"_total_{name}") for name, source in share_cols.items()),
    )
    share_exprs = (
        F.try_divide(source, f"_total_{name}").alias(name)
        for name, source in share_cols.items()
    )
    return df.join(totals_df, list(keys)).select(*df.columns, *share_exprs)


def weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``sample_count`` and weighted percentiles per key.

    ``quantiles`` maps each output column to a fraction; the result is the smallest value whose cumulative
    share of the weight reaches it. Samples are aggregated into a histogram before sorting. This suits
    low-cardinality values, such as whole seconds, whose histogram stays small regardless of sample count.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(F.sum(weight_col).alias("_samples"))
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cdf = F.sum("_samples").over(cumulative_window) / F.sum("_samples").over(
        total_window
    )
    quantile_exprs = [
        F.min(F.when(F.col("_covered") >= q, F.col(value_col))).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        histogram_df.withColumn("_covered", cdf)
        .groupBy(*keys)
        .agg(F.expr("sum(_samples) as sample_count"), *quantile_exprs)
    )


def salted_join(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], salt_source_col: str
) -> DataFrame:
    """Inner join ``df`` to ``summary_df`` (one row per key), salting keys to spread them across tasks.

    A summary row is replicated only for the salts that occur with its key, so a rare key costs one
    extra row and a hot key one per shuffle partition. ``df`` is read twice.

    Merge hints prevent broadcasting. Both sides grow with ``df``, and the planner's size estimates ignore
    rows added by ``explode``, so it could otherwise collect millions of rows on the driver.
    """
    salted_df = df.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(salt_source_col), F.lit(get_shuffle_partitions(df.sparkSession))
        ),
    )
    replicated_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(summary_df.hint("merge"), list(keys))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"]).drop("_salt")
