"""Skew-resistant window operations on ordered rows per key.

A plain window sends all rows of a key to one task, and a single crawler session or bot can account for
a third of a table. These operators partition each key's rows into time buckets, do most of the work
within each bucket, and exchange only a few rows per bucket across boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR
from shoptrail.storage import materialize

# In units of the time column. Narrower buckets would only replicate more rows across boundaries.
_MIN_SLICE_WIDTH = 3600


def time_bucket_id(time_sql: str, width: int) -> Column:
    """Return the index of the bucket of size ``width`` that contains an integer time."""
    return F.expr(f"({time_sql} - pmod({time_sql}, {width})) div {width}")


def _has_surrounding_rows(window: WindowSpec, preceding: int, following: int) -> Column:
    """Return whether a row has at least ``preceding`` rows before it and ``following`` rows after it in its window."""
    conditions = [
        F.lead(F.lit(True), offset, False).over(window)
        for offset in (-preceding, following)
        if offset
    ]
    return reduce(lambda left, right: left & right, conditions)


def with_lead_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket_exprs: Sequence[Column],
    lookups: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add values from neighbouring rows of the same key, with the same results as ``lead`` and ``lag``.

    ``lookups`` maps each output column to a source column and an offset: 1 for the next row, -1 for the
    previous one. ``bucket_exprs``, listed from coarse to fine, partitions a key's rows into buckets that are
    contiguous in ``order_by``. Most rows are resolved within the finest bucket. Only the few rows near a bucket
    boundary fall back to the next coarser level, and finally to a window over the whole key.
    """
    offsets = [offset for _, offset in lookups.values()]
    if not offsets or 0 in offsets:
        raise ValueError("lookups must name rows at non-zero offsets")
    max_lead = max(0, *offsets)
    max_lag = -min(0, *offsets)
    bucket_cols = [f"_slice_{depth}" for depth in range(len(bucket_exprs))]
    output_exprs = [f"{name} as {name}" for name in (*df.columns, *lookups)]

    def build_lookup_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead(source, offset).over(window)
            for name, (source, offset) in lookups.items()
        }

    resolved_dfs = []
    remaining_df = df.withColumns(
        {**dict(zip(bucket_cols, bucket_exprs)), "_open": F.lit(True)}
    )
    for depth in range(len(bucket_exprs), 0, -1):
        window = Window.partitionBy(*keys, *bucket_cols[:depth]).orderBy(*order_by)
        flags = {
            "_settled": _has_surrounding_rows(window, max_lag, max_lead),
            "_interior": _has_surrounding_rows(
                window, max_lag + max_lead, max_lag + max_lead
            ),
        }
        flagged_df = remaining_df.withColumns({**build_lookup_columns(window), **flags})
        resolved_dfs.append(flagged_df.filter("_open and _settled"))
        # Keep resolved rows near a boundary too, because unresolved rows need them as neighbours.
        remaining_df = flagged_df.filter("not _interior").withColumn(
            "_open", F.expr("_open and not _settled")
        )
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    resolved_dfs.append(
        remaining_df.withColumns(build_lookup_columns(key_window)).filter("_open")
    )
    # Re-aliasing keeps the subplans of the union equivalent, so its branches reuse one scan and shuffle.
    return reduce(
        DataFrame.union,
        (branch_df.selectExpr(*output_exprs) for branch_df in resolved_dfs),
    )


def _explode_overlapping_buckets(time_col: str, lookahead: int, width: int) -> Column:
    """Generate one row for each bucket that overlaps the range ``[time_col, time_col + lookahead]``."""
    return F.explode(
        F.sequence(
            time_bucket_id(time_col, width),
            time_bucket_id(f"({time_col} + {lookahead})", width),
        )
    )


def with_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add the per-key rolling sum of ``value_col`` over the ``window_seconds`` ending at each row.

    ``df`` should have one row per key and ``time_col`` (in seconds), which bounds the size of each bucket.
    Rows near the end of a bucket are replicated into the next one, so only one shuffle is needed.
    """
    width = max(_MIN_SLICE_WIDTH, 8 * window_seconds)
    replicated_df = df.withColumn(
        "_slice", _explode_overlapping_buckets(time_col, window_seconds - 1, width)
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    # Subtracting two cumulative sums takes linear time; a sliding frame would be recomputed for every row.
    cumulative_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, -window_seconds)
    )
    summed_df = replicated_df.withColumn(
        output_col, cumulative_sum - F.coalesce(expired_sum, F.lit(0))
    )
    return summed_df.filter(F.col("_slice") == time_bucket_id(time_col, width)).drop(
        "_slice"
    )


def asof_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    forward: bool = False,
    total: str | None = None,
) -> DataFrame:
    """Join each probe row to the nearest event with the same key within ``tolerance``, as the struct ``match``.

    The event is at or before the probe's integer ``time_col``, or at or after it if ``forward`` is set.
    ``match`` is null if there is no such event. If ``total`` names an event column, its sum over all
    events within the tolerance is added under the same name.

    To avoid a pairwise join, both inputs are unioned, sorted within time buckets and scanned once.
    ``events_df`` must have one row per key and time. ``probes_df`` should be aggregated the same way, so
    that the size of a bucket is bounded by its width.
    """
    width = max(_MIN_SLICE_WIDTH, tolerance)
    sort_key = F.expr(f"-{time_col}" if forward else time_col)
    payload = F.struct(*(name for name in events_df.columns if name not in keys))
    right_df = events_df.select(
        *keys, sort_key.alias("_position"), payload.alias("_event")
    )
    right_df = right_df.withColumn(
        "_slice", _explode_overlapping_buckets("_position", tolerance, width)
    )
    left_df = probes_df.withColumn("_position", sort_key).withColumn(
        "_slice", time_bucket_id("_position", width)
    )

    window = Window.partitionBy(*keys, "_slice").orderBy("_position")
    cumulative_window = window.rangeBetween(Window.unboundedPreceding, 0)
    output_exprs = {"match": F.last("_event", ignorenulls=True).over(cumulative_window)}
    if total:
        event_sum = F.sum(f"_event.{total}")
        expired_window = window.rangeBetween(Window.unboundedPreceding, -tolerance - 1)
        output_exprs[total] = F.coalesce(
            event_sum.over(cumulative_window), F.lit(0)
        ) - F.coalesce(event_sum.over(expired_window), F.lit(0))
    return (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .withColumns(output_exprs)
        .filter("_event is null")
        .withColumn(
            "match",
            F.expr(
                f"if(abs(match.{time_col} - {time_col}) <= {tolerance}, match, null)"
            ),
        )
        .drop("_position", "_slice", "_event")
    )


def sum_by_latest_label(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
    amount_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``amount_cols`` per ``by`` and ``label_col``, forward-filling null labels per key with no time limit.

    A label applies from its own ``time_col`` (in seconds) onwards; ties are filled with the smallest label.
    Amounts before a key's first label are excluded. Rows that cannot be filled within their own bucket are
    pre-aggregated and then filled from a summary with one row per earlier bucket.
    """
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(
        time_col, F.desc_nulls_last(label_col)
    )
    bucket_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    sum_exprs = [F.sum(amount_col).alias(amount_col) for amount_col in amount_cols]
    partial_sums_df = (
        df.groupBy(*keys, time_col, label_col, *by)
        .agg(*sum_exprs)
        .withColumn("_slice", time_bucket_id(time_col, HOUR))
        .withColumns(
            {
                "_label": F.last(label_col, True).over(bucket_window),
                "_place": F.row_number().over(bucket_window),
            }
        )
        .groupBy(*keys, "_slice", *by, "_label")
        .agg(*sum_exprs, F.expr("max(_place) as _place"))
    )
    partial_sums_df = materialize(partial_sums_df, "credits")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_labels_df = (
        partial_sums_df.groupBy(*keys, "_slice")
        .agg(F.expr("max_by(_label, _place) as _closing"))
        .select(
            *keys,
            "_slice",
            F.last("_closing", True).over(preceding_window).alias("_opening"),
        )
        .filter("_opening is not null")
    )
    filled_df = partial_sums_df.filter("_label is null").join(
        previous_labels_df, [*keys, "_slice"]
    )
    return (
        partial_sums_df.filter("_label is not null")
        .selectExpr(*by, f"_label as {label_col}", *amount_cols)
        .union(filled_df.select(*by, "_opening", *amount_cols))
        .groupBy(*by, label_col)
        .agg(*sum_exprs)
    )


def aggregate_gap_buckets(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Aggregate rows per key and time bucket (``cell``) into ``first_time``, ``last_time`` and ``row_count``.

    A bucket is too narrow to contain a gap longer than ``max_gap``, so its rows always belong to the same run.
    Aggregates of the same bucket from different batches can be merged with min, max and sum.
    """
    return df.groupBy(*keys, time_bucket_id(time_col, max_gap + 1).alias("cell")).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.count("*").alias("row_count"),
    )


def merge_buckets_into_runs(
    buckets_df: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Sessionize :func:`aggregate_gap_buckets` output, or partial runs, splitting at gaps longer than ``max_gap``.

    Returns one row per key and 1-based ``run_no``. The window processes one row per bucket, so its size
    depends on the time range rather than the input row count.
    """
    window = Window.partitionBy(*keys).orderBy("first_time")
    gap = F.col("first_time") - F.lag("last_time").over(window)
    flagged_df = buckets_df.withColumn(
        "opens_run", F.coalesce(gap > max_gap, F.lit(True))
    )
    run_no = F.count_if("opens_run").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        flagged_df.withColumn("run_no", run_no.cast("int"))
        .groupBy(*keys, "run_no")
        .agg(
            F.expr("min(first_time) as first_time"),
            F.expr("max(last_time) as last_time"),
            F.expr("sum(row_count) as row_count"),
        )
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``bucket_expr`` and then ``order_by``.

    Rows are numbered within their bucket and offset by the row counts of the preceding buckets, so each
    window partition holds either one bucket or one row per bucket.
    """
    bucketed_df = df.withColumn("_band", bucket_expr)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "_band")
        .count()
        .select(
            *keys,
            "_band",
            F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias("_shift"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_band").orderBy(*order_by)
    )
    return (
        bucketed_df.withColumn(output_col, local_row_number)
        .join(offsets_df, [*keys, "_band"])
        .select(*df.columns, F.expr(f"{output_col} + _shift as {output_col}"))
    )
