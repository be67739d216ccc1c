"""Common click-stream processing patterns. Each ``stream_*`` function returns a writer for ``start_stream``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.operators.bans import anti_join_blacklist
from shoptrail.operators.clicks import count_clicks
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.keyed import CounterTable

BatchHandler = Callable[[DataFrame, int], None]


def stream_batch_count(clicks: DataFrame, totals: CounterTable) -> DataStreamWriter:
    """Count each batch's clicks by the table's keys and increment ``totals``. The query is stateless."""

    def increment_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals.write(count_clicks(batch_df, *totals.keys), batch_id)

    return clicks.select(*totals.keys).writeStream.foreachBatch(increment_totals)


def stream_running_count(
    clicks: DataFrame, keys: Sequence[str | Column], handler: BatchHandler
) -> DataStreamWriter:
    """Maintain a ``click_count`` per key in the state store and pass each batch's updated totals to ``handler``."""
    return (
        count_clicks(clicks, *keys)
        .writeStream.outputMode("update")
        .foreachBatch(handler)
    )


def windowed_counts(
    clicks: DataFrame,
    time_column: str,
    window_duration: str,
    slide_duration: str | None = None,
    keys: Sequence[str] = (),
    max_lateness: str | None = None,
) -> DataFrame:
    """Count clicks per key and ``window`` over ``time_column``. Omit ``slide_duration`` for tumbling windows.

    By default there is no watermark, so late clicks are always counted and window state is never evicted.
    Setting ``max_lateness``, such as ``"2 days"``, bounds the state at the cost of dropping later clicks.
    """
    if max_lateness:
        clicks = clicks.withWatermark(time_column, max_lateness)
    return count_clicks(
        clicks, F.window(time_column, window_duration, slide_duration), *keys
    )


def stream_sliding_window(
    clicks: DataFrame,
    time_column: str,
    window_duration: str,
    handler: BatchHandler,
    slide_duration: str,
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Maintain :func:`windowed_counts` in the state store and pass each batch's updated windows to ``handler``."""
    counts = windowed_counts(
        clicks, time_column, window_duration, slide_duration, max_lateness=max_lateness
    )
    return counts.writeStream.outputMode("update").foreachBatch(handler)


def stream_blacklist_filter(
    clicks: DataFrame, blacklist: Blacklist, handler: BatchHandler
) -> DataStreamWriter:
    """Filter currently blacklisted users out of each batch and pass the remaining clicks to ``handler``."""

    def filter_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(anti_join_blacklist(batch_df, blacklist.entries()), batch_id)

    return clicks.writeStream.foreachBatch(filter_batch)
