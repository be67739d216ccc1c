"""Arrival-time progress tracking for streams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from shoptrail import storage
from shoptrail.functions.times import day_to_epoch_seconds
from shoptrail.streaming.runner import ClickBatch

_MIN_EPOCH_SECONDS = day_to_epoch_seconds("1600-01-01")


@dataclass(frozen=True)
class ArrivalProgress:
    """The max arrival time ``before`` and ``after`` a batch, and the batch's ``earliest`` arrival, in epoch seconds."""

    before: int
    after: int
    earliest: int


class ArrivalTimeTracker:
    """Persists the max arrival time across restarts.

    Only the last batch can be replayed, so two alternating state files are enough.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def advance(self, batch: ClickBatch) -> ArrivalProgress:
        """Update the max arrival time from all records in the batch, including malformed ones."""
        saved_max = storage.read_text_file(
            self._spark, f"{self._path}/{(batch.id - 1) % 2}"
        )
        previous_max = int(saved_max) if saved_max else _MIN_EPOCH_SECONDS
        bounds = batch.records.selectExpr(
            "unix_seconds(min(arrived_at))", "unix_seconds(max(arrived_at))"
        ).first()
        batch_min, batch_max = (
            previous_max if bound is None else bound for bound in bounds
        )
        storage.write_text_file(
            self._spark,
            f"{self._path}/{batch.id % 2}",
            str(max(previous_max, batch_max)),
        )
        return ArrivalProgress(previous_max, max(previous_max, batch_max), batch_min)
