"""Builders for small test inputs. All test rows are synthetic, including the malformed ones."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import ACTIONS, AD_LOG, SCHEMAS
from shoptrail.sources.streams import Endpoint

START = datetime(2024, 3, 1, 10, 0, 0)
START_MS = int((START - datetime(1970, 1, 1)).total_seconds()) * 1000

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(seconds: float) -> datetime:
    """Return ``START`` plus the given number of seconds."""
    return START + timedelta(seconds=seconds)


def action(
    session: str | None = "s", second: int = 0, page: int = 1, **overrides
) -> dict:
    """Build a page-view row ``second`` seconds after ``START``, with optional column overrides."""
    action_time = time_at(second)
    return {
        "date": f"{action_time:%Y-%m-%d}",
        "user_id": 1,
        "session_id": session,
        "page_id": page,
        "action_time": f"{action_time:%Y-%m-%d %H:%M:%S}",
        "click_category_id": -1,
        "click_product_id": -1,
        "city_id": 1,
        **overrides,
    }


def line(
    second: float = 0,
    user: object = 1,
    ad: object = 1,
    area: str = "north",
    city: str = "alby",
) -> str:
    """Build a click log line with an event time ``second`` seconds after ``START``."""
    return f"{START_MS + round(second * 1000)} {area} {city} {user} {ad}"


def records(
    arrivals: Sequence[tuple[float, str | None]], first_id: int = 1
) -> list[dict]:
    """Build ad-log records from ``(arrival second, log line)`` pairs."""
    return [
        {"record_id": record_id, "arrived_at": time_at(second), "line": log_line}
        for record_id, (second, log_line) in enumerate(arrivals, first_id)
    ]


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's declared schema. Missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, rows: Sequence[Mapping], table: str = ACTIONS
) -> DataFrame:
    """Build a DataFrame with an input table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def df_from_tuples(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Build a DataFrame from tuples, inferring column types from the values."""
    return spark.createDataFrame(
        pa.table([list(values) for values in zip(*rows)], names=columns)
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


class Inbox:
    """Input directory for a file stream. Files are read in the order the test writes them."""

    def __init__(self, folder: Path, table: str = AD_LOG) -> None:
        folder.mkdir(parents=True)
        self.folder = folder
        self._table = table
        self._delivered = 0

    @classmethod
    def for_actions(cls, folder: Path) -> Inbox:
        return cls(folder, ACTIONS)

    def source(self) -> Endpoint:
        """Return a file source that reads one file per micro-batch from this directory."""
        return Endpoint.files(self.folder, maxFilesPerTrigger="1")

    def deliver(self, rows: Sequence[Mapping]) -> None:
        self._delivered += 1
        staging_path = self.folder / f".{self._delivered}.parquet"
        pq.write_table(make_arrow_table(self._table, rows), staging_path)
        mtime = START_MS // 1000 + self._delivered
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self.folder / f"{self._delivered}.parquet")
