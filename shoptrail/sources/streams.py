"""Streaming sources: the ad-click topic and incoming action files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import ACTIONS, AD_LOG, SCHEMAS, enforce_table_schema, to_ddl
from shoptrail.sources.tables import read_table, table_path

KAFKA, TEXT, PARQUET = "kafka", "text", "parquet"

# A Kafka record's id packs its offset into the high bits and its partition into this many low bits.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class Endpoint:
    """A Kafka topic or a directory of files, described by a Spark data source format and its options."""

    format: str
    options: Mapping[str, str]

    @classmethod
    def kafka(cls, servers: str, topic: str, **options: str) -> Endpoint:
        """Create a Kafka endpoint. By default, a job without a checkpoint starts from the latest offsets."""
        connection_options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": topic,
            "topic": topic,
        }
        return cls(
            KAFKA, {**connection_options, "startingOffsets": "latest", **options}
        )

    @classmethod
    def files(cls, folder: str, format: str = PARQUET, **options: str) -> Endpoint:
        """Create a directory endpoint. ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` controls the batch size."""
        return cls(format, {"path": str(folder), **options})


def create_replay_source(
    spark: SparkSession, folder: str, table: str, **options: str
) -> Endpoint:
    """Create a streaming source that replays a table from an input directory.

    The table and its schema are validated up front, because a stream would treat a missing table or column as no data.
    """
    read_table(spark, folder, table)
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", table_path(folder, table))
    parent, _, name = escaped_path.rpartition("/")
    return Endpoint.files(f"{parent}/{{{name}}}", **options)


def read_click_stream(spark: SparkSession, source: Endpoint) -> DataFrame:
    """Read the raw ad log as a stream of ``record_id, arrived_at, line``."""
    reader = spark.readStream.format(source.format).options(**source.options)
    if source.format == KAFKA:
        return kafka_to_records(reader.load())
    if source.format == TEXT:
        return text_files_to_records(reader.option("wholetext", True).load())
    return reader.schema(to_ddl(SCHEMAS[AD_LOG])).load().select(*SCHEMAS[AD_LOG])


def kafka_to_records(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to ad-log records."""
    return messages_df.selectExpr(
        f"shiftleft(offset, {_PARTITION_BITS}) + partition as record_id",
        "timestamp as arrived_at",
        "string(value) as line",
    )


def text_files_to_records(files_df: DataFrame) -> DataFrame:
    """Split whole text files into one ad-log record per line, using the file's modification time as arrival time.

    ``record_id`` is the line number plus a 63-bit hash of the file path, so it increases within a file,
    distinguishes duplicate lines, and is stable across replays. Numbering the lines requires reading the whole
    file, so each file must fit in a task's memory.
    """
    lines_df = files_df.selectExpr(
        "shiftright(xxhash64(_metadata.file_path), 1) as first_id",
        "_metadata.file_modification_time as arrived_at",
        r"posexplode(regexp_extract_all(value, r'(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)')) as (number, line)",
    )
    return lines_df.selectExpr("first_id + number as record_id", "arrived_at", "line")


def read_action_stream(spark: SparkSession, source: Endpoint) -> DataFrame:
    """Read incoming action files as a stream with the declared schema."""
    reader = spark.readStream.format(source.format).options(**source.options)
    return enforce_table_schema(reader.schema(to_ddl(SCHEMAS[ACTIONS])).load(), ACTIONS)
