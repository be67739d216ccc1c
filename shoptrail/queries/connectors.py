"""Round-trip queries through each source and sink, for smoke testing a deployment's storage and catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.jobs.reports import report_top_categories
from shoptrail.operators.bans import filter_click_threshold
from shoptrail.operators.clicks import (
    PLACE_COUNTER_KEYS,
    USER_COUNTER_KEYS,
    daily_city_ad_clicks,
    daily_user_ad_clicks,
    parse_ad_clicks,
)
from shoptrail.plans.categories import top_categories
from shoptrail.plans.counters import LOCATION_STORE, parse_counter_keys
from shoptrail.queries import _sql as sql
from shoptrail.queries._defaults import (
    CONDITIONS,
    END_DATE,
    START_DATE,
    TASK_ID,
    action_database,
    create_temp_blacklist,
    scratch_database,
)
from shoptrail.queries.curation import IMPORT_CLICK_COUNTERS_SQL
from shoptrail.queries.reports import TOP_CATEGORIES_SQL
from shoptrail.schemas import ACTIONS, AD_LOG, BLACKLIST, AD_COUNTER_CARRYOVER
from shoptrail.sinks import console, lines
from shoptrail.sinks import tables as table_sinks
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.keyed import (
    CLICK_COUNT_SCHEMA,
    CounterTable,
    UpsertTable,
    string_key_schema,
)
from shoptrail.sinks.reports import JdbcReports
from shoptrail.sources import streams, tables
from shoptrail.sources.streams import TEXT, Endpoint
from shoptrail.storage import materialize, create_scratch_dir
from shoptrail.streaming import patterns, runner
from shoptrail.streaming.ingest import CLICK_SCHEMA


def scan_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the action table by name from a catalog database."""
    with action_database(spark, folder) as database:
        return tables.read_catalog_table(spark, database, ACTIONS)


SCAN_CATALOG_TABLE_SQL = "SELECT * FROM user_visit_action"


def sink_table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the actions to a catalog table in overwrite mode and read them back."""
    with scratch_database(spark) as database:
        table_sinks.overwrite_catalog_table(
            tables.read_actions(spark, folder), database, ACTIONS
        )
        return materialize(
            tables.read_catalog_table(spark, database, ACTIONS), "stored-actions"
        )


SINK_TABLE_OVERWRITE_SQL = "SELECT * FROM user_visit_action"


def sink_jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the top categories to a JDBC table and read them back.

    Requires Spark local mode, because the embedded Derby database is only visible to the driver process.
    """
    destination = JdbcReports(
        f"jdbc:derby:memory:reports_{uuid.uuid4().hex};create=true"
    )
    with action_database(spark, folder) as database:
        return report_top_categories(spark, CONDITIONS, database, destination, TASK_ID)


SINK_JDBC_APPEND_SQL = TOP_CATEGORIES_SQL


def sink_console(spark: SparkSession, folder: str) -> DataFrame:
    """Print the top categories to the console and return them."""
    report_df = top_categories(tables.read_actions(spark, folder), START_DATE, END_DATE)
    console.write_to_console(report_df)
    return report_df


SINK_CONSOLE_SQL = f"SELECT * FROM {sql.TOP_CATEGORIES}"


def sink_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all clicks as text lines, then read them back and parse them."""
    destination = Endpoint.files(create_scratch_dir(spark, "lines"), TEXT)
    lines.publish_click_lines(tables.read_ad_clicks(spark, folder), destination)
    return parse_ad_clicks(lines.read_published_lines(spark, destination))


SINK_CLICK_LINES_SQL = rf"""
SELECT * EXCLUDE (record_id, arrived_at) FROM {sql.CLICKS}
WHERE NOT regexp_matches(area || city || user_id || ad_id, '[\r\n]')"""


def source_set_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current members of the stored blacklist."""
    return (
        Blacklist(spark, tables.table_path(folder, BLACKLIST))
        .members()
        .selectExpr("user_id as member")
    )


SOURCE_SET_SNAPSHOT_SQL = "SELECT DISTINCT user_id AS member FROM ad_blacklist"


def sink_set_add(spark: SparkSession, folder: str) -> DataFrame:
    """Add users who reached the daily click threshold to a temporary blacklist and return its members."""
    blacklist = create_temp_blacklist(spark, folder)
    blacklist.add(
        filter_click_threshold(
            daily_user_ad_clicks(tables.read_ad_clicks(spark, folder))
        )
    )
    return blacklist.members().selectExpr("user_id as member")


SINK_SET_ADD_SQL = f"SELECT user_id AS member FROM {sql.FINAL_BLACKLIST}"


def _load_location_counter_batches(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Return two batches of location counters: the carryover balances, then the counts from the ad log."""
    carryover_df = parse_counter_keys(
        tables.read_table(spark, folder, AD_COUNTER_CARRYOVER), LOCATION_STORE
    )
    log_counts_df = daily_city_ad_clicks(tables.read_ad_clicks(spark, folder))
    return [carryover_df.withColumnRenamed("balance", "click_count"), log_counts_df]


_JOINED_LOCATION_COUNTERS = f"""
    {sql.LOCATION_COUNTERS}
    FULL JOIN (SELECT * FROM ({IMPORT_CLICK_COUNTERS_SQL}) WHERE area IS NOT NULL) USING (day, area, city, ad_id)"""


def sink_counter_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Increment a counter table with the carryover location counters, then the ad log counts, and read it back."""
    counter_table = CounterTable(
        spark,
        create_scratch_dir(spark, "counters"),
        string_key_schema(*PLACE_COUNTER_KEYS),
    )
    for batch_id, batch_df in enumerate(_load_location_counter_batches(spark, folder)):
        counter_table.write(batch_df, batch_id)
    return counter_table.read()


SINK_COUNTER_INCREMENT_SQL = f"""
SELECT day, area, city, ad_id, coalesce(balance, 0) + coalesce(click_count, 0) AS click_count
FROM {_JOINED_LOCATION_COUNTERS}"""


def sink_keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the carryover location counters, then the ad log counts, and return the latest value per key."""
    count_table = _create_count_table(spark, string_key_schema(*PLACE_COUNTER_KEYS))
    for batch_id, batch_df in enumerate(_load_location_counter_batches(spark, folder)):
        count_table.write(batch_df, batch_id)
    return count_table.current()


SINK_KEYED_UPSERT_SQL = f"""
SELECT day, area, city, ad_id, coalesce(click_count, balance) AS click_count FROM {_JOINED_LOCATION_COUNTERS}"""


def _create_count_table(spark: SparkSession, key_schema: dict[str, str]) -> UpsertTable:
    return UpsertTable(
        spark, create_scratch_dir(spark, "counts"), key_schema, CLICK_COUNT_SCHEMA
    )


def _read_record_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.read_click_stream(
        spark, streams.create_replay_source(spark, folder, AD_LOG)
    )


def _run_to_completion(spark: SparkSession, writer: DataStreamWriter) -> None:
    runner.await_termination(
        runner.start_stream(
            spark, writer, create_scratch_dir(spark, "checkpoint"), interval=None
        )
    )


def _archive_stream(spark: SparkSession, stream_df: DataFrame) -> DataFrame:
    path = create_scratch_dir(spark, "archive")
    _run_to_completion(
        spark, stream_df.writeStream.format("parquet").option("path", path)
    )
    return table_sinks.read_written_table(stream_df, path)


def source_click_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw ad log to Parquet and read it back."""
    return _archive_stream(spark, _read_record_stream(spark, folder))


SOURCE_CLICK_STREAM_SQL = f"SELECT record_id, arrived_at, line FROM {sql.RECORDS}"


def stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the action log to Parquet with checkpointing and read it back."""
    return _archive_stream(
        spark,
        streams.read_action_stream(
            spark, streams.create_replay_source(spark, folder, ACTIONS)
        ),
    )


STREAM_RUN_SQL = "SELECT * FROM user_visit_action"


def stream_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per day, ad and user with a stateful streaming aggregation."""
    count_table = _create_count_table(spark, string_key_schema(*USER_COUNTER_KEYS))
    clicks_df = parse_ad_clicks(_read_record_stream(spark, folder))
    _run_to_completion(
        spark,
        patterns.stream_running_count(clicks_df, count_table.keys, count_table.write),
    )
    return count_table.current()


STREAM_RUNNING_COUNT_SQL = f"SELECT * FROM {sql.USER_COUNTERS}"


def stream_batch_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per day and ad by incrementing a counter table in each micro-batch."""
    counter_table = CounterTable(
        spark, create_scratch_dir(spark, "counters"), string_key_schema("day", "ad_id")
    )
    _run_to_completion(
        spark,
        patterns.stream_batch_count(
            parse_ad_clicks(_read_record_stream(spark, folder)), counter_table
        ),
    )
    return counter_table.read()


STREAM_BATCH_COUNT_SQL = (
    f"SELECT day, ad_id, count(*) AS click_count FROM {sql.CLICKS} GROUP BY ALL"
)


def stream_dynamic_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out clicks from users who are blacklisted at the time each micro-batch is processed."""
    value_schema = {
        name: data_type
        for name, data_type in CLICK_SCHEMA.items()
        if name != "record_id"
    }
    output_table = UpsertTable(
        spark,
        create_scratch_dir(spark, "allowed"),
        {"record_id": "bigint"},
        value_schema,
    )
    clicks_df = parse_ad_clicks(_read_record_stream(spark, folder))
    _run_to_completion(
        spark,
        patterns.stream_blacklist_filter(
            clicks_df, create_temp_blacklist(spark, folder), output_table.write
        ),
    )
    return output_table.current()


STREAM_DYNAMIC_FILTER_SQL = f"SELECT * FROM {sql.CLICKS} WHERE NOT {sql.IS_BLACKLISTED}"


def stream_sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks by arrival time in 60-second windows that slide every 10 seconds."""
    count_table = _create_count_table(
        spark, {"window": "struct<start:timestamp,end:timestamp>"}
    )
    clicks_df = parse_ad_clicks(_read_record_stream(spark, folder))
    _run_to_completion(
        spark,
        patterns.stream_sliding_window(
            clicks_df, "arrived_at", "60 seconds", count_table.write, "10 seconds"
        ),
    )
    return count_table.read().selectExpr(
        "window.start as window_start", "window.end as window_end", "click_count"
    )


STREAM_SLIDING_WINDOW_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS click_count
FROM (
    SELECT {sql.floor_timestamp("arrived_at", 10)} - to_seconds(unnest([0, 10, 20, 30, 40, 50])) AS window_start
    FROM {sql.CLICKS})
GROUP BY ALL"""
