"""Tests for streaming endpoints, scratch storage and synthetic data generation."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from shoptrail import storage
from shoptrail.operators.actions import classify_action
from shoptrail.operators.clicks import parse_ad_clicks
from shoptrail.plans.quality import action_quality_report
from shoptrail.schemas import AD_LOG, CITIES, PRODUCTS, SCHEMAS, USERS
from shoptrail.session import default_settings
from shoptrail.sources.generate import (
    ShopConfig,
    generate_actions,
    generate_ad_clicks,
    generate_dimensions,
)
from shoptrail.sources.streams import Endpoint, kafka_to_records, create_replay_source
from shoptrail.sources.tables import table_path
from shoptrail.streaming.ingest import ClickIngest
from tests.builders import make_input_df, line, records
from tests.compare import assert_rows_equal, sorted_rows


def test_kafka_starting_offsets_default_to_latest():
    assert (
        Endpoint.kafka("broker:9092", "clicks").options["startingOffsets"] == "latest"
    )
    assert (
        Endpoint.kafka("broker:9092", "clicks", startingOffsets="earliest").options[
            "startingOffsets"
        ]
        == "earliest"
    )


def test_kafka_record_ids_are_unique_across_partitions(spark):
    messages_df = spark.range(4).selectExpr(
        "int(id % 2) as partition",
        "id div 2 as offset",
        "timestamp_seconds(0) as timestamp",
        "binary('帐') as value",
    )
    records_df = kafka_to_records(messages_df)
    assert dict(records_df.dtypes) == SCHEMAS[AD_LOG]
    assert_rows_equal(
        records_df,
        [(record_id, datetime(1970, 1, 1), "帐") for record_id in (0, 1, 65536, 65537)],
    )


def test_replay_source_reads_multi_file_table(spark, tmp_path):
    log_df = make_input_df(
        spark, records([(second, line(second * 86400)) for second in range(6)]), AD_LOG
    )
    log_df.repartition(3).write.parquet(table_path(tmp_path / "my tables", AD_LOG))
    ingested_df = ClickIngest(
        spark,
        create_replay_source(spark, tmp_path / "my tables", AD_LOG),
        tmp_path / "job",
    ).catch_up()
    assert_rows_equal(ingested_df, parse_ad_clicks(log_df))
    assert len(list((tmp_path / "job/records/kind=clicks").glob("day=*"))) == 6


def test_replay_source_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        create_replay_source(spark, tmp_path, AD_LOG)


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    retained_df = storage.materialize(spark.range(3), "test")
    with storage.tables_made() as tracked_tables:
        files = storage.materialize(external_df, "test").inputFiles()
    storage.release(external_df, *tracked_tables, *tracked_tables)
    assert files and not any(storage.exists(spark, path) for path in files)
    assert external_df.count() == retained_df.count() == 3


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_default_settings_do_not_override_session_config_and_reset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "shoptrail.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
        assert spark.conf.get("shoptrail.test") == "on"
    assert spark.conf.get("shoptrail.test", None) is None


def test_generated_actions_pass_quality_checks_and_match_expected_distribution(spark):
    actions_df = generate_actions(spark, 3000, ShopConfig())
    dimensions = generate_dimensions(spark, ShopConfig())
    report = action_quality_report(
        actions_df, *(dimensions[table] for table in (USERS, PRODUCTS, CITIES))
    ).collect()
    assert [row.failed_rows for row in report] == [0] * 9
    total_rows = report[0].total_rows
    assert total_rows == pytest.approx(30_000, rel=0.1)
    shares = {
        kind: count / total_rows
        for kind, count in classify_action(actions_df)
        .groupBy("action_kind")
        .count()
        .collect()
    }
    assert shares == pytest.approx(
        {"click": 60 / 90, "search": 20 / 90, "order": 6 / 90, "pay": 4 / 90}, abs=0.01
    )


def test_generated_clicks_parse_and_join_to_city_dimension(spark):
    clicks_df = parse_ad_clicks(generate_ad_clicks(spark, 2000, ShopConfig()))
    cities_df = generate_dimensions(spark, ShopConfig())[CITIES].withColumnRenamed(
        "city_name", "city"
    )
    assert (
        clicks_df.join(cities_df, ["area", "city"])
        .filter("event_time <= arrived_at")
        .count()
        == 2000
    )


def test_generated_tables_depend_on_seed_not_partitioning(spark):
    baseline_rows = sorted_rows(generate_actions(spark, 50, ShopConfig()))
    with default_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert sorted_rows(generate_actions(spark, 50, ShopConfig())) == baseline_rows
    assert sorted_rows(generate_actions(spark, 50, ShopConfig(seed=1))) != baseline_rows
