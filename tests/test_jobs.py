"""Tests for batch job output and rerun behavior."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.jobs import curation, daily_counts
from shoptrail.jobs.publishing import publish_clicks
from shoptrail.jobs.warehouse import load_warehouse
from shoptrail.queries._defaults import action_database, scratch_database
from shoptrail.schemas import (
    ACTIONS,
    AD_LOG,
    BLACKLIST,
    AD_COUNTER_CARRYOVER,
    CITIES,
    MissingColumnsError,
)
from shoptrail.sources.streams import TEXT, Endpoint
from shoptrail.sources.tables import (
    read_actions,
    read_table,
    read_catalog_table,
    table_path,
)
from tests.builders import (
    action,
    make_arrow_table,
    make_input_df,
    line,
    records,
    write_tables,
)
from tests.compare import assert_rows_equal

CONDITIONS = json.dumps(
    {"startDate": "2024-03-01", "endDate": " ", "targetPageFlow": "1,2"}
)
SESSION_ACTIONS = [
    action("s", 0, 1, click_category_id=5),
    action("s", 3, 2),
    action("t", 0, 1, click_category_id=5),
]


@pytest.fixture
def database(spark, tmp_path):
    with action_database(
        spark, write_tables(tmp_path / "input", {ACTIONS: SESSION_ACTIONS})
    ) as db_name:
        yield db_name


@pytest.fixture
def name(spark):
    with scratch_database(spark) as db_name:
        yield db_name
    assert not spark.catalog.databaseExists(db_name)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_load_warehouse_overwrites_tables_and_preserves_source_rows(
    spark, tmp_path, hostile_folder, name, capsys
):
    load_warehouse(spark, write_tables(tmp_path, {ACTIONS: SESSION_ACTIONS}), name)
    assert "2024-03-01 10:00:03" in capsys.readouterr().out
    load_warehouse(spark, hostile_folder, name, preview_rows=0)
    assert_rows_equal(
        read_catalog_table(spark, name, ACTIONS), read_actions(spark, hostile_folder)
    )


def test_load_warehouse_fails_on_missing_column_before_writing_tables(
    spark, tmp_path, name
):
    input_dir = write_tables(tmp_path, {})
    pq.write_table(
        make_arrow_table(CITIES, []).drop_columns("area"), table_path(input_dir, CITIES)
    )
    with pytest.raises(MissingColumnsError, match="area"):
        load_warehouse(spark, input_dir, name)
    assert spark.catalog.listTables(name) == []


def test_columns_are_resolved_by_name(spark, tmp_path):
    actions = make_input_df(spark, SESSION_ACTIONS)
    reordered_df = actions.select(*reversed(actions.columns)).selectExpr(
        "'x' as extra", "*"
    )
    reordered_df.withColumn(
        "page_id", reordered_df["page_id"].cast("int")
    ).write.parquet(table_path(tmp_path, ACTIONS))
    assert read_actions(spark, tmp_path).dtypes == actions.dtypes
    assert_rows_equal(read_actions(spark, tmp_path), actions)


def test_every_action_is_conformed_or_quarantined_and_rerun_overwrites_both(
    spark, tmp_path, hostile_folder
):
    actions = read_actions(spark, hostile_folder)
    conformed_df = curation.write_conformed_actions(actions, str(tmp_path))
    assert (
        conformed_df.count()
        + spark.read.parquet(str(tmp_path / "action_quarantine")).count()
        == actions.count()
    )

    curation.write_conformed_actions(
        make_input_df(spark, [action(), action(None), action(action_time="")]),
        str(tmp_path),
    )
    assert {path.parent.name for path in list_parquet_files(tmp_path / "actions")} == {
        "action_date=2024-03-01"
    }
    reasons_df = spark.read.parquet(str(tmp_path / "action_quarantine")).select(
        "reason"
    )
    assert_rows_equal(reasons_df, [("null_session",), ("bad_time",)])


def test_import_counters_is_idempotent_and_imports_or_quarantines_every_row(
    spark, tmp_path, hostile_folder
):
    carryover = read_table(spark, hostile_folder, AD_COUNTER_CARRYOVER)
    curation.import_counters(carryover, str(tmp_path))
    imported_df = curation.import_counters(carryover, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "counter_quarantine"))
    assert_rows_equal(
        imported_df.select(carryover.columns).union(quarantined_df.drop("reason")),
        carryover,
    )
    assert_rows_equal(
        quarantined_df.select("reason").distinct(), [("bad_key",), ("unknown_store",)]
    )


def test_publish_without_blacklist_drops_only_malformed_and_multiline_records(
    spark, tmp_path
):
    click_records = records(
        [(0, "0042 north alby 1 1 extra"), (0, line(ad="a\nb")), (0, "oops")]
    )
    input_dir = write_tables(tmp_path / "input", {AD_LOG: click_records})
    Path(table_path(input_dir, BLACKLIST)).unlink()
    assert_rows_equal(
        publish_clicks(spark, input_dir, Endpoint.files(tmp_path / "out", TEXT)),
        [("42 north alby 1 1",)],
    )


def test_daily_counts_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    table = daily_counts.DailyCategoryCounts(spark, str(tmp_path))
    table.merge(
        make_input_df(
            spark, [action(second=day * 86400, click_category_id=5) for day in (0, 1)]
        ),
        "first",
    )
    unaffected_files = list_parquet_files(Path(table.path) / "day=2024-03-01")
    late_actions = make_input_df(
        spark, [action(second=86400, date="2024-03-09", order_category_ids="5,5")]
    )

    def raise_os_error(*_):
        raise OSError("failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily_counts, "replace_partitions", raise_os_error)
        table.merge(late_actions, "second")
    for _ in range(2):
        table.merge(late_actions, "second")
    assert_rows_equal(
        table.read(), [("2024-03-01", "5", 1, 0, 0), ("2024-03-02", "5", 1, 2, 0)]
    )
    assert list_parquet_files(Path(table.path) / "day=2024-03-01") == unaffected_files
