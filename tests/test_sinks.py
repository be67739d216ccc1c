"""Tests for keyed tables, the blacklist and report sinks."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.keyed import (
    CounterTable,
    TableLayout,
    UpsertTable,
    string_key_schema,
)
from tests.builders import df_from_tuples
from tests.compare import assert_rows_equal

COUNT_COLUMNS = ("day", "ad_id", "click_count")


@pytest.fixture
def counters(spark, tmp_path):
    return CounterTable(
        spark,
        str(tmp_path / "counters"),
        string_key_schema("day", "ad_id"),
        layout=TableLayout(fan_in=2),
    )


def test_missing_table_reads_as_empty(counters):
    assert counters.read().columns == list(COUNT_COLUMNS)
    assert_rows_equal(counters.read(), [])


def test_counters_sum_across_compaction_levels(spark, tmp_path, counters):
    counters.seed(df_from_tuples(spark, [("mon", "a", 100)], COUNT_COLUMNS))
    for batch_id in range(5):
        counters.write(
            df_from_tuples(
                spark,
                [("mon", "a", 1), ("mon", "a", 1), ("tue", str(batch_id), 7)],
                COUNT_COLUMNS,
            ),
            batch_id,
        )
    assert_rows_equal(
        counters.read(),
        [("mon", "a", 110), *(("tue", str(batch_id), 7) for batch_id in range(5))],
    )
    assert_rows_equal(
        counters.read(df_from_tuples(spark, [("mon",)] * 2, ("day",)), before=3),
        [("mon", "a", 106)],
    )
    assert_rows_equal(counters.touched(1), [("mon", "a", 104), ("tue", "1", 7)])
    scanned_dirs = {
        path.rpartition("/counters/")[2].rpartition("/")[0]
        for path in counters.read().inputFiles()
    }
    assert scanned_dirs == {"seed", "level-2/0", "level-0/4"}


def test_compacted_dirs_are_deleted_unless_written_by_earlier_run(spark, tmp_path):
    def open_table():
        return CounterTable(
            spark,
            str(tmp_path),
            string_key_schema("day", "ad_id"),
            layout=TableLayout(fan_in=2, grace_batches=1),
        )

    click_df = df_from_tuples(spark, [("mon", "a", 1)], COUNT_COLUMNS)
    open_table().write(click_df, 0)
    counters = open_table()
    for batch_id in range(1, 19):
        counters.write(click_df, batch_id)
        assert_rows_equal(counters.read(before=batch_id), [("mon", "a", batch_id)])
    assert_rows_equal(open_table().read(), [("mon", "a", 19)])
    remaining_dirs = {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("level-*/*")
    }
    assert remaining_dirs == {"level-0/0", "level-4/0", "level-1/8", "level-0/18"}


def test_hashed_key_lookup_returns_exactly_the_matching_rows(spark, tmp_path):
    counters = CounterTable(
        spark,
        str(tmp_path),
        string_key_schema("day", "ad_id"),
        layout=TableLayout(["ad_id"]),
    )
    rows = [
        (day, str(ad_id), 1) for day in ("mon", "o'day", "tue") for ad_id in range(2000)
    ]
    counters.write(df_from_tuples(spark, rows, COUNT_COLUMNS), 0)
    for expected in (rows[2500:2501], rows[::7]):
        assert_rows_equal(
            counters.read(
                df_from_tuples(spark, expected, COUNT_COLUMNS).drop("click_count")
            ),
            expected,
        )
    assert counters.read(df_from_tuples(spark, [("tue",)], ("day",))).count() == 2000


def test_batch_and_seed_writes_are_idempotent(spark, counters):
    for click_count in (1, 50):
        counters.seed(df_from_tuples(spark, [("mon", "a", click_count)], COUNT_COLUMNS))
        counters.write(
            df_from_tuples(spark, [("mon", "a", click_count)], COUNT_COLUMNS), 0
        )
    assert_rows_equal(counters.read(), [("mon", "a", 2)])


def test_uncommitted_write_is_ignored_and_rewritten_on_retry(spark, tmp_path, counters):
    counters.write(df_from_tuples(spark, [("mon", "a", 1)], COUNT_COLUMNS), 0)
    (tmp_path / "counters/level-0/0/_SUCCESS").unlink()
    assert_rows_equal(counters.read(), [])
    counters.write(df_from_tuples(spark, [("mon", "a", 2)], COUNT_COLUMNS), 0)
    assert_rows_equal(counters.read(), [("mon", "a", 2)])
    assert list(tmp_path.glob("counters/level-0/_unfinished-*/*.parquet"))


def test_write_rejects_gap_in_batch_ids(spark, counters):
    with pytest.raises(ValueError, match="expects batch 0"):
        counters.write(df_from_tuples(spark, [("mon", "a", 1)], COUNT_COLUMNS), 1)


@pytest.mark.parametrize(("version", "winner"), [((), 1), (("stamp",), 5)])
def test_upsert_resolves_conflicts_by_version_then_batch_id(
    spark, tmp_path, version, winner
):
    table = UpsertTable(
        spark,
        str(tmp_path),
        string_key_schema("key"),
        {"stamp": "bigint"},
        version,
        layout=TableLayout(fan_in=2),
    )
    for batch_id, rows in enumerate([[("a", 5), ("b", 1)], [("a", 3)], [("a", 1)]]):
        table.write(df_from_tuples(spark, rows, ("key", "stamp")), batch_id)
    assert_rows_equal(table.current(), [("a", winner), ("b", 1)])


def test_blacklist_deduplicates_members_and_writes_no_empty_files(spark, tmp_path):
    blacklist = Blacklist(spark, str(tmp_path / "list"))
    assert_rows_equal(blacklist.members(), [])
    blacklist.carry_over(df_from_tuples(spark, [("7",), ("7",)], ("user_id",)))
    for _ in range(2):
        blacklist.add(df_from_tuples(spark, [("7",), ("007",)], ("user_id",)))
    assert_rows_equal(
        spark.read.parquet(blacklist.path), [("7", None, True), ("007", None, False)]
    )
    assert (
        len(
            [
                path
                for path in (tmp_path / "list").iterdir()
                if not path.name.startswith(".")
            ]
        )
        == 2
    )


def test_blacklist_writer_compacts_only_its_own_files(spark, tmp_path):
    Blacklist(spark, str(tmp_path)).add(df_from_tuples(spark, [("x",)], ("user_id",)))
    other_writer_files = set(tmp_path.glob("*.parquet"))
    blacklist = Blacklist(spark, str(tmp_path), merge_after=2)
    for user_id in "abcdefghij":
        blacklist.add(df_from_tuples(spark, [(user_id,)], ("user_id",)))
    assert (
        other_writer_files < set(tmp_path.glob("*.parquet"))
        and len(list(tmp_path.glob("*.parquet"))) == 5
    )
    assert_rows_equal(blacklist.members().select("user_id"), "abcdefghijx")


def test_blacklist_supports_concurrent_writes(spark, tmp_path):
    blacklist = Blacklist(spark, str(tmp_path))
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda user_id: blacklist.add(
                    df_from_tuples(spark, [(user_id,), ("x",)], ("user_id",))
                ),
                "abcdefgh",
            )
        )
    assert_rows_equal(blacklist.members().select("user_id"), "abcdefghx")
