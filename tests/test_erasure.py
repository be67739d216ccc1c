"""Tests for the erasure job, which rewrites stored tables without the specified users' rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from shoptrail import storage
from shoptrail.cli import build_parser
from shoptrail.jobs.erasure import ErasureError, erase_users
from shoptrail.schemas import ACTIONS, AD_LOG, BLACKLIST, AD_COUNTER_CARRYOVER, USERS
from shoptrail.sources.tables import read_table, table_path
from tests.builders import action, make_input_df, line, records, write_tables
from tests.compare import assert_rows_equal


def counter(key: str | None, store_name: str = "date:ads:user:click") -> dict:
    return {"counter_key": key, "store_name": store_name, "balance": 1}


# All rows are synthetic test data, including the malformed lines.
ERASED_ROWS = {
    ACTIONS: [action(user_id=7), action(user_id=7), action(user_id=8)],
    AD_LOG: records([(0, line(user=7)), (1, " never\tnorth  alby\n7")]),
    BLACKLIST: [{"user_id": "8"}],
    AD_COUNTER_CARRYOVER: [counter("2024-03-01_5_7"), counter("__8")],
}
RETAINED_ROWS = {
    ACTIONS: [action(user_id=1), action(user_id=1), action(user_id=None)],
    AD_LOG: records(
        [(0, line(user="007")), (1, line(ad=7)), (2, "7 7 7"), (3, None)], first_id=10
    ),
    BLACKLIST: [{"user_id": " 7"}, {"user_id": "07"}],
    AD_COUNTER_CARRYOVER: [
        counter("2024-03-01_5_guest_7"),
        counter("a_b_7", "date:area:city:ads"),
        counter("7"),
        counter(None),
    ],
}
EXPECTED_REPORT = [
    (ACTIONS, 6, 3, 2, 3),
    (AD_LOG, 6, 2, 1, 4),
    (BLACKLIST, 3, 1, 1, 2),
    (AD_COUNTER_CARRYOVER, 6, 2, 2, 4),
]


@pytest.fixture
def folder(tmp_path) -> str:
    tables = {
        table: ERASED_ROWS[table] + RETAINED_ROWS[table] for table in RETAINED_ROWS
    }
    return write_tables(
        tmp_path / "input",
        {**tables, USERS: [{"user_id": user_id} for user_id in (7, 7, 8, 9, None)]},
    )


def read_file_contents(directory: str | Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_interrupted_erasure_resumes_and_retains_other_rows(
    spark, folder, tmp_path, monkeypatch
):
    input_snapshot = read_file_contents(folder)
    output_dir = tmp_path / "output"
    original_move = storage._move
    erase_args = spark, folder, read_table(spark, folder, USERS), str(output_dir)

    def fail_on_ad_log(spark, source, target):
        if AD_LOG in target:
            raise InterruptedError
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "_move", fail_on_ad_log)
        erase_users(*erase_args)
    assert [path.name for path in output_dir.iterdir()] == [f"{ACTIONS}.parquet"]
    committed_files = read_file_contents(output_dir)

    assert_rows_equal(erase_users(*erase_args), EXPECTED_REPORT)
    assert (
        committed_files.items() <= read_file_contents(output_dir).items()
        and read_file_contents(folder) == input_snapshot
    )
    for table, rows in RETAINED_ROWS.items():
        actual_df = spark.read.parquet(table_path(output_dir, table))
        expected_df = make_input_df(spark, rows, table)
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows_equal(actual_df, expected_df.collect())


def test_rejects_existing_output_from_different_request(
    spark, folder, tmp_path, capsys
):
    output_dir = str(tmp_path / "output")
    argv = [
        "erase",
        "--input",
        folder,
        "--users",
        table_path(folder, USERS),
        "--output",
        output_dir,
    ]
    args = build_parser().parse_args(argv)
    args.run(spark, args)
    assert "erased_rows" in capsys.readouterr().out
    output_snapshot = read_file_contents(output_dir)
    with pytest.raises(ErasureError, match=ACTIONS):
        erase_users(
            spark, folder, make_input_df(spark, [{"user_id": 1}], USERS), output_dir
        )
    assert read_file_contents(output_dir) == output_snapshot
