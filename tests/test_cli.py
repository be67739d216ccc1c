"""Tests for the CLI commands, run against the shared test SparkSession."""

from __future__ import annotations

import inspect
import uuid

import pytest

from shoptrail.cli import build_parser
from shoptrail.cli.streams import JOBS
from shoptrail.sinks.blacklist import Blacklist

CONDITIONS = '{"startDate": "2024-02-07", "targetPageFlow": "1,2,3"}'
CURATED_TABLES = ("actions", "sessions", "purchase-lines", "ad-audiences", "counters")


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command and returns its captured stdout."""

    def run_command(*argv) -> str:
        args = build_parser().parse_args(map(str, argv))
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


def test_generate_load_and_report_end_to_end(run, tmp_path):
    tables_dir = tmp_path / "tables"
    database = f"shop_{uuid.uuid4().hex}"
    run(
        "generate",
        "--output",
        tables_dir,
        "--sessions",
        200,
        "--clicks",
        100,
        "--pages",
        4,
    )
    assert "distinct_count" in run(
        "load-warehouse", "--input", tables_dir, "--database", database
    )
    report_args = ("--conditions", CONDITIONS, "--database", database)
    assert "1-2 hops=" in run("report", "page-conversion", *report_args)
    assert "nightly" in run(
        "report",
        "all",
        *report_args,
        "--output",
        tmp_path / "reports",
        "--task-id",
        "nightly",
    )
    assert len(list((tmp_path / "reports").glob("*/task_id=nightly"))) == 4


def test_query_prints_or_writes_result(run, spark, tmp_path, hostile_folder):
    assert "reason" in run("query", "ad_click_rejects", "--input", hostile_folder)
    run(
        "query",
        "blacklist_threshold_sweep",
        "--input",
        hostile_folder,
        "--output",
        tmp_path / "sweep",
    )
    assert spark.read.parquet(str(tmp_path / "sweep")).count() == 7


@pytest.mark.parametrize(
    "command",
    [
        *(("curate", table, "--output") for table in CURATED_TABLES),
        ("run-tasks", "--output"),
        ("merge-daily-counts", "--delivery", "monday", "--output"),
        ("publish", "--files"),
    ],
    ids=" ".join,
)
def test_command_writes_its_output(run, tmp_path, hostile_folder, command):
    run(*command, tmp_path, "--input", hostile_folder)
    assert list(tmp_path.rglob("part-*"))


def test_stream_reads_settings_from_flags(run, spark, tmp_path, hostile_folder):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/clicks.txt").write_text(
        "1 north alby pest 1\n" * 2 + "1 north alby guest 1\n"
    )
    blacklist_args = ("--blacklist", tmp_path / "blacklist")
    run(
        "ban",
        *blacklist_args,
        "--users",
        f"{hostile_folder}/ad_blacklist.parquet",
        "--carried-over",
    )
    source_args = ("--files", tmp_path / "inbox", "--format", "text")
    run(
        "stream",
        "blacklist",
        *source_args,
        *blacklist_args,
        "--folder",
        tmp_path / "job",
        "--threshold",
        2,
        "--once",
    )
    members = Blacklist(spark, str(tmp_path / "blacklist")).members().collect()
    assert len(members) == 6
    assert [member.user_id for member in members if not member.carried_over] == ["pest"]


@pytest.mark.parametrize("name", JOBS)
def test_every_job_can_be_configured_from_flags(name):
    job_params = list(inspect.signature(JOBS[name]).parameters.values())[3:]
    required_params = [
        param.name for param in job_params if param.default is param.empty
    ]
    flags = [f"--{param.replace('_', '-')}=path" for param in required_params]
    args = build_parser().parse_args(
        ["stream", name, "--topic", "clicks", "--folder", "job", *flags]
    )
    assert args.interval == "5 seconds"
    assert all(getattr(args, param) == "path" for param in required_params)
