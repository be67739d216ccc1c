"""Every streaming job, fed in several batches and stopped or crashed on the way, ends with the batch answer."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail import storage
from shoptrail.queries import streams as stated
from shoptrail.queries.curation import AD_CLICK_REJECTS_SQL
from shoptrail.schemas import ACTIONS, AD_LOG, AD_COUNTER_CARRYOVER, USERS
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sources.tables import read_blacklist, read_table
from shoptrail.streaming import (
    bans,
    bursts,
    conversions,
    ingest,
    page_flow,
    rankings,
    serving,
    totals,
    trend,
)
from tests.builders import Inbox, write_tables
from tests.compare import assert_matches_sql
from tests.hostile import generate_adversarial_tables

NUM_INPUT_BATCHES = 4
ACTION_STREAM_JOBS = page_flow.PageConversion, rankings.TopCategories

# The sketches count exactly as long as audiences are as small as here.
EXACT_AREA_REACH_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, area, count(*) AS click_count,
    count(DISTINCT user_id) AS approx_users
FROM ({stated.STREAM_INGEST_AD_CLICKS_SQL}) GROUP BY ALL"""

EXPECTED_SQL_BY_JOB = {
    page_flow.PageConversion: stated.STREAM_PAGE_CONVERSION_SQL,
    conversions.ClickConversions: stated.STREAM_CLICK_CONVERSIONS_SQL,
    serving.ServingStore: stated.STREAM_SERVING_STORE_SQL,
    bans.TopAdsAfterBans: stated.STREAM_TOP_ADS_AFTER_BANS_SQL,
    bans.BlacklistCounters: stated.STREAM_BLACKLIST_COUNTERS_SQL,
    bans.ClickBlacklist: stated.STREAM_CLICK_BLACKLIST_SQL,
    bursts.ClickBursts: stated.STREAM_CLICK_BURSTS_SQL,
    trend.ClickTrend: stated.STREAM_CLICK_TREND_SQL,
    trend.TrendChartFeed: stated.STREAM_TREND_CHART_FEED_SQL,
    trend.EventTimeClickTrend: stated.STREAM_CLICK_TREND_EVENT_TIME_SQL,
    rankings.TopAdsPerArea: stated.STREAM_TOP_ADS_PER_AREA_SQL,
    rankings.TopCategories: stated.STREAM_TOP_CATEGORIES_SQL,
    totals.AdClickTotals: stated.STREAM_AD_CLICK_TOTALS_SQL,
    totals.MergedCounters: stated.STREAM_MERGE_CLICK_COUNTERS_SQL,
    totals.TotalsWithCutoff: stated.STREAM_TOTALS_WITH_CUTOFF_SQL,
    totals.DistinctClickTotals: stated.STREAM_DISTINCT_CLICK_TOTALS_SQL,
    totals.AdAudience: stated.STREAM_AD_AUDIENCE_SQL,
    totals.AreaReach: EXACT_AREA_REACH_SQL,
    ingest.ClickIngest: stated.STREAM_INGEST_AD_CLICKS_SQL,
    ingest.LatestClicks: stated.STREAM_LATEST_CLICK_UPSERT_SQL,
    ingest.FeedHealth: stated.STREAM_BATCH_HEALTH_SQL,
}


class Crashes:
    """Fails each write below an armed folder once, just after it has completed."""

    MESSAGE = "crash made up for the test"

    def __init__(self) -> None:
        self.armed: set[str] = set()
        self._failed: set[str] = set()

    def wrap(self, write):
        def write_then_fail(rows, path, *options):
            written = write(rows, path, *options)
            if path.startswith(tuple(self.armed)) and path not in self._failed:
                self._failed.add(path)
                raise OSError(self.MESSAGE)
            return written

        return write_then_fail


def _split_into_batches(rows: list[dict]) -> list[list[dict]]:
    size = -(-len(rows) // NUM_INPUT_BATCHES)
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _delete_last_commit(job_folder: Path) -> None:
    """Leave the checkpoint as a crash between a batch's output and its commit would."""
    commits = job_folder / "checkpoint/commits"
    last = max(int(entry.name) for entry in commits.iterdir() if entry.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def _job_factory(spark, job, folder: str, home: Path, clicks: Inbox, actions: Inbox):
    settings = {}
    if issubclass(job, (bans.ClickBlacklist, bans.BanningJob, totals.AdAudience)):
        settings["blacklist"] = Blacklist(spark, str(home / "blacklist"))
        settings["blacklist"].carry_over(read_blacklist(spark, folder))
    if job is totals.AdAudience:
        settings["users"] = read_table(spark, folder, USERS)
    if job is totals.MergedCounters:
        settings["carryover"] = read_table(spark, folder, AD_COUNTER_CARRYOVER)
    if job is conversions.ClickConversions:
        settings["action_source"] = actions.source()
    source = actions.source() if job in ACTION_STREAM_JOBS else clicks.source()
    return lambda: job(spark, source, home / "job", **settings)


def _run_with_restarts(new_job) -> None:
    for _ in range(10):
        try:
            new_job().catch_up()
            return
        except (StreamingQueryException, OSError) as error:
            assert Crashes.MESSAGE in str(error)
    raise AssertionError("the job never got past its crashes")


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, start_cases):
    tables = generate_adversarial_tables(seed=2)
    root = tmp_path_factory.mktemp("restarts")
    folder = write_tables(root / "whole", tables)
    crashes = Crashes()

    def check(job):
        home = root / job.__name__
        clicks = Inbox(home / "clicks")
        actions = Inbox.for_actions(home / "actions")
        ad_log = tables[AD_LOG]
        if issubclass(job, (bans.BanningJob, trend.TrendChartFeed)):
            ad_log = sorted(ad_log, key=lambda record: record["arrived_at"])
        pending = zip(_split_into_batches(ad_log), _split_into_batches(tables[ACTIONS]))

        def deliver():
            for inbox, rows in zip((clicks, actions), next(pending)):
                inbox.deliver(rows)

        new_job = _job_factory(spark, job, folder, home, clicks, actions)
        deliver()
        new_job().catch_up()

        deliver()
        crashes.armed.add(f"{home}/")
        _run_with_restarts(new_job)
        crashes.armed.remove(f"{home}/")

        _delete_last_commit(home / "job")
        deliver()
        deliver()
        finished = new_job()
        assert_matches_sql(finished.catch_up(), EXPECTED_SQL_BY_JOB[job], folder)
        if job not in (*ACTION_STREAM_JOBS, ingest.FeedHealth):
            assert_matches_sql(finished.quarantine(), AD_CLICK_REJECTS_SQL, folder)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "write_once", crashes.wrap(storage.write_once))
        patch.setattr(storage, "append_files", crashes.wrap(storage.append_files))
        yield start_cases(test_job_survives_stops_and_crashes, check)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_survives_stops_and_crashes(job, outcomes, request):
    outcomes[request.node.callspec.id].result()
