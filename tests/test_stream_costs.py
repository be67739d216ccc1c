"""Test that the rows a micro-batch reads scale with the batch size, not with the job's history."""

from __future__ import annotations

from pathlib import Path

import pytest

from shoptrail.schemas import BLACKLIST, USERS
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sources.tables import read_table
from shoptrail.streaming.bans import BanningJob, BlacklistCounters, TopAdsAfterBans
from shoptrail.streaming.bursts import ClickBursts
from shoptrail.streaming.conversions import ClickConversions
from shoptrail.streaming.page_flow import PageConversion
from shoptrail.streaming.rankings import TopAdsPerArea
from shoptrail.streaming.serving import ServingStore
from shoptrail.streaming.totals import AdAudience
from tests.builders import Inbox, action, make_input_df, line, records, write_tables
from tests.compare import assert_rows_equal
from tests.events import rows_read, shuffled

JOBS = (
    BlacklistCounters,
    TopAdsPerArea,
    TopAdsAfterBans,
    ServingStore,
    AdAudience,
    ClickBursts,
    ClickConversions,
)


def rows_read_for_one_record(spark, work_dir: Path, job_cls, history_size: int) -> int:
    click_input = Inbox(work_dir / "clicks")
    action_input = Inbox.for_actions(work_dir / "actions")
    click_input.deliver(
        records([(0, line(0, user_id, user_id)) for user_id in range(history_size)])
    )
    action_input.deliver(
        [
            action(str(user_id), 1, user_id=user_id, order_category_ids="1")
            for user_id in range(history_size)
        ]
    )
    job_kwargs = {}
    if issubclass(job_cls, (BanningJob, AdAudience)):
        job_kwargs["blacklist"] = Blacklist(spark, str(work_dir / "blacklist"))
    if job_cls is AdAudience:
        tables_dir = write_tables(
            work_dir / "tables",
            {USERS: [{"user_id": user_id} for user_id in range(history_size)]},
        )
        job_kwargs["users"] = read_table(spark, tables_dir, USERS)
    if job_cls is ClickConversions:
        job_kwargs["action_source"] = action_input.source()
    job_input = action_input if job_cls is PageConversion else click_input

    def process_one_record() -> None:
        job_input.deliver(
            [action("7", 2, 2)]
            if job_input is action_input
            else records([(1, line(1, 7, 7))], first_id=0)
        )
        query.processAllAvailable()

    query = job_cls(spark, job_input.source(), work_dir / "job", **job_kwargs).start(
        "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        return rows_read(spark, work_dir / "events", process_one_record)
    finally:
        query.stop()


@pytest.mark.parametrize("job", [*JOBS, PageConversion], ids=lambda job: job.__name__)
def test_rows_read_per_record_do_not_scale_with_history(spark, tmp_path, job):
    small_history_reads, large_history_reads = (
        rows_read_for_one_record(spark, tmp_path / str(size), job, size)
        for size in (3_000, 30_000)
    )
    assert 0 < large_history_reads <= 1.5 * small_history_reads


# The salted join that drops an unmatched click shuffles the row once and its join key twice.
@pytest.mark.parametrize(
    "cost, per_click", [(rows_read, 1), (shuffled, 3)], ids=["read", "shuffled"]
)
def test_click_without_matching_order_is_read_once_and_dropped_by_first_join(
    spark, tmp_path, cost, per_click
):
    click_input = Inbox(tmp_path / "clicks")
    action_input = Inbox.for_actions(tmp_path / "actions")
    click_input.deliver(records([(0, line(0, user_id)) for user_id in range(5_000)]))
    action_input.deliver(
        [
            action(None, 1, user_id=user_id, order_category_ids="1")
            for user_id in range(10)
        ]
    )
    job = ClickConversions(
        spark, click_input.source(), tmp_path / "job", action_input.source()
    )
    assert (
        0 < cost(spark, tmp_path / "events", job.catch_up) < 5_000 * per_click + 1_000
    )
    assert job.result().count() == 10


def test_serving_store_shuffles_batch_intervals_once_to_find_users_to_ban(
    spark, tmp_path
):
    click_input = Inbox(tmp_path / "clicks")
    blacklist = Blacklist(spark, str(tmp_path / "blacklist"))
    normal_clicks = [
        (5 * interval, line(0, user_id))
        for user_id in range(100)
        for interval in range(50)
    ]
    click_input.deliver(records(normal_clicks + [(0, line(0, "bot"))] * 100))
    job = ServingStore(spark, click_input.source(), tmp_path / "job", blacklist)
    assert (
        0
        < shuffled(spark, tmp_path / "events", job.catch_up)
        < 1.2 * len(normal_clicks)
    )
    assert [member.user_id for member in blacklist.members().collect()] == ["bot"]


def test_serving_store_reads_without_shuffle_after_single_batch_replay(spark, tmp_path):
    click_input = Inbox(tmp_path / "clicks")
    blacklist = Blacklist(spark, str(tmp_path / "blacklist"))
    # The null, empty and duplicate user IDs are synthetic edge cases.
    blacklist.carry_over(
        make_input_df(
            spark,
            [{"user_id": user_id} for user_id in (None, "", "old", "old")],
            BLACKLIST,
        )
    )
    click_input.deliver(
        records([(0, line(0, user_id)) for user_id in ("old", "bot")] * 2)
    )
    store_df = ServingStore(
        spark, click_input.source(), tmp_path / "job", blacklist, threshold=2
    ).catch_up()
    assert_rows_equal(
        store_df.filter("store_name = 'blacklist'").select("field"),
        [(None,), ("",), ("old",), ("bot",)],
    )
    assert shuffled(spark, tmp_path / "events", store_df.collect) == 0
