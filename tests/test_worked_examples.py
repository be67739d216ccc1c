"""Test the core batch reports and streaming jobs against small, hand-computed examples."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.plans import categories, navigation
from shoptrail.schemas import BLACKLIST, USERS
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sources.streams import TEXT, Endpoint
from shoptrail.streaming.bans import BlacklistCounters, ClickBlacklist, TopAdsAfterBans
from shoptrail.streaming.bursts import ClickBursts
from shoptrail.streaming.conversions import ClickConversions
from shoptrail.streaming.ingest import ClickIngest, LatestClicks
from shoptrail.streaming.page_flow import PageConversion
from shoptrail.streaming.rankings import TopAdsPerArea
from shoptrail.streaming.serving import ServingStore
from shoptrail.streaming.totals import AdAudience, AdClickTotals
from shoptrail.streaming.trend import ClickTrend, TrendChartFeed
from tests.builders import Inbox, action, time_at, make_input_df, line, records
from tests.compare import assert_rows_equal

SECONDS_TO_MIDNIGHT = 14 * 3600

SESSION_ACTIONS = [
    action("s1", 0, 1, click_category_id=1),
    action("s1", 10, 2, click_category_id=1),
    action("s1", 15, 3, order_category_ids="1,2"),
    action("s1", 15, 4, pay_category_ids="2"),
    action("s_2", 3600, 1, click_category_id=2, order_category_ids="3"),
    action("s_2", 3603, 9, order_category_ids=" ", pay_category_ids="3,3,"),
    action("s_2", 3604, 2, click_category_id=1),
    action("s3", SECONDS_TO_MIDNIGHT - 3, 1, click_category_id=2),
    action("s3", SECONDS_TO_MIDNIGHT + 4, 2, click_category_id=10),
    action("s4", SECONDS_TO_MIDNIGHT + 9 * 3600, 1, click_category_id=9),
]

# With a threshold of three, user 1 is blacklisted in the second batch, and user 2 by a late click in the third.
BATCHES = [
    [
        line(1, 1, 1),
        line(2, 1, 1),
        line(3, 2, 1, city="berg"),
        line(4, 2, 2, "south", "cove"),
    ],
    [line(10, 1, 1), line(12, 1, 1, city="berg"), line(19.999, 2, 2)],
    [
        line(21, 1, 3),
        line(22, 3, 4, city="berg") + " extra",
        line(5, 2, 2, "south", "cove"),
        "oops",
    ],
]
ARRIVAL_SECONDS = (4, 19.999, 25)


def batch_records(batch_index: int) -> list[dict]:
    return records(
        [(ARRIVAL_SECONDS[batch_index], text) for text in BATCHES[batch_index]],
        first_id=10 * batch_index,
    )


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def full_inbox(inbox):
    for batch_index in range(len(BATCHES)):
        inbox.deliver(batch_records(batch_index))
    return inbox


@pytest.fixture
def blacklist(spark, tmp_path):
    return Blacklist(spark, str(tmp_path / "blacklist"))


def test_top_categories_rank_by_clicks_then_orders_then_payments_then_id_string(spark):
    expected = [
        (1, "1", 3, 1, 0),
        (2, "2", 2, 1, 1),
        (3, "10", 1, 0, 0),
        (4, "9", 1, 0, 0),
        (5, "3", 0, 0, 2),
    ]
    assert_rows_equal(
        categories.top_categories(
            make_input_df(spark, SESSION_ACTIONS), start=" ", end=""
        ),
        expected,
    )


def test_top_sessions_for_top_two_categories(spark):
    result_df = categories.top_sessions_per_category(
        make_input_df(spark, SESSION_ACTIONS), n_categories=2
    )
    assert_rows_equal(
        result_df,
        [("1", "s1", 1, 2), ("1", "s_2", 2, 1), ("2", "s3", 1, 1), ("2", "s_2", 2, 1)],
    )


def test_page_conversion_ignores_indirect_transitions_and_truncates_sessions_to_date_range(
    spark,
):
    actions_df = make_input_df(spark, SESSION_ACTIONS)
    flow = [1, 2, 3, 4, 5]
    assert_rows_equal(
        navigation.page_conversion(actions_df, flow),
        [(1, 2, 2, 4, 0.5), (2, 3, 1, 3, 1 / 3), (3, 4, 1, 1, 1.0)],
    )
    first_day_df = navigation.page_conversion(actions_df, flow, end="2024-03-01")
    assert_rows_equal(
        first_day_df, [(1, 2, 1, 3, 1 / 3), (2, 3, 1, 2, 0.5), (3, 4, 1, 1, 1.0)]
    )
    assert_rows_equal(navigation.page_conversion(actions_df, [1]), [])


def test_dwell_time_is_attributed_to_previous_page_and_rounded_down(spark):
    assert_rows_equal(
        navigation.page_dwell_time(make_input_df(spark, SESSION_ACTIONS)),
        [(1, 3, 6666), (2, 1, 5000), (3, 1, 0), (9, 1, 1000)],
    )


def test_page_flow_supports_repeated_pages(spark):
    rows = [action("copies", 0, 2)] * 2 + [
        action("copies", 9000, 3),
        action("once", 0, 2),
        action("once", 1, 3),
    ]
    actions_df = make_input_df(spark, rows)
    flow = [2, 2, 3, 2, 3]
    expected_funnel = [
        (1, 2, 2, None),
        (2, 2, 1, 0.5),
        (3, 3, 1, 1.0),
        (4, 2, 0, 0.0),
        (5, 3, 0, None),
    ]
    assert_rows_equal(navigation.ordered_page_funnel(actions_df, flow), expected_funnel)
    assert_rows_equal(
        navigation.page_conversion(actions_df, flow),
        [(2, 2, 1, 3, 1 / 3), (2, 3, 2, 3, 2 / 3)],
    )


@pytest.mark.parametrize("length", [2, 3, 5])
def test_page_paths_include_duplicate_rows_and_span_hour_boundaries(spark, length):
    pages = [1, 1, 1, 1, 2, 3, 3, 1, 1]
    seconds = [0, 0, 0, 0, 4000, 8000, 8000, 12000, 12001]
    actions_df = make_input_df(
        spark, [action("s", second, page) for second, page in zip(seconds, pages)]
    )
    expected_counts = Counter(
        "-".join(map(str, pages[start : start + length]))
        for start in range(len(pages) - length + 1)
    )
    assert_rows_equal(
        navigation.top_page_paths(actions_df, length).select(
            "page_path", "occurrence_count"
        ),
        expected_counts.items(),
    )


def test_blacklist_updates_incrementally_across_batches(
    spark, tmp_path, inbox, blacklist
):
    for batch_index, expected_users in enumerate([[], ["1"], ["1", "2"]]):
        inbox.deliver(batch_records(batch_index))
        job = ClickBlacklist(
            spark, inbox.source(), tmp_path / "job", blacklist, threshold=3
        )
        assert_rows_equal(job.catch_up(), [(user, True) for user in expected_users])
    assert list(
        (tmp_path / "job/checkpoint").rglob("*.changelog")
    ), "the state should be in RocksDB"


def test_blacklist_drops_clicks_beyond_max_lateness(spark, tmp_path, inbox, blacklist):
    week_seconds = 7 * 86400
    for lines in (
        [line(0, "slow")],
        [line(week_seconds, "quick")],
        [line(week_seconds, "quick")],
        [line(1, "slow")],
    ):
        inbox.deliver(records([(week_seconds, text) for text in lines]))
    job = ClickBlacklist(
        spark,
        inbox.source(),
        tmp_path / "job",
        blacklist,
        threshold=2,
        max_lateness="1 day",
    )
    assert_rows_equal(job.catch_up(), [("quick", True)])


@pytest.mark.parametrize("enforce", [True, False])
def test_counts_all_clicks_in_batch_that_reaches_threshold(
    spark, tmp_path, full_inbox, blacklist, enforce
):
    job = BlacklistCounters(
        spark,
        full_inbox.source(),
        tmp_path / "job",
        blacklist,
        threshold=3,
        enforce=enforce,
    )
    expected = [
        ("1", "1", 4, True),
        ("1", "2", 1, True),
        ("2", "2", 3, True),
        ("4", "3", 1, False),
    ]
    assert_rows_equal(
        job.catch_up().drop("day"),
        expected if enforce else [*expected, ("3", "1", 1, True)],
    )


def test_running_jobs_pick_up_external_blacklist_updates(
    spark, tmp_path, inbox, blacklist
):
    external_writer = Inbox(tmp_path / "blacklist", BLACKLIST)
    counters_job = BlacklistCounters(
        spark, inbox.source(), tmp_path / "counters", blacklist
    )
    audience_job = AdAudience(
        spark,
        inbox.source(),
        tmp_path / "audience",
        make_input_df(spark, [], USERS),
        blacklist,
    )
    queries = [
        counters_job.start("100 milliseconds"),
        audience_job.start("100 milliseconds"),
    ]
    try:
        for second in (0, 10):
            inbox.deliver(
                records(
                    [(second, line(second, "pest")), (second, line(second, "guest"))]
                )
            )
            for query in queries:
                query.processAllAvailable()
            external_writer.deliver([{"user_id": "pest"}])
    finally:
        for query in queries:
            query.stop()
    assert_rows_equal(
        counters_job.result().drop("day", "ad_id"),
        [("pest", 1, True), ("guest", 2, False)],
    )
    assert_rows_equal(audience_job.result(), [("1", "unknown", "unknown", 3)])


def test_totals_from_text_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for batch_index, lines in enumerate(BATCHES):
        (tmp_path / "inbox" / f"{batch_index}.txt").write_text("\n".join(lines))
    job = AdClickTotals(
        spark,
        Endpoint.files(tmp_path / "inbox", TEXT, maxFilesPerTrigger="1"),
        tmp_path / "job",
    )
    alby_totals = [("alby", "1", 3), ("alby", "2", 1), ("alby", "3", 1)]
    assert_rows_equal(
        job.catch_up().drop("day", "area"),
        [*alby_totals, ("berg", "1", 2), ("berg", "4", 1), ("cove", "2", 2)],
    )
    assert_rows_equal(job.quarantine().select("line", "reason"), [("oops", "short")])


@pytest.fixture
def text_source(tmp_path):
    (tmp_path / "lines").mkdir()
    return Endpoint.files(tmp_path / "lines", TEXT)


def test_duplicate_text_lines_are_preserved_across_batches(
    spark, tmp_path, text_source
):
    orders_input = Inbox.for_actions(tmp_path / "actions")
    orders_input.deliver([action(None, 5, order_category_ids="1")])
    for filename, lines in (
        ("first", [line(0)] * 3),
        ("second", [line(0, "stranger")]),
    ):
        (tmp_path / "lines" / filename).write_text("\n".join(lines) + "\n")
        assert (
            ClickConversions(
                spark, text_source, tmp_path / "job", orders_input.source()
            )
            .catch_up()
            .count()
            == 3
        )


def test_text_lines_get_unique_record_ids_and_last_line_is_latest_click(
    spark, tmp_path, text_source
):
    for filename in ("first", "second"):
        (tmp_path / "lines" / filename).write_text(
            "\r\n".join([line(0), "", *(line(0, ad=ad) for ad in range(10))])
        )
    ingest_job = ClickIngest(spark, text_source, tmp_path / "ingest")
    assert ingest_job.catch_up().select("record_id").distinct().count() == 22
    assert_rows_equal(
        ingest_job.quarantine().select("line", "reason"), [("", "empty")] * 2
    )
    assert (
        LatestClicks(spark, text_source, tmp_path / "latest").catch_up().first().ad_id
        == "9"
    )


def test_strict_order_fails_on_out_of_order_batch_that_would_backdate_a_ban(
    spark, tmp_path, inbox, blacklist
):
    def make_job(**kwargs):
        return BlacklistCounters(
            spark, inbox.source(), tmp_path / "job", blacklist, threshold=3, **kwargs
        )

    inbox.deliver(records([(60, line(60, "bot"))] * 3))
    inbox.deliver(records([(0, line(0, "guest"))] * 2))
    assert_rows_equal(
        make_job().catch_up().select("user_id", "click_count"),
        [("bot", 3), ("guest", 2)],
    )
    inbox.deliver(records([(0, line(0, "bot"))] * 3))
    with pytest.raises(
        StreamingQueryException, match="arrived before those of an earlier batch"
    ):
        make_job().catch_up()
    assert_rows_equal(
        make_job().result().select("user_id", "click_count"), [("bot", 3), ("guest", 2)]
    )
    assert_rows_equal(
        make_job(strict_order=False).catch_up().select("user_id", "click_count"),
        [("bot", 6), ("guest", 2)],
    )


def test_serving_store_sums_colliding_fields_without_blacklisting_their_users(
    spark, tmp_path, inbox, blacklist
):
    inbox.deliver(
        records(
            [
                (0, line(0, "b_c", "a")),
                (0, line(0, "c", "a_b")),
                *[(0, line(0, "bot", "a"))] * 2,
            ]
        )
    )
    inbox.deliver(records([(5, line(5, "bot", "a"))]))
    assert_rows_equal(
        ServingStore(
            spark, inbox.source(), tmp_path / "job", blacklist, threshold=2
        ).catch_up(),
        [
            ("blacklist", "bot", None),
            ("date:ads:user:click", "2024-03-01_a_b_c", "2"),
            ("date:ads:user:click", "2024-03-01_a_bot", "2"),
            ("date:area:city:ads", "2024-03-01_north_alby_a", "4"),
            ("date:area:city:ads", "2024-03-01_north_alby_a_b", "1"),
            ("top3_ads_per_day:2024-03-01", "north", '[{"a":4},{"a_b":1}]'),
        ],
    )


def test_serving_store_sums_user_clicks_across_cities_and_deduplicates_blacklist(
    spark, tmp_path, inbox, blacklist
):
    # The malformed rows are synthetic test data.
    blacklist.carry_over(
        make_input_df(
            spark, [{"user_id": user} for user in (None, "", "old", "old")], BLACKLIST
        )
    )
    inbox.deliver(
        records([(0, None), (0, ""), (0, line(0, "old")), (0, line(0, "bot"))])
    )
    inbox.deliver([])
    inbox.deliver(
        records([(5, line(5, "bot", city="boda"))]) * 2 + records([(5, line(5, "bot"))])
    )
    inbox.deliver(records([(10, line(10, "bot"))]))
    assert_rows_equal(
        ServingStore(
            spark, inbox.source(), tmp_path / "job", blacklist, threshold=4
        ).catch_up(),
        [
            *(("blacklist", user, None) for user in (None, "", "old", "bot")),
            ("date:ads:user:click", "2024-03-01_1_bot", "4"),
            ("date:area:city:ads", "2024-03-01_north_alby_1", "4"),
            ("date:area:city:ads", "2024-03-01_north_boda_1", "2"),
            ("top3_ads_per_day:2024-03-01", "north", '[{"1":6}]'),
        ],
    )


def test_chart_feed_prints_closed_windows_when_duration_is_not_a_multiple_of_slide(
    spark, tmp_path, inbox, capsys
):
    inbox.deliver(records([(14, line(14)), (15, line(3))]))
    inbox.deliver(records([(75, "oops")]))
    job = TrendChartFeed(
        spark, inbox.source(), tmp_path / "job", window_seconds=60, slide_seconds=25
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    first_bucket = "(2024-03-01 10:00:00,1)"
    second_bucket = "(2024-03-01 10:00:10,1)"
    expected_charts = [
        (time_at(25), 2, f"{first_bucket}\n{second_bucket}"),
        (time_at(50), 2, f"{first_bucket}\n{second_bucket}"),
        (time_at(75), 1, first_bucket),
    ]
    assert_rows_equal(job.result(), expected_charts)
    assert capsys.readouterr().out == "".join(
        f"Clicks until {window_end}\n{chart}\n"
        for window_end, _, chart in expected_charts
    )


def test_top_ads_aggregate_across_cities_and_rewrite_only_changed_areas(
    spark, tmp_path, full_inbox
):
    job = TopAdsPerArea(spark, full_inbox.source(), tmp_path / "job")
    assert_rows_equal(
        job.catch_up().drop("day"),
        [("north", '[{"1":5},{"2":1},{"3":1}]'), ("south", '[{"2":2}]')],
    )
    assert_rows_equal(job.rankings.table.changes(1).select("area"), [("north",)])


def test_outranked_ad_is_removed_from_top_n(spark, tmp_path, inbox, blacklist):
    inbox.deliver(records([(0, line(0, "bot", "old"))] * 2))
    inbox.deliver(
        records(
            [(5, line(5, "bot", "old"))] * 9
            + [(5, line(5, user, "new")) for user in "abc"]
        )
    )
    job = TopAdsAfterBans(
        spark, inbox.source(), tmp_path / "job", blacklist, threshold=2, n=1
    )
    assert_rows_equal(job.catch_up(), [("2024-03-01", "north", "new", 1, 3)])


def test_trend_windows_by_arrival_time_and_buckets_by_event_time(
    spark, tmp_path, full_inbox, capsys
):
    trend_rows = (
        ClickTrend(spark, full_inbox.source(), tmp_path / "job", show=True)
        .catch_up()
        .collect()
    )
    assert_rows_equal(
        [row[1:] for row in trend_rows if row.window_end == time_at(30)],
        [(time_at(0), 5), (time_at(10), 3), (time_at(20), 2)],
    )
    assert_rows_equal(
        [row[1:] for row in trend_rows if row.window_end == time_at(80)],
        [(time_at(0), 1), (time_at(20), 2)],
    )
    assert capsys.readouterr().out.splitlines() == [
        "Clicks until 2024-03-01 10:00:10",
        "(2024-03-01 10:00:00,4)",
        "Clicks until 2024-03-01 10:00:20",
        "(2024-03-01 10:00:00,4)",
        "(2024-03-01 10:00:10,3)",
    ]


def test_late_click_merges_two_bursts(spark, tmp_path, inbox):
    job = ClickBursts(spark, inbox.source(), tmp_path / "job", min_clicks=2)
    inbox.deliver(records([(100, line(second)) for second in (0, 1, 61, 62)]))
    assert_rows_equal(
        job.catch_up(),
        [
            ("1", "1", time_at(0), time_at(1), 2),
            ("1", "1", time_at(61), time_at(62), 2),
        ],
    )
    inbox.deliver(records([(900_000, line(31))]))
    assert_rows_equal(job.catch_up(), [("1", "1", time_at(0), time_at(62), 5)])


def test_burst_spanning_midnight_is_detected_when_each_day_is_below_min_clicks(
    spark, tmp_path, inbox
):
    for second in (SECONDS_TO_MIDNIGHT - 30, SECONDS_TO_MIDNIGHT):
        inbox.deliver(records([(second, line(second))]))
    job = ClickBursts(spark, inbox.source(), tmp_path / "job", min_clicks=2)
    assert_rows_equal(
        job.catch_up(),
        [
            (
                "1",
                "1",
                time_at(SECONDS_TO_MIDNIGHT - 30),
                time_at(SECONDS_TO_MIDNIGHT),
                2,
            )
        ],
    )


def test_late_action_between_two_pages_retracts_their_transition(spark, tmp_path):
    actions_input = Inbox.for_actions(tmp_path / "actions")
    job = PageConversion(spark, actions_input.source(), tmp_path / "job", flow=[1, 2])
    actions_input.deliver([action("s", 0, 1), action("s", 10 * 86400, 2)])
    assert_rows_equal(job.catch_up(), [(1, 2, 1, 1, 1.0)])
    actions_input.deliver([action("s", 5 * 86400, 9)])
    assert_rows_equal(job.catch_up(), [])


def test_clicks_and_orders_join_across_midnight_regardless_of_arrival_order(
    spark, tmp_path, inbox
):
    orders_input = Inbox.for_actions(tmp_path / "actions")
    job = ClickConversions(
        spark, inbox.source(), tmp_path / "job", orders_input.source()
    )
    click_second = SECONDS_TO_MIDNIGHT - 600
    orders_input.deliver(
        [
            action(None, click_second + offset, order_category_ids="1")
            for offset in (-1, 1800, 1801)
        ]
    )
    assert_rows_equal(job.catch_up(), [])
    inbox.deliver(records([(900_000, line(click_second))]))
    assert_rows_equal(
        job.catch_up(),
        [(1, "1", "1", time_at(click_second), 1, time_at(click_second + 1800))],
    )
    orders_input.deliver(
        [action(None, SECONDS_TO_MIDNIGHT, order_category_ids="1")] * 2
    )
    assert_rows_equal(
        job.catch_up(),
        [(1, "1", "1", time_at(click_second), 3, time_at(SECONDS_TO_MIDNIGHT))],
    )


def test_late_order_preceding_click_does_not_affect_attributed_orders(
    spark, tmp_path, inbox
):
    orders_input = Inbox.for_actions(tmp_path / "actions")
    inbox.deliver(records([(0, line(3590))]))
    orders_input.deliver(
        [action(None, second, order_category_ids="1") for second in (3595, 5390)]
    )
    orders_input.deliver([action(None, 0, order_category_ids="1")])
    job = ClickConversions(
        spark, inbox.source(), tmp_path / "job", orders_input.source()
    )
    assert_rows_equal(job.catch_up(), [(1, "1", "1", time_at(3590), 2, time_at(3595))])


def test_conversions_count_duplicate_rows_and_skip_nulls(spark, tmp_path, inbox):
    orders_input = Inbox.for_actions(tmp_path / "actions")
    order = action(None, 60, order_category_ids="1")
    # The malformed rows are synthetic test data.
    inbox.deliver(
        records([(0, line(0)), (0, line(0)), (0, None), (0, ""), (0, line(0, "01"))])
    )
    orders_input.deliver(
        [order, order, order | {"user_id": None}, order | {"action_time": None}]
    )
    orders_input.deliver([])
    orders_input.deliver([order])
    job = ClickConversions(
        spark, inbox.source(), tmp_path / "job", orders_input.source()
    )
    assert_rows_equal(
        job.catch_up(),
        [(record_id, "1", "1", time_at(0), 3, time_at(60)) for record_id in (1, 2)],
    )
