"""Boundary-value tests for the built-in queries, with hand-computed expected results."""

from __future__ import annotations

import pytest

from shoptrail.queries import ads, catalogue, navigation, users
from shoptrail.schemas import ACTIONS, AD_LOG, BLACKLIST, AD_COUNTER_CARRYOVER
from tests.builders import action, time_at, line, records, write_tables
from tests.compare import assert_rows_equal

DAY, MIDNIGHT = 86_400, 14 * 3600


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, actions=(), lines=(), blacklist=(), **tables):
        base_tables = {
            ACTIONS: actions,
            AD_LOG: records([(0, text) for text in lines]),
            BLACKLIST: [{"user_id": user} for user in blacklist],
        }
        return query(spark, write_tables(tmp_path, base_tables | tables))

    return run_query


def test_carryover_count_of_99_blacklists_on_first_click(run):
    balances = [
        {"counter_key": f"2024-03-01_1_{user}", "store_name": store, "balance": balance}
        for user, store, balance in [
            ("a", "date:ads:user:click", 99),
            ("b", "date:ads:user:click", 98),
            ("c", "date:ads:user:click", 97),
            ("d", "date:area:city:ads", 99),
            ("listed", "date:ads:user:click", 99),
        ]
    ]
    lines = [line(0, user) for user in ("a", "b", "c", "d", "listed")] * 2 + [
        line(0, "a", "other")
    ]
    result_df = run(
        ads.blacklist_audit,
        lines=lines,
        blacklist=["listed"],
        **{AD_COUNTER_CARRYOVER: balances},
    )
    assert_rows_equal(
        result_df,
        [
            ("a", 1, time_at(0), "2024-03-01", "1", 99, 2),
            ("b", 7, time_at(0), "2024-03-01", "1", 98, 0),
        ],
    )


def test_payment_is_attributed_to_last_click_within_24_hours(run):
    payments = [
        action(None, DAY, user_id=user, pay_category_ids="1") for user in (1, 1, 2, 3)
    ]
    lines = [
        line(0, 1, "just"),
        line(-0.001, 2, "stale"),
        line(DAY + 0.001, 2, "after"),
    ]
    lines += [line(DAY, 3, "tied"), line(DAY, 3, "last"), line(DAY, "003", "padded")]
    unattributed = [(ad, 1, 0, 0) for ad in ("stale", "after", "tied", "padded")]
    assert_rows_equal(
        run(ads.ad_payment_attribution, payments, lines),
        [("just", 1, 2, 1), ("last", 1, 1, 1), *unattributed],
    )


def test_rollup_counts_distinct_users_and_separates_same_named_cities(run):
    lines = [
        line(0, 1, 1, "north", "alby"),
        line(0, 1, 2, "north", "berg"),
        line(MIDNIGHT, 2, 1, "south", "alby"),
    ]
    assert_rows_equal(
        run(ads.ad_click_rollup, lines=lines),
        [
            ("city", "2024-03-01", "north", "alby", 1, 1, 1),
            ("city", "2024-03-01", "north", "berg", 1, 1, 1),
            ("city", "2024-03-02", "south", "alby", 1, 1, 1),
            ("area", "2024-03-01", "north", None, 2, 1, 2),
            ("area", "2024-03-02", "south", None, 1, 1, 1),
            ("day", "2024-03-01", None, None, 2, 1, 2),
            ("day", "2024-03-02", None, None, 1, 1, 1),
            ("all", None, None, None, 3, 2, 2),
        ],
    )


def test_100th_daily_click_makes_earlier_clicks_unbillable(run):
    lines = [line(0, "bot"), line(MIDNIGHT - 0.001, "keen"), line(0, "listed")]
    lines += [line(MIDNIGHT, "bot")] * 100 + [line(MIDNIGHT, "keen")] * 99
    result_df = run(ads.billable_ad_clicks, lines=lines, blacklist=["listed"])
    assert_rows_equal(
        result_df,
        [("2024-03-01", "1", 3, 2, 1, 1), ("2024-03-02", "1", 199, 100, 99, 1)],
    )


def test_fraud_ring_requires_20_clicks_in_one_clock_hour_and_is_transitive(run):
    lines = [
        line(0, 9),
        line(3599.999, 10),
        line(7200, 10, 2),
        line(7200, 11, 2),
        line(3600, "later"),
    ] * 20
    result_df = run(
        ads.click_fraud_rings, lines=lines + [line(0, "few")] * 19, blacklist=["11"]
    )
    assert_rows_equal(result_df, [(user, "10", 3, 1) for user in ("9", "10", "11")])


def test_previous_rank_uses_prior_calendar_day_even_outside_top_10(run):
    clicks = [(0, category) for category in range(10, 21)] + [(1, 20), (1, 30), (3, 20)]
    result_df = run(
        catalogue.category_rank_movers,
        [
            action(second=day * DAY, click_category_id=category)
            for day, category in clicks
        ],
    )
    first_day = [("2024-03-01", str(9 + rank), rank, 1, None) for rank in range(1, 11)]
    later_days = [
        ("2024-03-02", "20", 1, 1, 11),
        ("2024-03-02", "30", 2, 1, None),
        ("2024-03-04", "20", 1, 1, None),
    ]
    assert_rows_equal(result_df, first_day + later_days)


def test_cohort_week_ends_on_sunday(run):
    visits = [
        (1, "02-26"),
        (2, "03-03"),
        (2, "03-04"),
        (3, "03-04"),
        (1, "03-18"),
        (1, "03-24"),
        (4, "02-30"),
    ]
    assert_rows_equal(
        run(
            users.weekly_retention,
            [action(user_id=user, date=f"2024-{day}") for user, day in visits],
        ),
        [
            ("2024-02-26", 0, 2, 2, 1.0),
            ("2024-02-26", 1, 2, 1, 0.5),
            ("2024-02-26", 3, 2, 1, 0.5),
            ("2024-03-04", 0, 1, 1, 1.0),
        ],
    )


def test_weekly_active_users_look_back_six_days_across_date_gaps(run):
    visits = [(1, 0, "a"), (1, 0, "a"), (2, 6, None), (2, 7, "b"), (3, 7, "c")]
    result_df = run(
        users.daily_active_users,
        [
            action(session_id, day * DAY, user_id=user)
            for user, day, session_id in visits
        ],
    )
    assert_rows_equal(
        result_df,
        [
            ("2024-03-01", 1, 1, 1, 1),
            ("2024-03-07", 1, 1, 0, 2),
            ("2024-03-08", 2, 1, 2, 2),
        ],
    )


def test_click_is_attributed_to_last_search_of_any_age_with_ties_broken_by_keyword(run):
    searches = [
        action("s", 10, search_keyword=" Tent"),
        action("s", 10, search_keyword="wok"),
    ]
    clicks = [action("s", second, click_category_id=1) for second in (9, 10, 9 * DAY)]
    other_sessions = [
        action("t", 0, search_keyword="tent"),
        action("u", 20, click_category_id=1, search_keyword="wok"),
    ]
    result_df = run(navigation.search_click_through, searches + clicks + other_sessions)
    assert_rows_equal(result_df, [("tent", 2, 2, 1.0), ("wok", 1, 0, 0.0)])


def test_session_spans_midnight_and_breaks_ties_by_page(run):
    rows = [
        action("s", 0, 5, user_id=8, search_keyword="tent"),
        action("s", 0, 4, user_id=8, click_category_id=1, order_category_ids="1"),
        action("s", DAY, 4, user_id=3, order_category_ids="1", pay_category_ids="1"),
        action("s", DAY, 7, user_id=8, order_category_ids=" ", pay_category_ids="1"),
        action("s", action_time="2024-02-30 10:00:00"),
        action(None),
    ]
    assert_rows_equal(
        run(navigation.session_summary, rows),
        [("s", 3, time_at(0), time_at(DAY), DAY, 4, 7, 4, 3, 1, 1, 1, 1)],
    )


def test_lateness_bucket_upper_bound_is_inclusive(run):
    ad_log = records([(delay, line(0)) for delay in (-5, 1, 1.001, 4, 4.001)])
    result_df = run(ads.click_lateness_profile, **{AD_LOG: ad_log})
    assert_rows_equal(result_df, [(1, 2, 0.6), (2, 1, 0.4), (4, 1, 0.2), (8, 1, 0.0)])


def test_bot_detection_requires_30_actions_in_under_60_seconds(run):
    bot_actions = [
        action("robot", second, click_category_id=1) for second in [0] * 29 + [59]
    ]
    human_actions = [
        action("person", second, click_category_id=2) for second in [0] * 29 + [60]
    ]
    assert_rows_equal(
        run(catalogue.top_categories_without_robots, bot_actions + human_actions),
        [(1, "2", 30, 0, 0)],
    )
