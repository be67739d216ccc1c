"""Data skew tests: hot keys from a crawler or duplicate rows must not land in a single window partition or task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoptrail.models.payment import predict_session_payments
from shoptrail.models.recommendations import recommend_products
from shoptrail.operators.aggregates import salted_join, with_share
from shoptrail.operators.bans import anti_join_blacklist
from shoptrail.operators.clicks import parse_ad_clicks
from shoptrail.plans import ads, fraud, navigation, orders, sessions, sketches
from shoptrail.schemas import BLACKLIST, AD_COUNTER_CARRYOVER, PRODUCTS
from shoptrail.session import default_settings
from shoptrail.streaming.conversions import ClickConversions
from tests.builders import Inbox, action, make_input_df, line, records
from tests.compare import executed_plan, measure_window_spill
from tests.events import max_shuffle_read_rows

NUM_ROWS = 150_000
MAX_WINDOW_ROWS = 10_000

# One third of the rows come from a single crawler and span several weeks. Another third are duplicates of one row.
SKEWED_KEY_EXPR = "case id % 3 when 0 then 0 when 1 then 1 else id div 30 + 2 end"
SECOND = "if(id % 3 = 1, 0, id * 20)"

ANALYSES = {
    "dwell time": lambda actions, clicks: navigation.page_dwell_time(actions),
    "dwell percentiles": lambda actions, clicks: sketches.dwell_percentiles(actions),
    "paths": lambda actions, clicks: navigation.top_page_paths(actions),
    "robots": lambda actions, clicks: sessions.robot_sessions(actions),
    "visits": lambda actions, clicks: sessions.visits_by_inactivity(actions),
    "payments": lambda actions, clicks: orders.order_payment_matching(actions)
    .groupBy("paid_at")
    .count(),
    "spikes": lambda actions, clicks: ads.ad_click_spikes(clicks),
    "landings": lambda actions, clicks: ads.ad_landing_rate(
        clicks, actions, landing_page=1
    ),
    "area hopping": lambda actions, clicks: fraud.area_hopping_users(
        clicks, clicks.limit(0)
    ),
}


@pytest.fixture
def actions(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "'2024-03-01' as date",
        f"{SKEWED_KEY_EXPR} as user_id",
        f"string({SKEWED_KEY_EXPR}) as session_id",
        "if(id % 3 = 1, 9L, id div 3 % 2) as page_id",
        f"string(timestamp_ntz '2024-03-01' + make_dt_interval(0, 0, 0, {SECOND})) as action_time",
        "-1L as click_category_id",
        *(
            f"if(id % 30 = 0, null, '1') as order_{entity}_ids"
            for entity in ("category", "product")
        ),
        *(f"'1' as pay_{entity}_ids" for entity in ("category", "product")),
    )


@pytest.fixture
def clicks(spark):
    line_expr = f"concat_ws(' ', (1709251200 + {SECOND}) * 1000, id % 6 = 0, 'city', {SKEWED_KEY_EXPR}, 'ad') as line"
    return parse_ad_clicks(
        spark.range(NUM_ROWS).selectExpr("id as record_id", line_expr)
    )


@pytest.fixture(autouse=True)
def large_windows_spill(spark):
    threshold_keys = (
        "spark.sql.windowExec.buffer.in.memory.threshold",
        "spark.sql.windowExec.buffer.spill.threshold",
    )
    with default_settings(spark, dict.fromkeys(threshold_keys, str(MAX_WINDOW_ROWS))):
        yield


def test_naive_window_spills_on_hot_key(actions):
    naive_df = actions.selectExpr(
        "lead(page_id) over (partition by session_id order by action_time) as next_page"
    )
    assert measure_window_spill(naive_df.distinct()) > 0


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_windows_do_not_spill_on_hot_keys(name, actions, clicks):
    result = ANALYSES[name](actions, clicks)
    assert measure_window_spill(result) == 0
    assert result.collect()


def test_with_share_uses_skew_join_for_hot_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 100 = 0, id, 0) as key", "id as value"
    )
    with default_settings(spark, skew_join_conf):
        total_df = with_share(skewed_df, ["key"], "value", "share").selectExpr(
            "sum(share)"
        )
        assert total_df.collect()[0][0] == pytest.approx(NUM_ROWS / 100)
    assert "skew=true" in executed_plan(total_df)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(1000).selectExpr("id", "if(id < 900, 0, id) as key")
    joined_df = salted_join(
        skewed_df,
        session.range(1000).selectExpr("id as key", "-id as value"),
        ["key"],
        "id",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.filter("value = -key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 800


def listed(df):
    return make_input_df(df.sparkSession, [{"user_id": "pest"}], BLACKLIST)


def with_tied_timestamps(actions):
    """Give all of a user's actions the same timestamp and turn every seventh action into a payment."""
    action_time = F.expr(
        "string(timestamp_ntz '2024-03-01' + make_dt_interval(0, 0, 0, user_id))"
    )
    return actions.withColumns(
        {
            "action_time": action_time,
            "order_category_ids": F.expr("if(page_id = 0, null, '1')"),
        }
    )


ROW_JOINS = {
    "paid orders": lambda actions, clicks: orders.order_payment_matching(
        with_tied_timestamps(actions).withColumn(
            "session_id", F.expr("md5(string(click_product_id))")
        )
    ),
    "session openings": lambda actions, clicks: predict_session_payments(
        with_tied_timestamps(actions).withColumn("search_keyword", F.lit("")),
        "2024-03-01",
    ),
    "unbanned clicks": lambda actions, clicks: anti_join_blacklist(
        clicks, listed(clicks)
    ),
    "product lines": lambda actions, clicks: orders.purchase_product_lines(
        actions, make_input_df(actions.sparkSession, [{"product_id": 0}], PRODUCTS)
    ),
    "without robots": lambda actions, clicks: sessions.exclude_robot_sessions(
        actions, min_actions=1
    ),
    "ban evidence": lambda actions, clicks: fraud.blacklist_audit(
        clicks,
        blacklist=listed(clicks),
        carryover=make_input_df(clicks.sparkSession, [], AD_COUNTER_CARRYOVER),
    ),
    "recommendations": lambda actions, clicks: recommend_products(
        actions.withColumn("click_category_id", actions.page_id), "2025-01-01"
    ),
}


@pytest.fixture
def session(spark):
    """Return a SparkSession with broadcast joins disabled and low skew thresholds, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("name", ROW_JOINS)
def test_row_level_join_splits_hot_key_without_broadcast(session, tmp_path, name):
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) as owner"
    )
    actions = skewed_df.selectExpr(
        "owner as user_id",
        "string(owner) as session_id",
        "id % 7 as page_id",
        "string(timestamp_ntz '2024-03-01' + make_dt_interval(0, 0, 0, id)) as action_time",
        "-1L as click_category_id",
        "id as click_product_id",
        *(
            f"string(owner) as {stage}_{entity}_ids"
            for stage in ("order", "pay")
            for entity in ("category", "product")
        ),
    )
    line_expr = (
        "concat_ws(' ', 1709251200000 + id, 'area', 'city', owner, 'ad') as line"
    )
    clicks = parse_ad_clicks(
        skewed_df.selectExpr(
            "id as record_id", "timestamp_seconds(id) as arrived_at", line_expr
        )
    )
    if name == "recommendations":
        actions = actions.filter("user_id < 100")

    def run_join() -> None:
        ROW_JOINS[name](actions, clicks).write.format("noop").mode("append").save()

    assert 0 < max_shuffle_read_rows(session, tmp_path / "events", run_join) < 20_000


@pytest.mark.parametrize("earlier_batches", [0, 4])
def test_streaming_click_order_join_splits_hot_key_across_tasks(
    session, tmp_path, earlier_batches
):
    clicks = Inbox(tmp_path / "clicks")
    actions = Inbox.for_actions(tmp_path / "actions")
    job = ClickConversions(session, clicks.source(), tmp_path / "job", actions.source())
    click_records = records(
        [(0, line(0, 0 if i % 10 else i, i)) for i in range(40_000)]
    )
    num_files = max(1, earlier_batches)
    for file_index in range(num_files):
        clicks.deliver(click_records[file_index::num_files])
    if earlier_batches:
        job.catch_up()
    actions.deliver(
        [
            action(str(user), 1, user_id=user, order_category_ids="1")
            for user in range(0, 40_000, 10)
        ]
    )
    assert (
        0 < max_shuffle_read_rows(session, tmp_path / "events", job.catch_up) < 20_000
    )
    assert job.result().count() == 40_000


def test_hot_keys_are_counted_exactly(actions):
    actual = sorted(navigation.page_dwell_time(actions).collect())
    assert actual == [(0, 50_000, 60_000), (1, 24_999 + 20_000, 60_000), (9, 49_999, 0)]
