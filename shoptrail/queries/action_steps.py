"""Individual batch report steps as standalone queries, for tracing report metrics back to the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import arrays, jsontext, text, times
from shoptrail.operators import actions, aggregates, ranking, sessions
from shoptrail.plans import categories
from shoptrail.plans.navigation import PURCHASE_FLOW
from shoptrail.queries import _sql as sql
from shoptrail.queries._defaults import END_DATE, START_DATE, TASK_ID
from shoptrail.schemas import ACTIONS, SCHEMAS, TASKS
from shoptrail.sinks import reports
from shoptrail.sources.conditions import START_DATE_FIELD
from shoptrail.sources.tables import read_actions, read_table

_ACTION_COLUMNS = ", ".join(SCHEMAS[ACTIONS])


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Filter actions to the default report date range."""
    return actions.filter_date_range(read_actions(spark, folder), START_DATE, END_DATE)


FILTER_DATE_RANGE_SQL = f"SELECT * FROM user_visit_action WHERE {sql.IN_DATE_RANGE}"


def classify_action(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each action as click, order, pay, search or other."""
    return actions.classify_action(read_actions(spark, folder))


CLASSIFY_ACTION_SQL = (
    f"SELECT {_ACTION_COLUMNS}, kind AS action_kind FROM {sql.ACTIONS}"
)


def is_not_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Count actions by which of the keyword, order and payment columns are non-blank."""
    flag_to_column = {
        "has_keyword": "search_keyword",
        "has_order": "order_category_ids",
        "has_pay": "pay_category_ids",
    }
    flags = [
        text.is_not_blank(column).alias(name) for name, column in flag_to_column.items()
    ]
    return (
        read_actions(spark, folder)
        .groupBy(*flags)
        .agg(F.count("*").alias("action_count"))
    )


IS_NOT_BLANK_SQL = f"""
SELECT {sql.not_blank("search_keyword")} AS has_keyword, {sql.not_blank("order_category_ids")} AS has_order,
    {sql.not_blank("pay_category_ids")} AS has_pay, count(*) AS action_count
FROM user_visit_action GROUP BY ALL"""


def parse_epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each action's timestamp string to epoch milliseconds, or null if it is invalid."""
    millis = times.parse_epoch_millis("action_time").alias("epoch_ms")
    return read_actions(spark, folder).select("session_id", "action_time", millis)


PARSE_EPOCH_MILLIS_SQL = (
    f"SELECT session_id, action_time, epoch_ms(ts) AS epoch_ms FROM {sql.ACTIONS}"
)


def explode_id_list(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each action's order category list into one row per entry."""
    exploded_df = actions.explode_id_list(
        read_actions(spark, folder), "order_category_ids", "category_id"
    )
    return exploded_df.select("session_id", "action_time", "line_no", "category_id")


EXPLODE_ID_LIST_SQL = f"""
SELECT session_id, action_time, generate_subscripts(ids, 1)::INT AS line_no, unnest(ids) AS category_id
FROM (SELECT *, {sql.entries("order_category_ids")} AS ids FROM user_visit_action)"""


def category_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks, orders and payments per category."""
    return categories.category_action_counts(read_actions(spark, folder))


CATEGORY_ACTION_COUNTS_SQL = f"SELECT category_id, {sql.STAGE_COUNTS} FROM {sql.exploded_actions('category')} GROUP BY ALL"


def with_task_id(spark: SparkSession, folder: str) -> DataFrame:
    """Add the run's task ID to the per-category action counts."""
    return reports.with_task_id(category_action_counts(spark, folder), TASK_ID)


WITH_TASK_ID_SQL = (
    f"SELECT '{TASK_ID}' AS task_id, * FROM ({CATEGORY_ACTION_COUNTS_SQL})"
)


def filter_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Filter actions to category clicks."""
    return actions.filter_clicks(read_actions(spark, folder))


FILTER_CLICKS_SQL = "SELECT * FROM user_visit_action WHERE click_category_id <> -1"


def semi_join_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return clicks on the top 10 categories within the default report date range."""
    filtered_df = filter_date_range(spark, folder)
    return categories.semi_join_top_categories(
        actions.filter_clicks(filtered_df), categories.top_categories(filtered_df)
    )


SEMI_JOIN_TOP_CATEGORIES_SQL = f"""
{FILTER_CLICKS_SQL} AND {sql.IN_DATE_RANGE}
    AND click_category_id::VARCHAR IN (SELECT category_id FROM {sql.TOP_CATEGORIES})"""


def category_session_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per category and session."""
    return categories.category_session_clicks(filter_clicks(spark, folder))


CATEGORY_SESSION_CLICKS_SQL = f"""
SELECT click_category_id::VARCHAR AS category_id, session_id, count(*) AS click_count
FROM ({FILTER_CLICKS_SQL}) WHERE session_id IS NOT NULL GROUP BY ALL"""


def top_n_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 sessions by click count for every category, not just the top categories."""
    counts_df = category_session_clicks(spark, folder)
    return ranking.top_n_per_group(
        counts_df, ["category_id"], [F.desc("click_count"), "session_id"], 10
    )


TOP_N_PER_GROUP_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)::INT AS rank_no
FROM ({CATEGORY_SESSION_CLICKS_SQL}) QUALIFY rank_no <= 10"""


def filter_flow_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Filter actions to the purchase funnel pages, excluding the final page."""
    return sessions.filter_flow_pages(read_actions(spark, folder), PURCHASE_FLOW)


FILTER_FLOW_PAGES_SQL = "SELECT * FROM user_visit_action WHERE page_id BETWEEN 1 AND 6"


def page_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count actions per page."""
    return sessions.page_view_counts(read_actions(spark, folder))


PAGE_VIEW_COUNTS_SQL = (
    "SELECT page_id, count(*) AS view_count FROM user_visit_action GROUP BY ALL"
)


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 pages by view count."""
    return ranking.top_k(
        page_view_counts(spark, folder), [F.desc("view_count"), "page_id"], 10
    )


TOP_K_SQL = f"""
SELECT *, row_number() OVER (ORDER BY view_count DESC, page_id)::INT AS rank_no
FROM ({PAGE_VIEW_COUNTS_SQL}) QUALIFY rank_no <= 10"""


def session_page_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Count direct page transitions per session and page pair."""
    return sessions.page_hop_counts(
        sessions.session_page_hops(read_actions(spark, folder)), by=["session_id"]
    )


SESSION_PAGE_HOPS_SQL = f"""
SELECT session_id, from_page, to_page, count(*) AS hop_count
FROM {sql.transitions()} WHERE to_page IS NOT NULL GROUP BY ALL"""


def filter_flow_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the per-session page transition counts to the steps of the purchase funnel."""
    return sessions.filter_flow_hops(session_page_hops(spark, folder), PURCHASE_FLOW)


FILTER_FLOW_HOPS_SQL = f"SELECT * FROM ({SESSION_PAGE_HOPS_SQL}) WHERE {sql.IN_FLOW}"


def page_hop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions per page pair."""
    return sessions.page_hop_counts(
        sessions.session_page_hops(read_actions(spark, folder))
    )


PAGE_HOP_COUNTS_SQL = f"""
SELECT from_page, to_page, count(*) AS hop_count FROM {sql.transitions()} WHERE to_page IS NOT NULL GROUP BY ALL"""


def join_hop_denominators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion rate of every observed page transition, including those outside the purchase funnel."""
    return sessions.join_hop_denominators(
        page_hop_counts(spark, folder), page_view_counts(spark, folder)
    )


JOIN_HOP_DENOMINATORS_SQL = f"""
SELECT from_page, to_page, hop_count, view_count, hop_count / view_count AS conversion_rate
FROM ({PAGE_HOP_COUNTS_SQL}) JOIN ({PAGE_VIEW_COUNTS_SQL}) ON page_id = from_page"""


def session_dwell_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each dwell time per session and page."""
    dwell_df = sessions.session_dwell_gaps(read_actions(spark, folder))
    return dwell_df.groupBy("session_id", "page_id", "dwell_ms").agg(
        F.sum("repeats").alias("sample_count")
    )


SESSION_DWELL_GAPS_SQL = f"""
SELECT session_id, page_id, dwell_ms, count(*) AS sample_count
FROM {sql.transitions()} WHERE dwell_ms IS NOT NULL GROUP BY ALL"""


def truncated_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean time between actions per session, truncated to whole milliseconds."""
    dwell_df = sessions.session_dwell_gaps(read_actions(spark, folder))
    return aggregates.truncated_mean(dwell_df, ["session_id"], "dwell_ms", "repeats")


TRUNCATED_MEAN_SQL = f"""
SELECT session_id, count(*) AS sample_count, (sum(dwell_ms) // count(*))::BIGINT AS mean
FROM {sql.transitions()} WHERE dwell_ms IS NOT NULL GROUP BY ALL"""


def json_field(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the start date of each task whose params are a JSON object, and count the actions on that date."""
    valid_tasks_df = read_table(spark, folder, TASKS).filter(
        jsontext.is_json_object("params")
    )
    start_dates_df = valid_tasks_df.select(
        "task_no", jsontext.get_json_field("params", START_DATE_FIELD).alias("date")
    )
    counts_df = read_actions(spark, folder).groupBy("date").count()
    return start_dates_df.join(counts_df, "date", "left").selectExpr(
        "task_no", "date", "coalesce(count, 0) as action_count"
    )


JSON_FIELD_SQL = """
SELECT task_no, date, count(page_id) AS action_count
FROM (
    SELECT task_no, try_cast(params AS JSON) ->> 'startDate' AS date
    FROM task_conditions WHERE json_type(try_cast(params AS JSON)) = 'OBJECT')
LEFT JOIN user_visit_action USING (date) GROUP BY ALL"""


def adjacent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count each pair of consecutive categories in the order category lists."""
    pairs_df = read_actions(spark, folder).select(
        F.inline(arrays.adjacent_pairs(text.split_id_list("order_category_ids")))
    )
    return pairs_df.groupBy("earlier", "later").agg(F.count("*").alias("pair_count"))


ADJACENT_PAIRS_SQL = f"""
SELECT earlier, later, count(*) AS pair_count
FROM (
    SELECT unnest(ids[:-2]) AS earlier, unnest(ids[2:]) AS later
    FROM (SELECT {sql.entries("order_category_ids")} AS ids FROM user_visit_action))
GROUP BY ALL"""
