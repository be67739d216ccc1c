"""Warehouse load and standard batch report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import reports
from shoptrail.jobs.warehouse import WAREHOUSE_TABLES, load_warehouse
from shoptrail.plans import tasks
from shoptrail.queries import _sql as sql
from shoptrail.queries._defaults import (
    CONDITIONS,
    TASK_ID,
    action_database,
    scratch_database,
    create_temp_reports,
)
from shoptrail.schemas import SCHEMAS, TASKS
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.storage import materialize


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the action log and its dimension tables into a catalog database, and profile the stored columns."""
    with scratch_database(spark) as database:
        return materialize(load_warehouse(spark, folder, database), "profile")


WAREHOUSE_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count FROM {table}"""
    for table in WAREHOUSE_TABLES
    for column in SCHEMAS[table]
)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Append the top 10 categories by clicks, orders and payments to the report table and return them."""
    with action_database(spark, folder) as database:
        return reports.report_top_categories(
            spark, CONDITIONS, database, create_temp_reports(spark), TASK_ID
        )


TOP_CATEGORIES_SQL = f"SELECT '{TASK_ID}' AS task_id, * FROM {sql.TOP_CATEGORIES}"


def top_sessions_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Append the top 10 sessions by clicks for each top category to the report table and return them."""
    with action_database(spark, folder) as database:
        return reports.report_top_sessions(
            spark, CONDITIONS, database, create_temp_reports(spark), TASK_ID
        )


TOP_SESSIONS_PER_CATEGORY_SQL = f"""
SELECT '{TASK_ID}' AS task_id, category_id, session_id,
    row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)::INT AS rank_no, click_count
FROM (
    SELECT click_category_id::VARCHAR AS category_id, session_id, count(*) AS click_count
    FROM user_visit_action WHERE {sql.IN_DATE_RANGE} AND click_category_id <> -1 AND session_id IS NOT NULL
    GROUP BY ALL)
WHERE category_id IN (SELECT category_id FROM {sql.TOP_CATEGORIES})
QUALIFY rank_no <= 10"""


def page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each purchase funnel page's views that lead directly to the next step."""
    with action_database(spark, folder) as database:
        return reports.report_page_conversion(spark, CONDITIONS, database)


PAGE_CONVERSION_SQL = f"""
SELECT from_page, to_page, hop_count, view_count, hop_count / view_count AS conversion_rate
FROM (SELECT from_page, to_page, count(*) AS hop_count FROM {sql.transitions(sql.IN_DATE_RANGE)} GROUP BY ALL)
JOIN (SELECT page_id AS from_page, count(*) AS view_count FROM user_visit_action WHERE {sql.IN_DATE_RANGE} GROUP BY ALL)
    USING (from_page)
WHERE {sql.IN_FLOW}"""


def page_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average dwell time per page."""
    with action_database(spark, folder) as database:
        return reports.report_page_dwell_time(spark, CONDITIONS, database)


PAGE_DWELL_TIME_SQL = f"""
SELECT page_id, count(*) AS sample_count, (sum(dwell_ms) // count(*))::BIGINT AS avg_dwell_ms
FROM {sql.transitions(sql.IN_DATE_RANGE)} WHERE dwell_ms IS NOT NULL GROUP BY page_id"""


def batch_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all four reports in one restartable run and return each report's row count and control total."""
    with action_database(spark, folder) as database:
        return reports.run_all_reports(
            spark, CONDITIONS, database, create_temp_reports(spark), TASK_ID
        )


BATCH_REPORT_RUN_SQL = " UNION ALL ".join(
    f"""SELECT '{TASK_ID}' AS task_id, '{report_name}' AS report_name, count(*) AS row_count,
        coalesce(sum({control_col}), 0)::BIGINT AS control_total FROM ({report_sql})"""
    for report_name, control_col, report_sql in [
        ("top_categories", "click_count", TOP_CATEGORIES_SQL),
        ("top_sessions_per_category", "click_count", TOP_SESSIONS_PER_CATEGORY_SQL),
        ("page_conversion", "hop_count", PAGE_CONVERSION_SQL),
        ("page_dwell_time", "avg_dwell_ms", PAGE_DWELL_TIME_SQL),
    ]
)


def parse_task_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each report task's parameters into a validity flag, date range and funnel page transitions."""
    return tasks.parse_task_conditions(read_table(spark, folder, TASKS))


PARSE_TASK_CONDITIONS_SQL = f"""
SELECT task_no, readable, start_date, end_date,
    [pair[1] || '-' || pair[2] FOR pair, i IN pairs IF list_position(pairs, pair) = i] AS hops
FROM {sql.TASKS}"""

_TASK_COVERS_DATE = "readable AND (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)"


def top_categories_per_task(spark: SparkSession, folder: str) -> DataFrame:
    """Append the top 10 categories for each report task to the report history and return them."""
    tasks_df = read_table(spark, folder, TASKS)
    return reports.run_category_tasks(
        read_actions(spark, folder), tasks_df, create_temp_reports(spark)
    ).drop("task_id")


TOP_CATEGORIES_PER_TASK_SQL = f"""
SELECT task_no, row_number() OVER (PARTITION BY task_no ORDER BY {sql.CATEGORY_ORDER})::INT AS rank_no,
    category_id, click_count, order_count, pay_count
FROM (
    SELECT task_no, category_id, {sql.STAGE_COUNTS}
    FROM {sql.exploded_actions("category")} JOIN {sql.TASKS} ON {_TASK_COVERS_DATE} GROUP BY ALL)
QUALIFY rank_no <= 10"""


def page_conversion_per_task(spark: SparkSession, folder: str) -> DataFrame:
    """Compute page-to-page conversion rates for each report task, using its own date range and funnel."""
    return tasks.page_conversion_per_task(
        read_actions(spark, folder), read_table(spark, folder, TASKS)
    )


PAGE_CONVERSION_PER_TASK_SQL = f"""
WITH covered AS (SELECT task_no, session_id, ts, page_id FROM {sql.ACTIONS} JOIN {sql.TASKS} ON {_TASK_COVERS_DATE}),
hops AS (
    SELECT task_no, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY task_no, session_id ORDER BY ts, page_id) AS to_page
    FROM covered WHERE session_id IS NOT NULL AND ts IS NOT NULL),
wanted AS (
    SELECT DISTINCT task_no, pair[1]::BIGINT AS from_page, pair[2]::BIGINT AS to_page
    FROM (SELECT task_no, unnest(pairs) AS pair FROM {sql.TASKS}))
SELECT task_no, from_page, to_page, hop_count, view_count, hop_count / view_count AS conversion_rate
FROM (SELECT task_no, from_page, to_page, count(*) AS hop_count FROM hops GROUP BY ALL)
JOIN wanted USING (task_no, from_page, to_page)
JOIN (SELECT task_no, page_id AS from_page, count(*) AS view_count FROM covered GROUP BY ALL)
    USING (task_no, from_page)"""
