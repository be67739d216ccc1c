"""Queries that clean, validate and publish the raw input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs import curation
from shoptrail.jobs.daily_counts import DailyCategoryCounts
from shoptrail.jobs.erasure import find_closed_accounts, erase_users
from shoptrail.jobs.publishing import publish_clicks
from shoptrail.operators.clicks import filter_rejected_records
from shoptrail.plans import quality
from shoptrail.queries import _sql as sql
from shoptrail.queries._defaults import FIRST_DELIVERY_END
from shoptrail.schemas import (
    ACTIONS,
    AD_LOG,
    AD_COUNTER_CARRYOVER,
    CITIES,
    PRODUCTS,
    USERS,
)
from shoptrail.sources.streams import TEXT, Endpoint
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.storage import create_scratch_dir


def conform_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed, classified actions partitioned by day, quarantining rows without a session ID or valid timestamp."""
    return curation.write_conformed_actions(
        read_actions(spark, folder), create_scratch_dir(spark, "conformed")
    )


CONFORM_ACTIONS_SQL = f"""
SELECT ts::DATE AS action_date, ts AS action_ts, user_id, session_id, page_id, kind AS action_kind, search_keyword,
    nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
    {sql.entries("order_category_ids")} AS order_category_ids,
    {sql.entries("order_product_ids")} AS order_product_ids,
    {sql.entries("pay_category_ids")} AS pay_category_ids,
    {sql.entries("pay_product_ids")} AS pay_product_ids, city_id
FROM {sql.SESSION_ACTIONS}"""


def action_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the action log rows that fail each data quality check."""
    input_dfs = (
        read_table(spark, folder, table) for table in (ACTIONS, USERS, PRODUCTS, CITIES)
    )
    return quality.action_quality_report(*input_dfs)


ACTION_QUALITY_REPORT_SQL = f"""
WITH marked AS (
    SELECT *, (kind = 'click')::INT + {sql.not_blank("order_category_ids")}::INT
        + {sql.not_blank("pay_category_ids")}::INT + {sql.not_blank("search_keyword")}::INT AS marks
    FROM {sql.ACTIONS}),
counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (session_id IS NULL) AS null_session,
        count(*) FILTER (ts IS NULL) AS bad_time,
        count(*) FILTER (ts IS NOT NULL AND date IS DISTINCT FROM action_time[:10]) AS date_mismatch,
        count(*) FILTER (marks > 1) AS mixed_kinds,
        count(*) FILTER (marks = 0) AS no_kind,
        count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
        count(*) FILTER (city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city,
        count(*) FILTER (click_product_id <> -1 AND click_product_id NOT IN (SELECT product_id FROM product_info))
            AS unknown_product,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeated_row
    FROM marked)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)"""


def purchase_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Explode order and payment product lists and write them to a line item table with product names."""
    actions_df = read_actions(spark, folder)
    products_df = read_table(spark, folder, PRODUCTS)
    return curation.write_purchase_lines(
        actions_df, products_df, create_scratch_dir(spark, "lines")
    )


PURCHASE_PRODUCT_LINES_SQL = f"""
SELECT lines.*, product_id, product_name
FROM (
    SELECT session_id, user_id, action_time, kind AS stage, generate_subscripts(refs, 1)::INT AS line_no,
        unnest(refs) AS product_ref
    FROM (
        SELECT *, {sql.entries("if(kind = 'order', order_product_ids, pay_product_ids)")} AS refs
        FROM {sql.ACTIONS} WHERE kind IN ('order', 'pay'))) AS lines
LEFT JOIN product_info ON product_id::VARCHAR = product_ref"""


def daily_category_counts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge two batches into the daily category counts table and read it back.

    The second batch includes late-arriving rows for days that are already stored.
    """
    actions_df = read_actions(spark, folder)
    in_first_batch = F.coalesce(F.col("date") <= FIRST_DELIVERY_END, F.lit(False))
    table = DailyCategoryCounts(spark, create_scratch_dir(spark, "daily-counts"))
    table.merge(actions_df.filter(in_first_batch), "first")
    table.merge(actions_df.filter(~in_first_batch), "second")
    return table.read()


DAILY_CATEGORY_COUNTS_REFRESH_SQL = f"""
SELECT action_time[:10] AS day, category_id, {sql.STAGE_COUNTS}
FROM {sql.exploded_actions("category")} WHERE ts IS NOT NULL GROUP BY 1, 2"""


def ad_click_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed ad log records with their rejection reason."""
    return filter_rejected_records(read_table(spark, folder, AD_LOG))


AD_CLICK_REJECTS_SQL = f"""
SELECT record_id, arrived_at, line,
    CASE WHEN NOT {sql.not_blank("line")} THEN 'empty'
        WHEN len(fields) < 5 THEN 'short'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,13}}') THEN 'bad_time'
        WHEN list_contains(fields[2:5], '') THEN 'empty_field' END AS reason
FROM {sql.RECORDS} WHERE reason IS NOT NULL"""


def publish_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid clicks from non-blacklisted users as text lines and read them back."""
    return publish_clicks(
        spark, folder, Endpoint.files(create_scratch_dir(spark, "published"), TEXT)
    )


PUBLISH_CLICK_LINES_SQL = rf"""
SELECT concat_ws(' ', epoch_ms(event_time), area, city, user_id, ad_id) AS line
FROM {sql.CLICKS} WHERE NOT {sql.IS_BLACKLISTED} AND NOT regexp_matches(line, '[\r\n]')"""


def import_click_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Import the carryover counters into tables, splitting their composite string keys into key columns."""
    return curation.import_counters(
        read_table(spark, folder, AD_COUNTER_CARRYOVER),
        create_scratch_dir(spark, "counters"),
    )


IMPORT_CLICK_COUNTERS_SQL = r"""
WITH split AS (
    SELECT *, string_split(counter_key, '_') AS parts FROM ad_counter_carryover
    WHERE regexp_full_match(parts[1], '\d{4}-\d\d-\d\d'))
SELECT store_name, counter_key, parts[1] AS day, parts[2] AS area, array_to_string(parts[3:-2], '_') AS city,
    parts[-1] AS ad_id, NULL::VARCHAR AS user_id, balance
FROM split WHERE store_name = 'date:area:city:ads' AND area <> '' AND city <> '' AND ad_id <> ''
UNION ALL
SELECT store_name, counter_key, parts[1], NULL, NULL, parts[2] AS ad_id, array_to_string(parts[3:], '_') AS user_id,
    balance
FROM split WHERE store_name = 'date:ads:user:click' AND ad_id <> '' AND user_id <> ''"""


def erase_closed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the logs, blacklist and counters without closed accounts, and return deletion counts per table."""
    closed_accounts_df = find_closed_accounts(
        read_actions(spark, folder), read_table(spark, folder, USERS)
    )
    return erase_users(
        spark, folder, closed_accounts_df, create_scratch_dir(spark, "erasure")
    )


ERASE_CLOSED_ACCOUNTS_SQL = r"""
WITH closed AS (SELECT user_id::VARCHAR FROM user_visit_action EXCEPT SELECT user_id::VARCHAR FROM user_info),
owned AS (
    SELECT 'user_visit_action' AS table_name, user_id::VARCHAR AS owner FROM user_visit_action
    UNION ALL SELECT 'ads_log', regexp_extract_all(line, '[^\x00-\x20]+')[4] FROM ads_log
    UNION ALL SELECT 'ad_blacklist', user_id FROM ad_blacklist
    UNION ALL SELECT 'ad_counter_carryover',
        CASE WHEN store_name = 'date:ads:user:click' THEN array_to_string(string_split(counter_key, '_')[3:], '_') END
    FROM ad_counter_carryover),
marked AS (SELECT *, (owner IN (FROM closed)) IS TRUE AS erased FROM owned)
SELECT table_name, count(erased) AS rows_before, count(*) FILTER (erased) AS erased_rows,
    count(DISTINCT owner) FILTER (erased) AS erased_users, count(*) FILTER (NOT erased) AS rows_after
FROM unnest(['user_visit_action', 'ads_log', 'ad_blacklist', 'ad_counter_carryover']) AS stored(table_name)
LEFT JOIN marked USING (table_name) GROUP BY ALL"""
