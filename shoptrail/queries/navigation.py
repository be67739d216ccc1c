"""Page navigation, session and search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.curation import write_sessions
from shoptrail.plans import navigation, search, sessions
from shoptrail.queries import _sql as sql
from shoptrail.sources.tables import read_actions
from shoptrail.storage import create_scratch_dir


def page_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observed page transition with its share of the source page's outgoing transitions."""
    return navigation.page_transition_matrix(read_actions(spark, folder))


PAGE_TRANSITION_MATRIX_SQL = f"""
SELECT from_page, to_page, count(*) AS hop_count, count(DISTINCT session_id) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS hop_share
FROM {sql.transitions()} WHERE to_page IS NOT NULL GROUP BY from_page, to_page"""


def ordered_page_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions that reach each purchase funnel step in order, allowing other pages in between."""
    return navigation.ordered_page_funnel(read_actions(spark, folder))


ORDERED_PAGE_FUNNEL_SQL = f"""
WITH trails AS (
    SELECT string_agg('<' || page_id || '>', '' ORDER BY ts, page_id) AS trail
    FROM {sql.SESSION_ACTIONS} GROUP BY session_id),
steps AS (
    SELECT step, string_agg('<' || step || '>', '.*') OVER (ORDER BY step) AS pattern FROM range(1, 8) AS s(step))
SELECT *, session_count / nullif(lag(session_count) OVER (ORDER BY step_no), 0) AS step_rate
FROM (
    SELECT step::INT AS step_no, step AS page_id,
        (SELECT count(*) FROM trails WHERE regexp_matches(trail, pattern)) AS session_count
    FROM steps)"""


def landing_and_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute entry, exit and bounce metrics per page."""
    return navigation.landing_and_exit_pages(read_actions(spark, folder))


LANDING_AND_EXIT_PAGES_SQL = f"""
SELECT page_id, count(*) AS view_count, count(*) FILTER (position = 1) AS entry_count,
    count(*) FILTER (to_page IS NULL) AS exit_count,
    count(*) FILTER (position = 1 AND to_page IS NULL) AS bounce_count,
    bounce_count / nullif(entry_count, 0) AS bounce_rate, exit_count / view_count AS exit_rate
FROM {sql.transitions()} GROUP BY page_id"""


def top_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 four-page paths by session count."""
    return navigation.top_page_paths(read_actions(spark, folder))


TOP_PAGE_PATHS_SQL = f"""
WITH paths AS (
    SELECT session_id, page_id || '-' || lead(page_id) OVER session || '-' || lead(page_id, 2) OVER session
        || '-' || lead(page_id, 3) OVER session AS page_path
    FROM {sql.SESSION_ACTIONS} WINDOW session AS (PARTITION BY session_id ORDER BY ts, page_id))
SELECT page_path,
    row_number() OVER (ORDER BY count(DISTINCT session_id) DESC, count(*) DESC, page_path)::INT AS rank_no,
    count(DISTINCT session_id) AS session_count, count(*) AS occurrence_count
FROM paths WHERE page_path IS NOT NULL GROUP BY page_path QUALIFY rank_no <= 100"""


def page_click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest path length from the home page to each page over observed transitions."""
    return navigation.page_click_depth(read_actions(spark, folder))


PAGE_CLICK_DEPTH_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT from_page, to_page FROM {sql.transitions()}),
pages AS MATERIALIZED (SELECT DISTINCT from_page AS page_id FROM links),
walks(page_id, hops) AS (
    SELECT page_id, 0 FROM pages WHERE page_id = 1
    UNION
    SELECT to_page, hops + 1 FROM walks JOIN links ON from_page = page_id WHERE hops < (SELECT count(*) FROM pages)),
depths AS MATERIALIZED (SELECT page_id, min(hops) AS depth FROM pages LEFT JOIN walks USING (page_id) GROUP BY ALL)
SELECT page_id, depth, (
    SELECT min(from_page) FROM links JOIN depths AS nearer ON nearer.page_id = from_page
    WHERE to_page = depths.page_id AND nearer.depth = depths.depth - 1) AS via_page
FROM depths"""


def flow_completion_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability of reaching the receipt page from each page before exiting."""
    return navigation.flow_completion_chance(read_actions(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the session table: time range, entry and exit pages, and action counts by type."""
    return write_sessions(
        read_actions(spark, folder), create_scratch_dir(spark, "sessions")
    )


SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(user_id) AS user_id, min(ts) AS started_at, max(ts) AS ended_at,
    date_diff('second', min(ts), max(ts)) AS duration_s,
    first(page_id ORDER BY ts, page_id) AS entry_page, last(page_id ORDER BY ts, page_id) AS exit_page,
    count(*) AS action_count, count(DISTINCT page_id) AS page_count,
    count(*) FILTER (kind = 'search') AS search_count, {sql.STAGE_COUNTS}
FROM {sql.SESSION_ACTIONS} GROUP BY session_id"""


def robot_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bot sessions, defined as those with 30 or more actions within one minute."""
    return sessions.robot_sessions(read_actions(spark, folder))


ROBOT_SESSIONS_SQL = f"""
SELECT session_id, max(pace) AS peak_actions, first(ts ORDER BY pace DESC, ts) AS peak_at, count(*) AS action_count
FROM (
    SELECT session_id, ts,
        count(*) OVER (PARTITION BY session_id ORDER BY ts RANGE INTERVAL 59 SECOND PRECEDING) AS pace
    FROM {sql.SESSION_ACTIONS})
GROUP BY session_id HAVING max(pace) >= 30"""


def visits_by_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than 30 minutes."""
    return sessions.visits_by_inactivity(read_actions(spark, folder))


VISITS_BY_INACTIVITY_SQL = f"""
SELECT session_id, run_no::INT AS visit_no, started_at, ended_at, row_count AS action_count
FROM {sql.runs(sql.SESSION_ACTIONS, "session_id", "ts", 1800)}"""


def top_search_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 keywords per day by search count."""
    return search.top_search_keywords(read_actions(spark, folder))


TOP_SEARCH_KEYWORDS_SQL = f"""
SELECT day, keyword, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, keyword)::INT AS rank_no,
    count(*) AS search_count, count(DISTINCT user_id) AS user_count
FROM {sql.ACTIONS} WHERE day IS NOT NULL AND keyword IS NOT NULL GROUP BY day, keyword QUALIFY rank_no <= 10"""


def search_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Count the searches for each keyword and the clicks attributed to them."""
    return search.search_click_through(read_actions(spark, folder))


SEARCH_CLICK_THROUGH_SQL = f"""
WITH placed AS {sql.SESSION_ACTIONS},
searches AS (SELECT session_id, ts, keyword FROM placed WHERE kind <> 'click' AND keyword IS NOT NULL),
credited AS (
    SELECT latest.keyword, count(*) AS clicks
    FROM (SELECT session_id, ts FROM placed WHERE kind = 'click') AS click
    ASOF JOIN (SELECT session_id, ts, min(keyword) AS keyword FROM searches GROUP BY ALL) AS latest
        ON click.session_id = latest.session_id AND click.ts >= latest.ts
    GROUP BY ALL)
SELECT keyword, search_count, coalesce(clicks, 0) AS click_count, click_count / search_count AS clicks_per_search
FROM (SELECT keyword, count(*) AS search_count FROM searches GROUP BY ALL) LEFT JOIN credited USING (keyword)"""
