"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from shoptrail.queries._defaults import END_DATE, START_DATE


def not_blank(expr: str) -> str:
    """Build a SQL predicate that is true when the string ``expr`` is neither null nor blank."""
    return rf"coalesce(regexp_matches({expr}, '[^\x00-\x20]'), false)"


def entries(expr: str) -> str:
    """Build SQL that splits a comma-separated string into a list of its non-empty entries."""
    return f"list_filter(string_split(coalesce({expr}, ''), ','), lambda entry: entry <> '')"


IN_DATE_RANGE = f"date BETWEEN '{START_DATE}' AND '{END_DATE}'"
IN_FLOW = "from_page BETWEEN 1 AND 6 AND to_page = from_page + 1"
CATEGORY_ORDER = "click_count DESC, order_count DESC, pay_count DESC, category_id"
STAGE_COUNTS = """
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count"""

# All actions with their `kind`, plus the parsed `ts`, validated `day` and normalized `keyword`,
# each of which is null if missing or invalid.
ACTIONS = rf"""(
    SELECT *,
        CASE WHEN regexp_full_match(action_time, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND action_time >= '0001' THEN try_cast(action_time AS TIMESTAMP) END AS ts,
        CASE WHEN regexp_full_match(date, '\d{{4}}-\d\d-\d\d') AND date >= '0001'
            AND try_cast(date AS DATE) IS NOT NULL THEN date END AS day,
        CASE WHEN click_category_id <> -1 THEN 'click'
            WHEN {not_blank("order_category_ids")} THEN 'order'
            WHEN {not_blank("pay_category_ids")} THEN 'pay'
            WHEN {not_blank("search_keyword")} THEN 'search' ELSE 'other' END AS kind,
        nullif(translate(regexp_replace(search_keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS keyword
    FROM user_visit_action)"""

SESSION_ACTIONS = (
    f"(SELECT * FROM {ACTIONS} WHERE session_id IS NOT NULL AND ts IS NOT NULL)"
)


def exploded_actions(entity: str) -> str:
    """Build a subquery that explodes actions into one row per clicked, ordered or paid category or product id."""
    return f"""(
    SELECT *, unnest(CASE kind
        WHEN 'click' THEN [nullif(click_{entity}_id, -1)::VARCHAR]
        WHEN 'order' THEN {entries(f"order_{entity}_ids")}
        WHEN 'pay' THEN {entries(f"pay_{entity}_ids")} END) AS {entity}_id
    FROM {ACTIONS})"""


def transitions(condition: str = "true") -> str:
    """Build a subquery of session actions matching ``condition``, each with its next page and dwell time in ms."""
    return f"""(
    SELECT *, page_id AS from_page, lead(page_id) OVER session AS to_page,
        epoch_ms(lead(ts) OVER session) - epoch_ms(ts) AS dwell_ms, row_number() OVER session AS position
    FROM {SESSION_ACTIONS} WHERE {condition}
    WINDOW session AS (PARTITION BY session_id ORDER BY ts, page_id))"""


TOP_CATEGORIES = f"""(
    SELECT row_number() OVER (ORDER BY {CATEGORY_ORDER})::INT AS rank_no, *
    FROM (SELECT category_id, {STAGE_COUNTS} FROM {exploded_actions("category")} WHERE {IN_DATE_RANGE} GROUP BY category_id)
    QUALIFY rank_no <= 10)"""

RECORDS = """(
    SELECT record_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, line, string_split(line, ' ') AS fields,
        coalesce(regexp_matches(line, '^[0-9]{1,13} [^ ]+ [^ ]+ [^ ]+ [^ ]'), false) AS is_click
    FROM ads_log)"""

CLICKS = f"""(
    SELECT record_id, arrived_at, epoch_ms(try_cast(fields[1] AS BIGINT)) AS event_time,
        strftime(event_time, '%Y-%m-%d') AS day,
        fields[2] AS area, fields[3] AS city, fields[4] AS user_id, fields[5] AS ad_id
    FROM {RECORDS} WHERE is_click)"""

IS_BLACKLISTED = "user_id IN (SELECT user_id FROM ad_blacklist)"
USER_COUNTERS = (
    f"(SELECT day, ad_id, user_id, count(*) AS click_count FROM {CLICKS} GROUP BY ALL)"
)
LOCATION_COUNTERS = f"(SELECT day, area, city, ad_id, count(*) AS click_count FROM {CLICKS} GROUP BY ALL)"
OFFENDERS = f"(SELECT DISTINCT user_id FROM {USER_COUNTERS} WHERE click_count >= 100)"
FINAL_BLACKLIST = (
    f"(SELECT user_id FROM ad_blacklist UNION SELECT user_id FROM {OFFENDERS})"
)


def floor_timestamp(time_expr: str, seconds: int) -> str:
    """Build SQL that rounds a timestamp down to a multiple of ``seconds``."""
    return (
        f"time_bucket(INTERVAL {seconds} SECOND, {time_expr}, TIMESTAMP '1970-01-01')"
    )


def top_ads(clicks: str) -> str:
    """Build a subquery of the three most-clicked ads per day and area in ``clicks``."""
    return f"""(
    SELECT day, area, ad_id,
        row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, ad_id)::INT AS rank_no, click_count
    FROM (SELECT day, area, ad_id, count(*) AS click_count FROM {clicks} GROUP BY ALL)
    QUALIFY rank_no <= 3)"""


RANKING_JSON = (
    "'[' || string_agg(json_object(ad_id, click_count), ',' ORDER BY rank_no) || ']'"
)

TASKS = f"""(
    SELECT task_no, readable,
        CASE WHEN {not_blank("first_day")} THEN first_day END AS start_date,
        CASE WHEN {not_blank("last_day")} THEN last_day END AS end_date,
        list_filter([[pages[i], pages[i + 1]] FOR i IN range(1, len(pages))],
            lambda pair: regexp_full_match(pair[1] || '-' || pair[2], '[0-9]{{1,18}}-[0-9]{{1,18}}')) AS pairs
    FROM (
        SELECT task_no, request IS NOT NULL AS readable, request ->> 'startDate' AS first_day,
            request ->> 'endDate' AS last_day, string_split(coalesce(request ->> 'targetPageFlow', ''), ',') AS pages
        FROM (
            SELECT task_no, CASE WHEN json_type(try_cast(params AS JSON)) = 'OBJECT' THEN params END AS request
            FROM task_conditions)))"""


def components(edges_sql: str) -> str:
    """Build a subquery that computes the connected components of a two-column edge query.

    Each ``node`` is labeled with its ``component``, the smallest node in that component.
    """
    return f"""(
    WITH RECURSIVE pairs(a, b) AS MATERIALIZED ({edges_sql}),
    edges AS MATERIALIZED (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
    reaches(node, origin) AS (
        SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
        UNION
        SELECT b, origin FROM reaches JOIN edges ON a = node WHERE origin < b)
    SELECT node, min(origin) AS component FROM reaches GROUP BY node)"""


def runs(source: str, keys: str, time_col: str, gap_seconds: int) -> str:
    """Build a subquery that sessionizes each key's rows into numbered runs at gaps longer than ``gap_seconds``."""
    return f"""(
    SELECT {keys}, run_no, min({time_col}) AS started_at, max({time_col}) AS ended_at, count(*) AS row_count
    FROM (
        SELECT *, 1 + count(*) FILTER (paused) OVER (PARTITION BY {keys} ORDER BY {time_col}) AS run_no
        FROM (
            SELECT {keys}, {time_col},
                {time_col} > lag({time_col}) OVER (PARTITION BY {keys} ORDER BY {time_col}) + INTERVAL {gap_seconds} SECOND
                    AS paused
            FROM {source}))
    GROUP BY ALL)"""
