"""Compute reports for many report tasks in one batch.

The action log is pre-aggregated by date, at a cost that does not depend on the number of tasks. Only these
aggregates are fanned out to the tasks whose date ranges cover them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arrays import adjacent_pairs
from shoptrail.functions.jsontext import is_json_object, get_json_field
from shoptrail.functions.text import composite_key, null_if_blank
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sessions import (
    NEXT_ACTION_LOOKUPS,
    join_hop_denominators,
    expand_to_transitions,
    sequence_action_groups,
    page_hop_counts,
    page_view_counts,
    with_session_lead_lag,
)
from shoptrail.plans.categories import (
    STAGE_COUNTS,
    category_action_counts,
    category_order,
)
from shoptrail.sources.conditions import (
    END_DATE_FIELD,
    PAGE_FLOW_FIELD,
    PAGE_ID_FORM,
    START_DATE_FIELD,
)
from shoptrail.storage import materialize

# Monthly bin boundaries for the range join. Values outside this range fall into the first or last bin,
# so the bounds only affect performance.
_MONTH_BOUNDARIES_SQL = "cast(sequence(date'2000-01-01', date'2059-12-01', interval 1 month) as array<string>)"


def _parse_flow_hops(page_flow: Column) -> Column:
    """Parse a page flow into its distinct adjacent pairs of valid page ids, kept as the original strings."""
    id_pattern = rf"\A{PAGE_ID_FORM}\z"
    pairs = adjacent_pairs(F.split(F.coalesce(page_flow, F.lit("")), ","))
    valid_pairs = F.filter(
        pairs,
        lambda pair: pair["earlier"].rlike(id_pattern)
        & pair["later"].rlike(id_pattern),
    )
    return F.array_distinct(valid_pairs)


def _read_tasks(tasks: DataFrame) -> DataFrame:
    validated = tasks.select(
        "task_no", F.when(is_json_object("params"), F.col("params")).alias("params")
    )
    return validated.select(
        "task_no",
        F.isnotnull("params").alias("readable"),
        null_if_blank(get_json_field("params", START_DATE_FIELD)).alias("start_date"),
        null_if_blank(get_json_field("params", END_DATE_FIELD)).alias("end_date"),
        _parse_flow_hops(get_json_field("params", PAGE_FLOW_FIELD)).alias("pairs"),
    )


def parse_task_conditions(tasks: DataFrame) -> DataFrame:
    """Parse each task's JSON into a ``readable`` flag, date bounds (null if unbounded) and page flow ``hops``."""
    hops = F.transform(
        "pairs", lambda pair: composite_key([pair["earlier"], pair["later"]], "-")
    )
    return _read_tasks(tasks).withColumn("hops", hops).drop("pairs")


def get_unreadable_tasks(tasks: DataFrame) -> DataFrame:
    """Return the tasks whose ``params`` value is not a JSON object."""
    return tasks.filter(~is_json_object("params"))


def _month_bin(date_expr: str) -> str:
    """Build SQL for a month bin index that is non-decreasing in string order, even for invalid dates; 0 for null."""
    return f"size(filter({_MONTH_BOUNDARIES_SQL}, month -> month <= {date_expr}))"


def task_dates(tasks: DataFrame, dates: DataFrame) -> DataFrame:
    """Return a ``task_no, date`` row for each readable task and each of the distinct ``dates`` in its range.

    Dates are compared as strings, and a task without bounds also matches a null date. The range predicate is
    applied within an equi-join on month bins, so each task is only compared with dates near its range.
    """
    last_bin = (
        f"if(end_date is null, size({_MONTH_BOUNDARIES_SQL}), {_month_bin('end_date')})"
    )
    binned_tasks = (
        _read_tasks(tasks)
        .filter("readable")
        .selectExpr(
            "*", f"explode(sequence({_month_bin('start_date')}, {last_bin})) as bin"
        )
    )
    return (
        dates.selectExpr("date", f"{_month_bin('date')} as bin")
        .join(binned_tasks, "bin")
        .filter(
            "(start_date is null or date >= start_date) and (end_date is null or date <= end_date)"
        )
        .select("task_no", "date")
    )


def _join_tasks_by_date(df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Fan out each row to the tasks that cover its ``date``, using a null-safe join."""
    return df.join(
        coverage.withColumnRenamed("date", "covered"), F.expr("date <=> covered")
    ).drop("covered")


def top_categories_per_task(
    actions: DataFrame, tasks: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` categories within each readable task's date range."""
    daily_counts = materialize(
        category_action_counts(actions, by=["date"]), "daily-categories"
    )
    task_counts = (
        _join_tasks_by_date(
            daily_counts, task_dates(tasks, daily_counts.select("date").distinct())
        )
        .groupBy("task_no", "category_id")
        .agg(*(F.sum(name).alias(name) for name in STAGE_COUNTS))
    )
    ranked = top_n_per_group(task_counts, ["task_no"], category_order(), n)
    return ranked.select("task_no", "rank_no", "category_id", *STAGE_COUNTS)


def _count_transitions_by_date(actions: DataFrame) -> DataFrame:
    """Count transitions as ``repeats`` per ``date, from_page, to_page``; ``to_page`` is null across dates.

    Action groups on either side of a date boundary stay in separate rows, identified by the ``border`` struct.
    """
    lookups = {
        **NEXT_ACTION_LOOKUPS,
        "next_date": ("date", 1),
        "last_date": ("date", -1),
        "last_page": ("page_id", -1),
    }
    leaves_date = "next_page is not null and next_date is distinct from date"
    enters_date = "last_page is not null and last_date is distinct from date"
    boundary_key = f"struct(session_id, second, {leaves_date} as leaves_date)"
    action_groups = sequence_action_groups(actions, lookups, ["date"]).withColumns(
        {
            "border": F.expr(
                f"if({leaves_date} or {enters_date}, {boundary_key}, null)"
            ),
            "next_page": F.expr(f"if({leaves_date}, null, next_page)"),
        }
    )
    transitions = expand_to_transitions(action_groups, ["date", "border"])
    return transitions.groupBy("date", "border", "from_page", "to_page").agg(
        F.expr("sum(repeats) as repeats")
    )


def page_conversion_per_task(actions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute single-hop conversion rates for each task's page flow within its date range.

    Sessions are sorted once. Consecutive actions with the same date count as a hop for every task that
    covers that date. The next action depends on the task's range only at date boundaries, so only the
    action groups on either side of a boundary are sorted again, once per distinct set of covered dates.
    """
    flow_hops = (
        _read_tasks(tasks)
        .selectExpr("task_no", "inline(pairs)")
        .selectExpr(
            "task_no", "bigint(earlier) as from_page", "bigint(later) as to_page"
        )
        .distinct()
    )
    daily_views = materialize(page_view_counts(actions, by=["date"]), "daily-views")
    coverage = task_dates(
        tasks.join(flow_hops, "task_no", "left_semi"),
        daily_views.select("date").distinct(),
    )
    coverage = materialize(coverage, "task-dates")

    transitions = materialize(_count_transitions_by_date(actions), "daily-moves")
    daily_hops = page_hop_counts(transitions.filter("to_page is not null"), by=["date"])
    same_date_hops = _join_tasks_by_date(daily_hops, coverage).selectExpr(
        *flow_hops.columns, "hop_count as repeats"
    )

    # Deduplicate the boundary rows of identical actions so that the window ordering has no ties.
    boundaries = (
        transitions.filter("border is not null")
        .groupBy(
            "border.session_id", "border.second", F.expr("from_page as page_id"), "date"
        )
        .agg(F.expr("bool_or(border.leaves_date) as leaves_date"))
    )
    periods = coverage.groupBy("task_no").agg(
        F.expr("struct(min(date), max(date), count(*)) as period")
    )
    period_dates = materialize(
        coverage.join(periods, "task_no").select("period", "date").distinct(),
        "period-dates",
    )
    boundary_hops = (
        with_session_lead_lag(
            _join_tasks_by_date(boundaries, period_dates),
            {"to_page": ("page_id", 1)},
            ["date"],
            ["period", "session_id"],
        )
        .filter("leaves_date")
        .groupBy("period", F.expr("page_id as from_page"), "to_page")
        .agg(F.expr("count(*) as repeats"))
        .join(flow_hops.join(periods, "task_no"), ["period", "from_page", "to_page"])
        .select(*flow_hops.columns, "repeats")
    )

    hop_counts = page_hop_counts(boundary_hops.union(same_date_hops), by=["task_no"])
    view_counts = (
        _join_tasks_by_date(daily_views, coverage)
        .groupBy("task_no", "page_id")
        .agg(F.expr("sum(view_count) as view_count"))
    )
    return join_hop_denominators(
        hop_counts.join(flow_hops, flow_hops.columns), view_counts, by=["task_no"]
    )
