"""Site navigation analyses: page conversion, dwell time, funnels and paths."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.text import composite_key
from shoptrail.functions.times import HOUR
from shoptrail.operators.actions import (
    filter_non_null_date_range,
    filter_session_actions,
)
from shoptrail.operators.aggregates import truncated_mean
from shoptrail.operators.flow import accumulate_flow
from shoptrail.operators.graph import find_shortest_paths
from shoptrail.operators.ranking import top_k
from shoptrail.operators.sequence import time_bucket_id
from shoptrail.operators.sessions import (
    filter_flow_hops,
    filter_flow_pages,
    join_hop_denominators,
    sequence_action_groups,
    page_hop_counts,
    page_view_counts,
    session_moves,
    session_page_hops,
    group_session_actions,
)
from shoptrail.storage import materialize

PURCHASE_FLOW = (1, 2, 3, 4, 5, 6, 7)
"""Page IDs of the purchase funnel, from the home page to the receipt."""


def page_conversion(
    actions: DataFrame,
    flow: Sequence[int] = PURCHASE_FLOW,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compute the conversion rate of each observed flow transition, relative to the views of its source page.

    Actions are paired before other pages are filtered out, so only direct transitions count. Views include
    actions that end a session or cannot be sequenced within one.
    """
    actions = filter_non_null_date_range(actions, start, end)
    return conversion_from_transitions(session_moves(actions), actions, flow)


def conversion_from_transitions(
    transitions: DataFrame, actions: DataFrame, flow: Sequence[int]
) -> DataFrame:
    """Compute :func:`page_conversion` from precomputed ``session_moves`` output."""
    hop_counts = page_hop_counts(filter_flow_hops(transitions, flow))
    return join_hop_denominators(
        hop_counts, page_view_counts(filter_flow_pages(actions, flow))
    )


def page_dwell_time(
    actions: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Compute each page's mean time until the session's next action, in milliseconds, rounded down."""
    return dwell_time_from_transitions(
        session_moves(filter_non_null_date_range(actions, start, end))
    )


def dwell_time_from_transitions(transitions: DataFrame) -> DataFrame:
    """Compute :func:`page_dwell_time` from precomputed ``session_moves`` output."""
    return truncated_mean(transitions, ["from_page"], "dwell_ms", "repeats").toDF(
        "page_id", "sample_count", "avg_dwell_ms"
    )


def page_transition_matrix(actions: DataFrame) -> DataFrame:
    """Return each observed transition's count, distinct sessions and share of its source page's transitions."""
    matrix = (
        session_page_hops(actions)
        .groupBy("from_page", "to_page")
        .agg(
            F.expr("sum(repeats) as hop_count"),
            F.expr("count(distinct session_id) as session_count"),
        )
    )
    outgoing_total = F.sum("hop_count").over(Window.partitionBy("from_page"))
    return matrix.withColumn("hop_share", F.col("hop_count") / outgoing_total)


def ordered_page_funnel(
    actions: DataFrame, flow: Sequence[int] = PURCHASE_FLOW
) -> DataFrame:
    """Count the sessions that reach each funnel step in order, allowing other pages in between.

    Each hour of a session is reduced independently to a small state transition table, which maps the steps
    completed before that hour to the steps completed after it. Composing these tables gives the session's
    progress without collecting all its actions. Both collected arrays are bounded: the first holds at most
    one action group per second and flow page, the second one table per hour of the period.
    """
    if not flow:
        raise ValueError("the flow needs at least one page")
    num_steps = len(flow)
    pages_sql = ", ".join(f"{int(page)}L" for page in flow)
    visits_sql = f"flatten(transform(stops, stop -> array_repeat(stop.page_id, int(least(stop.repeats, {num_steps})))))"
    merge_sql = (
        f"(done, page) -> if(get(array({pages_sql}), done) = page, done + 1, done)"
    )
    hourly_states = (
        group_session_actions(actions.filter(f"page_id in ({pages_sql})"))
        .groupBy("session_id", time_bucket_id("second", HOUR).alias("hour"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(second, page_id, repeats))) as stops"
            )
        )
        .selectExpr(
            "session_id",
            "hour",
            f"transform(sequence(0, {num_steps}), before -> aggregate({visits_sql}, before, {merge_sql})) as after",
        )
    )
    session_progress = (
        hourly_states.groupBy("session_id")
        .agg(F.expr("sort_array(collect_list(struct(hour, after))) as hours"))
        .selectExpr("aggregate(hours, 0, (done, entry) -> entry.after[done]) as done")
    )
    step_counts_sql = ", ".join(
        f"count_if(done >= {step})" for step in range(1, num_steps + 1)
    )
    return (
        session_progress.selectExpr(f"array({step_counts_sql}) as reached")
        .selectExpr("reached", f"posexplode(array({pages_sql})) as (step, page_id)")
        .selectExpr(
            "step + 1 as step_no",
            "page_id",
            "reached[step] as session_count",
            "try_divide(reached[step], get(reached, step - 1)) as step_rate",
        )
    )


def landing_and_exit_pages(actions: DataFrame) -> DataFrame:
    """Count views, entries, exits and bounces (single-view sessions) per page, with bounce and exit rates."""
    session_actions = filter_session_actions(actions)
    sessions = session_actions.groupBy("session_id").agg(
        F.expr("min(struct(second, page_id)).page_id as entry_page"),
        F.expr("max(struct(second, page_id)).page_id as exit_page"),
        F.expr("count(*) = 1 as bounced"),
    )
    entry_exit_counts = (
        sessions.selectExpr(
            "bounced",
            "stack(2, true, entry_page, false, exit_page) as (enters, page_id)",
        )
        .groupBy("page_id")
        .agg(
            F.expr("count_if(enters) as entry_count"),
            F.expr("count_if(not enters) as exit_count"),
            F.expr("count_if(enters and bounced) as bounce_count"),
        )
    )
    return (
        page_view_counts(session_actions)
        .join(entry_exit_counts, "page_id", "left")
        .fillna(0, ["entry_count", "exit_count", "bounce_count"])
        .selectExpr(
            "*",
            "try_divide(bounce_count, entry_count) as bounce_rate",
            "exit_count / view_count as exit_rate",
        )
    )


def session_paths(actions: DataFrame, length: int = 4) -> DataFrame:
    """Return every run of ``length`` consecutive actions in a session, with pages as ``step_1``, ``step_2``, etc.

    Each row represents ``repeats`` occurrences.
    """
    if length < 2:
        raise ValueError("a path has at least two pages")
    offsets = range(1, length)
    lookups = {
        f"{column}_{offset}": (column, offset)
        for offset in offsets
        for column in ("page_id", "repeats")
    }
    # A path starts with the last `own` actions of a group and continues through the following groups. Paths that
    # start earlier stay on the group's page. Each step falls in the first group whose cumulative count reaches it.
    page_cols = ["page_id", *(f"page_id_{offset}" for offset in offsets)]
    cumulative_counts = list(
        accumulate((f" + repeats_{offset}" for offset in offsets), initial="own")
    )

    def build_step_expr(step: int) -> str:
        when_clauses = " ".join(
            f"when {count} >= {step} then {page}"
            for count, page in zip(cumulative_counts, page_cols)
        )
        return f"case {when_clauses} end as step_{step}"

    return (
        sequence_action_groups(actions, lookups)
        .selectExpr("*", f"explode(sequence(1L, least(repeats, {length}))) as own")
        .selectExpr(
            "session_id",
            *map(build_step_expr, range(1, length + 1)),
            f"if(own = {length}, repeats - {length} + 1, 1) as repeats",
        )
        .filter(f"step_{length} is not null")
    )


def top_page_paths(actions: DataFrame, length: int = 4, n: int = 100) -> DataFrame:
    """Return the top ``n`` paths (e.g. ``1-2-2-3``) by session count, breaking ties by occurrences, then path."""
    step_cols = [f"step_{step}" for step in range(1, length + 1)]
    counts = (
        session_paths(actions, length)
        .groupBy(*step_cols)
        .agg(
            F.expr("count(distinct session_id) as session_count"),
            F.expr("sum(repeats) as occurrence_count"),
        )
        .withColumn("page_path", composite_key(step_cols, "-"))
    )
    ranked = top_k(
        counts, [F.desc("session_count"), F.desc("occurrence_count"), "page_path"], n
    )
    return ranked.select("page_path", "rank_no", "session_count", "occurrence_count")


def _build_page_graph(actions: DataFrame) -> DataFrame:
    """Materialize ``hop_count`` per page pair; a null ``to_page`` represents a site exit."""
    return materialize(page_hop_counts(session_moves(actions)), "page-graph")


def page_click_depth(
    actions: DataFrame, home_page: int = PURCHASE_FLOW[0]
) -> DataFrame:
    """Compute each page's shortest observed distance from the home page and its predecessor; null if unreachable."""
    graph = _build_page_graph(actions)
    pages = graph.selectExpr("from_page as node").distinct()
    edges = graph.filter("to_page is not null").selectExpr(
        "from_page as source", "to_page as target"
    )
    shortest_paths = find_shortest_paths(
        edges, pages.filter(F.col("node") == home_page)
    )
    return pages.join(shortest_paths, "node", "left").selectExpr(
        "node as page_id", "depth", "via as via_page"
    )


def flow_completion_chance(
    actions: DataFrame, goal_page: int = PURCHASE_FLOW[-1], tolerance: float = 5e-4
) -> DataFrame:
    """Compute, per page, the probability of reaching the goal page before exiting, given the observed transitions.

    The goal's probability of 1 is propagated backwards along the edges. Self-loops only delay the outcome,
    so they are excluded from the transition probabilities, which gives the same solution in fewer iterations.
    """
    graph = _build_page_graph(actions)
    pages = graph.groupBy("from_page").agg(
        F.expr("sum(hop_count) as view_count"),
        F.expr("sum(if(to_page = from_page, 0, hop_count)) as departures"),
    )
    edges = (
        graph.filter(f"to_page != from_page and from_page != {int(goal_page)}")
        .join(pages, "from_page")
        .selectExpr(
            "to_page as source",
            "from_page as target",
            "hop_count / departures as weight",
        )
    )
    inflow = pages.selectExpr(
        "from_page as node", f"if(from_page = {int(goal_page)}, 1, 0) as amount"
    )
    return (
        accumulate_flow(edges, inflow, tolerance)
        .join(pages.withColumnRenamed("from_page", "node"), "node")
        .selectExpr(
            "node as page_id", "view_count", "least(total, 1d) as completion_chance"
        )
    )
