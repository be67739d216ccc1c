"""Action sequencing within sessions, page transitions and dwell times.

A session is ordered by time, then by page. Rows with the same time and page are interchangeable, so they can
be aggregated into one *action group* with a ``repeats`` count. This bounds each hour of a session to one row
per second and page, regardless of how many duplicates a crawler or a faulty logger produces.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR
from shoptrail.operators.actions import filter_session_actions
from shoptrail.operators.sequence import time_bucket_id, with_lead_lag

SESSION_ORDER = ("second", "page_id")
NEXT_ACTION_LOOKUPS = {"next_page": ("page_id", 1), "next_second": ("second", 1)}


def group_session_actions(
    actions: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Count actions per session, second, page and any ``extra_cols``, as ``repeats``."""
    return (
        filter_session_actions(actions)
        .groupBy("session_id", *SESSION_ORDER, *extra_cols)
        .agg(F.expr("count(*) as repeats"))
    )


def with_session_lead_lag(
    action_groups: DataFrame,
    lookups: Mapping[str, tuple[str, int]],
    extra_cols: Sequence[str] = (),
    keys: Sequence[str] = ("session_id",),
) -> DataFrame:
    """Add lead/lag columns within each session. ``extra_cols`` break ties after time and page."""
    return with_lead_lag(
        action_groups,
        keys,
        [*SESSION_ORDER, *extra_cols],
        [time_bucket_id("second", HOUR)],
        lookups,
    )


def sequence_action_groups(
    actions: DataFrame,
    lookups: Mapping[str, tuple[str, int]],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Group each session's actions and add lead/lag columns; see :func:`with_session_lead_lag`."""
    return with_session_lead_lag(
        group_session_actions(actions, extra_cols), lookups, extra_cols
    )


def expand_to_transitions(
    action_groups: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Expand action groups with ``NEXT_ACTION_LOOKUPS`` columns to ``from_page, to_page, dwell_ms, repeats``.

    Each row represents ``repeats`` identical transitions. All but the last action in a group are
    self-transitions with zero dwell time. A session's last action is an exit, with null ``to_page`` and ``dwell_ms``.
    """
    outgoing = "named_struct('to_page', next_page, 'dwell_ms', (next_second - second) * 1000, 'repeats', 1L)"
    self_loop = (
        "named_struct('to_page', page_id, 'dwell_ms', 0L, 'repeats', repeats - 1)"
    )
    transitions = action_groups.selectExpr(
        *passthrough_cols,
        "page_id as from_page",
        f"inline(array({outgoing}, {self_loop}))",
    )
    return transitions.filter("repeats > 0")


def session_moves(actions: DataFrame) -> DataFrame:
    """Return page transitions, including exits, with their ``session_id``; see :func:`expand_to_transitions`."""
    return expand_to_transitions(
        sequence_action_groups(actions, NEXT_ACTION_LOOKUPS), ["session_id"]
    )


def session_page_hops(actions: DataFrame) -> DataFrame:
    """Return transitions between consecutive actions: ``session_id, from_page, to_page, repeats``."""
    return session_moves(actions).filter("to_page is not null").drop("dwell_ms")


def session_dwell_gaps(actions: DataFrame) -> DataFrame:
    """Return the time from each action to the next in its session: ``session_id, page_id, dwell_ms, repeats``."""
    return (
        session_moves(actions)
        .filter("dwell_ms is not null")
        .selectExpr("session_id", "from_page as page_id", "dwell_ms", "repeats")
    )


def filter_flow_pages(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Keep actions on any page of the flow except the last."""
    return actions.filter(F.col("page_id").isin(list(flow[:-1])))


def filter_flow_hops(transitions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Keep transitions between consecutive pages of the flow."""
    predicates = [
        f"(from_page = {int(src)} and to_page = {int(dst)})"
        for src, dst in pairwise(flow)
    ]
    return transitions.filter(" or ".join(predicates) or "false")


def page_view_counts(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count actions of any type per page, as ``view_count``."""
    return actions.groupBy(*by, "page_id").agg(F.expr("count(*) as view_count"))


def page_hop_counts(transitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count transitions per page pair, as ``hop_count``."""
    return transitions.groupBy(*by, "from_page", "to_page").agg(
        F.expr("sum(repeats) as hop_count")
    )


def join_hop_denominators(
    hop_counts: DataFrame, view_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``conversion_rate`` as each transition's count divided by the views of its source page."""
    return hop_counts.join(
        view_counts.withColumnRenamed("page_id", "from_page"), [*by, "from_page"]
    ).selectExpr(
        *by,
        "from_page",
        "to_page",
        "hop_count",
        "view_count",
        "hop_count / view_count as conversion_rate",
    )
