"""Test the bucketed sequence operators against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import sequence
from shoptrail.operators.aggregates import truncated_mean
from tests.builders import df_from_tuples
from tests.compare import assert_rows_equal

COLUMNS = ("key", "time", "value")


def generate_timeline(seed: int) -> list[tuple[int, int, int]]:
    """Generate (key, time, value) rows with one hot key and dense and sparse timestamps on both sides of the epoch."""
    rng = random.Random(seed)
    rows = []
    for key, count in enumerate([400, 30, 5, 2, 1]):
        time = -7200
        for _ in range(count):
            time += rng.choice([1, 1, 1, 2, 59, 60, 61, 1800, 3599, 3600, 3601, 20_000])
            rows.append((key, time, rng.randint(1, 9)))
    return rows


def group_by_key(rows):
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


@pytest.mark.parametrize("offsets", [(1,), (-1,), (1, 2, 3), (-2, 1)])
@pytest.mark.parametrize("widths", [(), (3600,), (36_000, 60)])
def test_lead_lag(spark, offsets, widths):
    rows = generate_timeline(1)
    lookups = {f"at_{index}": ("value", offset) for index, offset in enumerate(offsets)}
    buckets = [sequence.time_bucket_id("time", width) for width in widths]
    expected = [
        (
            *row,
            *(
                group[index + offset][2] if 0 <= index + offset < len(group) else None
                for offset in offsets
            ),
        )
        for group in group_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert_rows_equal(
        sequence.with_lead_lag(
            df_from_tuples(spark, rows, COLUMNS), ["key"], ["time"], buckets, lookups
        ),
        expected,
    )


@pytest.mark.parametrize("span", [1, 60, 3601])
def test_rolling_sum(spark, span):
    rows = generate_timeline(2)
    expected = [
        (
            key,
            time,
            value,
            sum(
                other_value
                for _, other_time, other_value in group
                if time - span < other_time <= time
            ),
        )
        for group in group_by_key(rows)
        for key, time, value in group
    ]
    result_df = sequence.with_rolling_sum(
        df_from_tuples(spark, rows, COLUMNS), ["key"], "time", "value", span, "sum"
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("tolerance", [0, 60, 3600, 50_000])
def test_asof_join(spark, tolerance, forward):
    events = generate_timeline(3)
    shifts = (-3601, -3600, -60, 0, 60, 61, 3600)
    probes = sorted(
        {(key, time + shift) for key, time, _ in events[::7] for shift in shifts}
        | {(99, 0)}
    )
    sign = 1 if forward else -1
    expected = []
    for key, time in probes:
        key_events = [
            (event_time, value)
            for event_key, event_time, value in events
            if event_key == key
        ]
        matches = [
            (event_time, value)
            for event_time, value in key_events
            if 0 <= sign * (event_time - time) <= tolerance
        ]
        nearest = min(matches, key=lambda event: abs(event[0] - time), default=None)
        expected.append((key, time, nearest, sum(value for _, value in matches)))
    input_dfs = df_from_tuples(spark, probes, COLUMNS[:2]), df_from_tuples(
        spark, events, COLUMNS
    )
    assert_rows_equal(
        sequence.asof_join(
            *input_dfs, ["key"], "time", tolerance, forward, total="value"
        ),
        expected,
    )


def test_sum_by_latest_label_forward_fills_across_buckets(spark):
    rows = [(*row, row[1] % 5 if row[2] == 1 else None) for row in generate_timeline(4)]
    expected = Counter()
    for group in group_by_key(rows):
        latest_label = None
        for _, _, value, label in group:
            latest_label = latest_label if label is None else label
            expected[latest_label] += value
    del expected[None]
    result_df = sequence.sum_by_latest_label(
        df_from_tuples(spark, rows, (*COLUMNS, "label")),
        ["key"],
        "time",
        "label",
        ["value"],
    )
    assert_rows_equal(result_df, expected.items())


@pytest.mark.parametrize("gap", [0, 60, 3600])
def test_runs_split_only_when_gap_is_exceeded(spark, gap):
    rows = generate_timeline(5) + generate_timeline(5)[:50]
    expected = []
    for group in group_by_key(rows):
        runs = []
        for _, time, _ in group:
            if not runs or time - runs[-1][-1] > gap:
                runs.append([])
            runs[-1].append(time)
        expected += [
            (group[0][0], run_number, run[0], run[-1], len(run))
            for run_number, run in enumerate(runs, 1)
        ]
    buckets_df = sequence.aggregate_gap_buckets(
        df_from_tuples(spark, rows, COLUMNS), ["key"], "time", gap
    )
    assert_rows_equal(
        sequence.merge_buckets_into_runs(buckets_df, ["key"], gap), expected
    )


def test_row_numbers_are_consecutive_across_buckets(spark):
    rows = generate_timeline(6)
    expected = [
        (*row, row_number)
        for group in group_by_key(rows)
        for row_number, row in enumerate(
            sorted(group, key=lambda row: (-row[2], row[1])), 1
        )
    ]
    result_df = sequence.with_row_number(
        df_from_tuples(spark, rows, COLUMNS),
        ["key"],
        -F.col("value"),
        ["time"],
        "position",
    )
    assert_rows_equal(result_df, expected)


def test_truncated_mean_is_exact_when_sum_overflows_long(spark):
    rows = [
        (1, 2**62 + 1, 3),
        (1, 2**62 + 4, 1),
        (1, None, 5),
        (2, 7, 1),
        (2, 0, 1),
        (3, None, 1),
    ]
    result_df = truncated_mean(
        df_from_tuples(spark, rows, ("key", "value", "weight")),
        ["key"],
        "value",
        "weight",
    )
    assert_rows_equal(result_df, [(1, 4, 2**62 + 1), (2, 2, 3)])
