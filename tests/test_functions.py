"""Boundary-value tests for the column functions."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoptrail.functions import arrays, jsontext, text, times


@pytest.fixture
def assert_maps(spark):
    """Return a helper asserting that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def check(expression, cases: dict, input_type: str = "string"):
        inputs = F.array(
            *(
                F.lit(list(case) if isinstance(case, tuple) else case).cast(input_type)
                for case in cases
            )
        )
        actual = (
            spark.range(1)
            .select(F.explode(inputs).alias("x"))
            .select(expression)
            .collect()
        )
        assert dict(zip(cases, (value for (value,) in actual))) == cases

    return check


def test_is_not_blank_requires_code_point_above_ascii_space(assert_maps):
    cases = {
        None: False,
        "": False,
        " \t\r\n\x00": False,
        "　": True,
        "\x7f": True,
        " a ": True,
    }
    assert_maps(text.is_not_blank("x"), cases)


def test_split_id_list_drops_only_empty_entries(assert_maps):
    assert_maps(
        text.split_id_list("x"),
        {None: [], "": [], ",,": [], "3,3,": ["3", "3"], ",1, 2, ": ["1", " 2", " "]},
    )


def test_normalize_keyword_lowercases_and_trims_ascii_only(assert_maps):
    cases = {
        "\x00 Tent\t\n": "tent",
        "A  B": "a  b",
        "ÄÖ": "ÄÖ",
        "　帐篷": "　帐篷",
        " ": "",
        None: None,
    }
    assert_maps(text.normalize_keyword("x"), cases)


def test_split_composite_key_preserves_separators_in_free_part(assert_maps):
    cases = {
        "a_b_c": ("a", "b", "c"),
        "a_new_town_c": ("a", "new_town", "c"),
        "a___c": ("a", "_", "c"),
        "a_\n_c\n": ("a", "\n", "c\n"),
        **dict.fromkeys(["a__c", "_b_c", "a_b_", "a_b", "", None]),
    }
    assert_maps(
        text.split_composite_key("x", ["area", "city", "ad"], free_part="city"), cases
    )


def test_composite_key_round_trips_with_custom_separator(assert_maps):
    key = text.composite_key(["x", F.lit(7)], "^")
    assert_maps(
        text.split_composite_key(key, ["first", "second"], "^"),
        {"a.b": ("a.b", "7"), "a^b": None},
    )


def test_is_valid_timestamp_rejects_malformed_and_out_of_range_values(assert_maps):
    invalid_timestamps = [
        None,
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00\n",
        "２０２４-03-01 10:00:00",
    ]
    assert_maps(
        times.is_valid_timestamp("x"),
        {"2024-02-29 23:59:59": True, **dict.fromkeys(invalid_timestamps, False)},
    )


def test_is_valid_date_rejects_malformed_and_out_of_range_values(assert_maps):
    invalid_dates = [None, "", "2024-02-30", "2024-3-1", "2024/03/01", "2024-03-01 "]
    assert_maps(
        times.is_valid_date("x"),
        {"2024-02-29": True, **dict.fromkeys(invalid_dates, False)},
    )


# This hour does not exist in the session time zone: it is skipped when daylight saving time starts.
SKIPPED_HOUR = "2024-03-10 02:30:00"
SKIPPED_HOUR_MS = 1_710_037_800_000


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(assert_maps):
    assert_maps(
        times.to_epoch_seconds("x"),
        {SKIPPED_HOUR: SKIPPED_HOUR_MS // 1000, "1969-12-31 23:59:59": -1},
    )
    assert_maps(
        times.parse_epoch_millis("x"),
        {SKIPPED_HOUR: SKIPPED_HOUR_MS, "2024-02-30 00:00:00": None},
    )


def test_timestamps_format_as_utc_regardless_of_session_time_zone(assert_maps):
    assert_maps(
        times.format_epoch_millis("x"),
        {SKIPPED_HOUR_MS + 999: SKIPPED_HOUR, None: None},
        "bigint",
    )
    date_cases = {-1: "1969-12-31", 0: "1970-01-01", 9_999_999_999_999: "2286-11-20"}
    assert_maps(times.format_utc_day(F.timestamp_millis("x")), date_cases, "bigint")


def test_custom_datetime_patterns_and_time_zones(assert_maps):
    assert_maps(
        times.format_epoch_millis("x", 'd.M.yyyy, "H"', "Asia/Shanghai"),
        {0: '1.1.1970, "8"'},
        "bigint",
    )
    assert_maps(
        times.parse_epoch_millis("x", "d.M.yyyy", "Asia/Shanghai"),
        {"1.1.1970": -8 * 3_600_000},
    )


def test_floor_time_rounds_down_before_and_after_epoch(assert_maps):
    cases = {
        19_999: datetime(1970, 1, 1, 0, 0, 10),
        -1: datetime(1969, 12, 31, 23, 59, 50),
    }
    assert_maps(times.floor_time(F.timestamp_millis("x")), cases, "bigint")


def test_adjacent_pairs(assert_maps):
    assert_maps(
        arrays.adjacent_pairs("x"),
        {(): [], (1,): [], (1, 2, 2): [(1, 2), (2, 2)], None: None},
        "array<int>",
    )


def test_is_json_object_requires_single_well_formed_object(assert_maps):
    valid = ["{}", ' \n{"a": [1, {"b": "}"}]} ', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        '{"a":',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        "{} x",
        "{},{}",
    ]
    invalid += ["{}]", "{}}", '{},"end":1}']
    assert_maps(
        jsontext.is_json_object("x"),
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_get_json_field_matches_only_exact_top_level_key(assert_maps):
    null_cases = [
        '{"a.b": null}',
        '{"A.B": 1}',
        '{"a": {"b": 1}}',
        '{"c": {"a.b": 1}}',
        "oops",
        None,
    ]
    cases = {
        '{"a.b": "null"}': "null",
        '{"a.b": 12}': "12",
        '{"a.b": "\\u5e10"}': "帐",
        **dict.fromkeys(null_cases),
    }
    assert_maps(jsontext.get_json_field("x", "a.b"), cases)


def test_pairs_to_json_escapes_only_required_characters(assert_maps):
    pairs = F.array(F.struct(F.col("x").alias("name"), F.lit(3).alias("count")))
    cases = {"帐/😀": '[{"帐/😀":3}]', 'q"\\\t': r'[{"q\"\\\t":3}]'}
    assert_maps(jsontext.pairs_to_json(pairs, "name", "count"), cases)
