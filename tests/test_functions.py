"""Boundary-value tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import array_compact

from tallylake import Period
from tallylake.functions import calls, json_text, labels, times, usage
from tests.support import parse_timestamp, create_df, to_epoch_millis, collect_rows


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, configure, request):
    """Return a helper that asserts a single-column expression maps each input in ``cases`` to its expected output."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_expression_results(expression, cases, schema="text string"):
        df = create_df(spark, schema, [(value,) for value in cases])
        assert dict(collect_rows(df.select("*", expression))) == cases

    return assert_expression_results


def test_event_time_infers_epoch_unit_from_magnitude(check):
    cases = {
        1_767_225_600: parse_timestamp("2026-01-01"),
        1_767_225_600_999: parse_timestamp("2026-01-01"),
        10**11: parse_timestamp("5138-11-16 09:46:40"),
        10**11 + 1: parse_timestamp("1973-03-03 09:46:40"),
        None: None,
    }
    check(times.event_time(), cases, "event_timestamp long")


def test_period_filter_boundaries_in_seconds_and_millis(check):
    start = to_epoch_millis("2025-12-01")
    end = to_epoch_millis("2025-12-02")
    in_range = dict.fromkeys([start, end - 1, start // 1000, end // 1000 - 1], True)
    out_of_range = dict.fromkeys(
        [start - 1, end, start // 1000 - 1, end // 1000], False
    )
    check(
        times.logged_in_period(Period.ending(date(2025, 12, 1), 1)),
        in_range | out_of_range,
        "event_timestamp long",
    )


def test_parses_only_complete_valid_iso_timestamps(check):
    valid = {
        "2026-01-11T23:00:00Z": parse_timestamp("2026-01-11 23:00"),
        "2026-01-11T01:00:00.25+02:00": parse_timestamp("2026-01-10 23:00:00.25"),
        "2026-01-11T01:00:00.123456789-00:30": parse_timestamp(
            "2026-01-11 01:30:00.123456"
        ),
    }
    invalid = [
        "2026-02-29T00:00:00Z",
        "2026-01-11T24:00:00Z",
        "2026-01-11T23:00:00",
        "2026-01-11T23:00:00Z\n",
        "now",
    ]
    check(
        times.parse_iso_timestamp("text"), valid | dict.fromkeys([*invalid, "", None])
    )


def test_extracts_user_name_from_arn(check):
    check(
        labels.user_name("text"),
        {"arn/role/ann": "ann", "arn/": "arn/", "ann": "ann", "": "", None: "unknown"},
    )


def test_operation_kind_matches_case_sensitive_prefix(check):
    kinds = {
        "CreateX": "Create",
        "UpdateX": "Update",
        "Delete": "Delete",
        "SearchX": "Read",
    }
    check(
        calls.operation_kind("text"),
        kinds | dict.fromkeys(["listX", "BatchGetX", "", None], "Other"),
    )


def test_turn_failed_is_false_for_null_status(check):
    check(
        usage.turn_failed(),
        {"success": False, None: False, "Success": True, "": True},
        "status_code string",
    )


def test_megabytes_rounds_half_up(check):
    check(
        usage.megabytes("size", 3),
        {65_536: 0.063, 65_535: 0.062, None: None},
        "size long",
    )


def test_is_json_object_requires_exactly_one_valid_object(check):
    # Synthetic, deliberately malformed input.
    malformed = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{},null",
        "[{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
    ]
    invalid_cases = dict.fromkeys(
        [*malformed, "null", '""', '"{}"', "7", "", " ", None], False
    )
    check(
        json_text.is_json_object("text"),
        {"{}": True, ' {"a":{"b":[]}}\t': True} | invalid_cases,
    )


def test_invalid_json_array_element_does_not_affect_others(check):
    ids = json_text.parse_json_array("text", "struct<id string>")["id"]
    check(
        ids,
        {
            '[{"id":"a"},7,"{\\"id\\":\\"b\\"}",{}]': ["a", None, None, None],
            '{"id":"a"}': None,
            "[ ]": [],
        },
    )
    check(
        array_compact(json_text.strings("text")),
        {'["a",1,["b"],""]': ["a", ""], '["a","b': None},
    )


def test_mask_values_redacts_entire_value(check):
    # These messages are synthetic test data.
    cases = {
        '{"note": "say \\"hi\\", ok","id":1': '{"note": "(withheld)","id":1',
        '{"id":1,"note":"cut of': '{"id":1,"note":"(withheld)"',
        '{"note":["a]","b"],"id":1': '{"note":"(withheld)","id":1',
        '{"note":5551234,"id":1': '{"note":"(withheld)","id":1',
        '{"note":[{"a":"x"},{"b":"y"}],"id":1': '{"note":"(withheld)"',
        '"{\\"id\\":1,\\"note\\":\\"quoted\\"}"': '"{\\"id\\":1,\\"note\\":"(withheld)"',
        '{"footnote":"kept"': '{"footnote":"kept"',
    }
    check(json_text.mask_values("text", ["note"]), cases)
