"""Tests for column expressions on edge cases that Spark's built-in functions do not handle."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import clock, json_bodies, money, rules, text


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_is_blank_and_trim_handle_unicode_whitespace(spark):
    values = [None, "", text.WHITE_SPACE, "　x", "​"]
    assert evaluate(spark, "string", values, text.is_blank("value")) == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert evaluate(
        spark, "string", ["\t\xa0a b　\n"], text.trim_whitespace("value")
    ) == ["a b"]


def test_isin_ignore_case_matches_whitespace_and_symbols_literally(spark):
    values = ["ÉCOLE (A.B)", "école (a.b) ", "école (a.b)\n", "école (axb)", None]
    matched = evaluate(
        spark, "string", values, text.isin_ignore_case("value", ["École (a.b)"])
    )
    assert matched == [True, False, False, False, False]
    assert evaluate(spark, "string", [""], text.isin_ignore_case("value", [])) == [
        False
    ]


def test_normalize_name_lowercases_only_ascii(spark):
    assert evaluate(
        spark, "string", ["Ａｃ　ME\tÉ，1"], text.normalize_name("value")
    ) == ["acmeÉ,1"]


def test_extract_terms_returns_unicode_letter_sequences(spark):
    terms = evaluate(
        spark,
        "string",
        ["3月货款 a règlement 7 règlement", None],
        text.extract_terms("value"),
    )
    assert terms == [["月货款", "règlement"], []]


def test_tolerance_boundary_is_inclusive(spark):
    amounts = [Decimal(amount) for amount in ("100.01", "99.99", "100.02")]
    within_tolerance = evaluate(
        spark,
        money.AMOUNT_TYPE,
        amounts,
        money.is_within_tolerance("value", F.lit(100), Decimal("0.01")),
    )
    assert within_tolerance == [True, True, False]


def test_format_amount_strips_only_trailing_fractional_zeros(spark):
    amounts = [Decimal(amount) for amount in ("100.00", "0.50", "0.00", "-10.05")]
    assert evaluate(
        spark, money.AMOUNT_TYPE, amounts, money.format_amount("value")
    ) == ["100", "0.5", "0", "-10.05"]


@pytest.mark.parametrize(
    "written",
    ["2026-04-01", " 2026/4/1 ", "20260401", "2026-04-01 18:30:00", "2026年4月1日"],
)
def test_parse_date_accepts_multiple_formats(written):
    assert clock.parse_date(written) == date(2026, 4, 1)


@pytest.mark.parametrize("written", [None, " ", "soon", "2026-02-30", "2026-04"])
def test_parse_date_returns_none_for_invalid_input(written):
    assert clock.parse_date(written) is None


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_timestamps = [datetime(2026, 3, 29, 2, 30, 5, 250_000)]
    assert evaluate(
        spark, "timestamp_ntz", gap_timestamps, clock.start_of_hour("value")
    ) == [datetime(2026, 3, 29, 2)]
    assert evaluate(
        spark, "timestamp_ntz", gap_timestamps, clock.format_timestamp("value")
    ) == ["2026-03-29 02:30:05"]
    negative_duration = clock.seconds_between(
        "value", clock.start_of_day(date(2026, 3, 29))
    )
    assert evaluate(spark, "timestamp_ntz", gap_timestamps, negative_duration) == [
        -9006
    ]


def test_json_numbers_preserve_original_formatting(spark):
    bodies = [
        '{"a":0.50}',
        '{"a":2e2}',
        '{"b":"x\\":1.5","a":-7}',
        '{"b":1.5,"a":"1.50"}',
        '{"a":01.5}',
    ]
    value = json_bodies.parse_json_object(
        "value", lambda body: json_bodies.get_json_text(body, "$.a")
    )
    assert evaluate(spark, "string", bodies, value) == [
        "0.50",
        "2e2",
        "-7",
        "1.50",
        None,
    ]


def test_large_json_body_is_fully_parsed(spark):
    body = json.dumps(
        {
            "text": 'a"\\ 1.5 ' * 100_000,
            "list": [{"n": "x"}] * 20_000 + [0.5] * 20_000,
            "a": 2.5,
        }
    )
    value = json_bodies.parse_json_object(
        "value", lambda parsed: json_bodies.get_json_text(parsed, "$.a")
    )
    assert evaluate(spark, "string", [body, body[:-1]], value) == ["2.5", None]


def test_parse_json_object_requires_single_complete_object(spark):
    # Includes intentionally malformed JSON.
    bodies = [" {} ", "{} x", "{}{}", "{},{}", "{}]", "[{}]", '{"a":', "null", None]
    is_object = json_bodies.parse_json_object("value", lambda body: body.isNotNull())
    assert evaluate(spark, "string", bodies, is_object) == [True] + [False] * 8


def test_null_conditions_never_match(spark):
    value = F.col("value")
    label = rules.first_match((value > 1, "big"), (value > 0, "small"), default="none")
    assert evaluate(spark, "int", [2, 1, None], label) == ["big", "small", "none"]
    assert evaluate(
        spark,
        "int",
        [2, None],
        rules.explode_matches((value > 1, "a"), (value > 0, "b")),
    ) == ["a", "b"]
