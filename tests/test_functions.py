"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import hashlib
import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from tapewright.functions import (
    business_dates,
    hashing,
    numbers,
    payloads,
    symbols,
    times,
)
from tests.support.rows import evaluate, table, collect_sorted_rows


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, input_type: str = "string") -> None:
        assert evaluate(spark, column_fn(col("x")), input_type, expected) == expected

    return assert_outputs


def expected_nulls(*inputs) -> dict:
    return dict.fromkeys([None, *inputs])


def test_to_double_accepts_only_finite_decimal_strings(check):
    valid = {"1.5": 1.5, "-.5": -0.5, "+2.": 2.0, "1E3": 1000.0}
    invalid = expected_nulls(
        "", "NA", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "\u0661", "1\n"
    )
    check(numbers.to_double, valid | invalid)


def test_to_decimal_rounds_half_away_from_zero(check):
    cases = {
        "2.675": "2.68",
        "-0.125": "-0.13",
        "1.5e2": "150",
        "1e-999999999": "0",
        "0e5": "0",
    }
    valid = {text: Decimal(value) for text, value in cases.items()}
    invalid = expected_nulls("1e999999999", "999.995", "1,204.50", "NaN", ".", "e5")
    check(lambda text: numbers.to_decimal(text, "decimal(5,2)"), valid | invalid)


def test_to_integer_accepts_only_integer_literals_in_bigint_range(check):
    valid = {"007": 7, "+3": 3, "-9223372036854775808": -(2**63)}
    check(
        numbers.to_integer,
        valid | expected_nulls("9223372036854775808", "7.0", "1e2", "", "-"),
    )


def test_to_whole_accepts_decimal_and_scientific_notation(check):
    valid = {"100": 100, "100.00": 100, "1.5e2": 150, "9007199254740993.0": 2**53 + 1}
    check(
        numbers.to_whole,
        valid | expected_nulls("100.5", "1e-1", "1e30", "1e999", "soon"),
    )


def test_plain_text_returns_shortest_round_trip_string(check):
    rng = random.Random(1)
    values = [
        0.0,
        12.5,
        100.0,
        -0.001,
        1e7,
        12345678.5,
        1e22,
        1e23,
        2e-3,
        2.82879384806159e17,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 25) for _ in range(300)]
    values += [rng.randint(1, 10**12) / 100 for _ in range(300)]
    expected = {value: np.format_float_positional(value, trim="0") for value in values}
    check(
        numbers.plain_text,
        expected | expected_nulls(math.nan, math.inf, -math.inf),
        "double",
    )


def test_parse_business_time_uses_first_matching_format(check):
    valid = {
        "3/11/2023 8:20": datetime(2023, 3, 11, 8, 20),
        "3/11/2023": datetime(2023, 3, 11),
        "3/11/2023 8:20:00": datetime(2023, 11, 3, 8, 20),
        "29-2-2024": datetime(2024, 2, 29),
        "10-03-2024 02:30:59": datetime(2024, 3, 10, 2, 30, 59),
    }
    out_of_range = expected_nulls(
        "27/2/2024 15:25", "29-2-2023", "1/1/2024 24:00", "1-1-2024 1:00:60"
    )
    malformed = expected_nulls(
        "", " 1/1/2024", "1/1/24", "2024-01-01", "1/1/2024 1:5", "1-1-2024 10:00"
    )
    check(business_dates.parse_business_time, valid | out_of_range | malformed)


def test_iso_parsing_requires_exact_format(check):
    valid = {"2025-03-09 02:30:00.120": datetime(2025, 3, 9, 2, 30, 0, 120_000)}
    invalid = expected_nulls(
        "2025-03-09 02:30:00", "2025-03-09T02:30:00.120", "2025-02-30 02:30:00.120"
    )
    check(lambda text: times.parse_iso_time(text, times.MILLISECONDS), valid | invalid)
    check(
        times.parse_iso_date,
        {"2024-02-29": date(2024, 2, 29)} | expected_nulls("2025-02-29", "2025-1-1"),
    )


def test_format_zoned_time_disambiguates_dst_overlap(check):
    expected = {
        1_730_611_800: "2024-11-03 01:30:00 EDT",
        1_730_615_400: "2024-11-03 01:30:00 EST",
    }
    check(
        lambda x: times.format_zoned_time(x, times.NEW_YORK),
        expected | expected_nulls(2**62),
        "bigint",
    )


def test_from_epoch_millis_returns_null_when_out_of_range(check):
    expected = {-1: datetime(1969, 12, 31, 23, 59, 59, 999_000)} | expected_nulls(
        2**63 - 1, -(2**63)
    )
    check(times.from_epoch_millis, expected, "bigint")


def test_market_hours_bounds_are_inclusive(check):
    expected = {
        datetime(2025, 6, 2, 9, 29, 59, 999_999): False,
        datetime(2025, 6, 2, 9, 30): True,
        datetime(2025, 6, 2, 16): True,
        datetime(2025, 6, 2, 16, 0, 0, 500_000): False,
    }
    check(times.in_market_hours, expected, "timestamp_ntz")


def test_time_functions_handle_session_time_zone_dst_gap(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 37, 1, 250)
    check(times.second_text, {dst_gap_time: "2025-03-09 02:37:01"}, "timestamp_ntz")
    check(
        lambda x: times.from_instant(times.to_instant(x)),
        {dst_gap_time: dst_gap_time},
        "timestamp_ntz",
    )
    expected_start = datetime(2025, 3, 9, 2, 30)
    check(
        lambda x: times.period_start(x, 15),
        {dst_gap_time: expected_start},
        "timestamp_ntz",
    )


def test_parse_json_requires_single_well_formed_object(check):
    valid = {'{"a": 1}': "1", ' {"A": 1, "a": "x"}\n': "x", '{"a": [1]}': "[1]"}
    malformed = expected_nulls(
        "", '{"a": 1', '{"a": 1}x', '{"a": 1},{"a": 2}', "{'a': 1}", '[{"a": 1}]'
    )
    check(lambda x: payloads.parse_json(x, "struct<a: string>")["a"], valid | malformed)


@pytest.mark.parametrize("partial_results", ["true", "false"])
def test_valid_and_partially_malformed_records_parse_consistently(
    spark, configure, partial_results
):
    configure("spark.sql.json.enablePartialResults", partial_results)
    field_types = (
        payloads.NUMBER,
        payloads.INTEGER,
        payloads.UNQUOTED_INT,
        payloads.BOOLEAN,
        payloads.INT_ARRAY,
    )
    fields = list(
        map(payloads.Field, "abcdez", "abcdez", (*field_types, payloads.BOOLEAN))
    )
    cases = {
        "7": (7, 7, 7, None, None),
        "7.0": (7, 7, 7, None, None),
        '"7"': (7, 7, None, None, None),
        "4294967296": (2**32, 2**32, None, None, None),
        "0.1": (0.1, None, None, None, None),
        "false": (None, None, None, False, None),
        "[2, 1]": (None, None, None, None, [2, 1]),
    } | dict.fromkeys(["1e999", '"NaN"', '""', "null", "{}", "[1, null]"], (None,) * 5)
    expected = {
        "{"
        + "".join(f'"{key}": {value}, ' for key in "abcde")
        + f'"z": {sibling_value}}}': parsed_values
        for value, parsed_values in cases.items()
        for sibling_value in ("null", '"bad"')
    }
    columns = (
        payloads.typed_columns(
            payloads.parse_record(col("x"), [field, fields[-1]]), [field]
        )[0]
        for field in fields[:-1]
    )
    assert evaluate(spark, struct(*columns), "string", expected) == expected


def test_parse_records_preserves_positions_in_mixed_arrays(check):
    valid = {
        '{"a": 1}': ["1"],
        "[]": [],
        '[{"a": 1}, 5, null, [{"a": 2}], "{\\"a\\": 9}", {"a": 3}]': [
            "1",
            *[None] * 4,
            "3",
        ],
    }
    malformed = expected_nulls("", "7", '[{"a": 1}', "<html>")
    check(
        lambda x: payloads.parse_records(x, "struct<a: string>")["a"], valid | malformed
    )


def test_qualify_symbol_adds_exchange_suffix_only_if_missing(spark):
    rows = [("a", None), ("b", ""), ("c", "LSE"), ("d.x.Y", "Z")]
    df = table(spark, "s string, e string", rows)
    qualified = symbols.qualify_symbol(col("s"), col("e"))
    assert collect_sorted_rows(df.select(qualified, symbols.exchange_of(col("s")))) == [
        ("a.US", ""),
        ("b.US", ""),
        ("c.LSE", ""),
        ("d.x.Y", "Y"),
    ]


def test_checksum_separator_distinguishes_column_boundaries(spark):
    df = table(spark, "a string, b string", [("ab", "c"), ("a", "bc")])
    without_separator, with_separator = zip(
        *collect_sorted_rows(
            df.select(
                *(hashing.row_checksum(df.schema, separator) for separator in ("", "|"))
            )
        )
    )
    assert set(without_separator) == {hashlib.sha256(b"abc").hexdigest()[:16]}
    assert len(set(with_separator)) == 2
