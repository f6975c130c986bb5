"""Tests for parsing strings into typed values. The malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cupel.functions import parsing, records
from cupel.functions.times import as_utc
from cupel.operators.frames import local_frame


def assert_parses_to(spark, parser, cases):
    df = local_frame(spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", parser(col("text"))).collect()) == cases


def test_parse_integer_requires_ascii_digits_within_range(spark):
    valid = {"7": 7, "-007": -7, "9223372036854775807": 2**63 - 1}
    invalid = ["9223372036854775808", "+1", " 1", "1\n", "1.0", "٣", "-", "", None]
    assert_parses_to(spark, parsing.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_double_requires_finite_decimal_numbers(spark):
    valid = {"7": 7.0, "-0.5": -0.5, "1.5E-2": 0.015}
    invalid = ["NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "n/a", "", None]
    assert_parses_to(spark, parsing.parse_double, valid | dict.fromkeys(invalid))


def test_parse_timestamp_returns_null_instead_of_rolling_over(spark):
    valid = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    assert_parses_to(spark, parsing.parse_timestamp, valid | dict.fromkeys(invalid))


def test_parse_loose_timestamp_accepts_padded_and_date_only_values(spark):
    valid = {
        " 2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10": datetime(2024, 3, 10),
    }
    invalid = [
        "2024",
        "2024-3-10",
        "\t2024-03-10",
        "2024-03-10  02:30:00",
        "2024-03-10 02:30:00Z",
    ]
    assert_parses_to(
        spark, parsing.parse_loose_timestamp, valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize(
    ("texts", "kind"),
    [
        (["1", "", None, "-2"], "integer"),
        (["1", "2.5"], "double"),
        (["1", "9223372036854775808"], "double"),
        (["2024-01-01", "2024-01-01 10:00:00"], "timestamp"),
        (["1", "2024-01-01"], "string"),
        (["1", "n/a"], "string"),
        (["", None], "string"),
    ],
)
def test_single_nonconforming_value_widens_inferred_type(spark, texts, kind):
    df = local_frame(spark, [(text,) for text in texts], "text string")
    assert df.agg(parsing.infer_kind(col("text"))).first()[0] == kind


def test_csv_field_count_ignores_quoted_commas(spark):
    long_field = '"' + 'x,""' * 20_000 + '"'
    cases = {
        "a": 1,
        ",,": 3,
        'a,"b,c",d': 3,
        '"say ""a,b""",é': 2,
        'five",inches': 2,
        f"{long_field},b": 2,
    }
    assert_parses_to(spark, records.csv_field_count, cases)


def test_json_string_list_requires_well_formed_string_array(spark):
    invalid = [
        '["a"',
        '["a"] x',
        '["a"], ["b"]',
        "['a']",
        "[1]",
        "[null]",
        '"a"',
        "{}",
        "null",
        "",
        None,
    ]
    assert_parses_to(
        spark,
        records.json_string_list,
        {"[]": [], ' ["b", "a"] ': ["b", "a"]} | dict.fromkeys(invalid),
    )


def test_json_string_entries_preserves_order_and_quoted_literals(spark):
    valid = {
        """{"z": "count_if(c = 'x')", "a": "count(*)"}""": [
            ("z", "count_if(c = 'x')"),
            ("a", "count(*)"),
        ]
    }
    invalid = ['{"a": "sum(amt', '{"a": 1}', '{"a": null}', "[]"]
    assert_parses_to(spark, records.json_string_entries, valid | dict.fromkeys(invalid))


def test_as_utc_disambiguates_repeated_dst_hour(spark):
    cases = {
        "2024-11-03 01:30:00-04:00": datetime(2024, 11, 3, 5, 30),
        "2024-11-03 01:30:00-05:00": datetime(2024, 11, 3, 6, 30),
    }
    assert_parses_to(spark, lambda text: as_utc(text.cast("timestamp")), cases)
