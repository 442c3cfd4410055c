"""Tests for casting raw text and splitting CSV fields. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.datasets import EDGE_CASE_TEXTS
from tillwater.functions.literals import quoted
from tillwater.functions.parsing import parse, split_fields
from tillwater.runtime import small_frame

VALID_INPUTS = {
    "int": {" +7 ": 7, "-0": 0, "2147483647": 2**31 - 1},
    "bigint": {"4300000000": 4_300_000_000, "007": 7},
    "decimal(12,2)": {
        "12.345": Decimal("12.35"),
        "-1.005": Decimal("-1.01"),
        "3": Decimal(3),
    },
    "date": {"2024-02-29": date(2024, 2, 29), "2025-01-02T23:59:59": date(2025, 1, 2)},
    "timestamp_ntz": {
        "2025-01-02": datetime(2025, 1, 2),
        " 2025-03-09 02:30:00 ": datetime(2025, 3, 9, 2, 30),
        "2025-01-02T03:04:05.9999999": datetime(2025, 1, 2, 3, 4, 5, 999999),
    },
}
INVALID_INPUTS = {
    "int": ["2147483648", "1.0", "1 2", "\t1", "x1", "٣"],
    "bigint": ["9223372036854775808", "1e3", "--1"],
    "decimal(12,2)": ["99999999999.00", "9999999999.995", "1e3", "1,5", "NaN"],
    "date": ["2025-02-29", "2025", "02/01/2025", "2025-01-02 25:00:00"],
    "timestamp_ntz": [
        "2025-01-02 03:04",
        "2025-01-02 03:04:05Z",
        "2025-1-2",
        "now",
        "epoch",
    ],
}


def evaluate(spark, expression, texts):
    df = small_frame(spark, [(text,) for text in texts], {"text": "string"})
    return dict(df.selectExpr("text", expression).collect())


@pytest.mark.parametrize("sql_type", VALID_INPUTS)
def test_parse_casts_valid_text_and_returns_null_otherwise(either_spark, sql_type):
    expected = VALID_INPUTS[sql_type] | dict.fromkeys(
        [*INVALID_INPUTS[sql_type], "", " ", None]
    )
    assert evaluate(either_spark, parse("text", sql_type), expected) == expected


def test_fields_are_split_at_commas_outside_quotes(spark):
    expected = {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        'a,"b,c", d': ["a", "b,c", " d"],
        r'"say \"hi\"","c:\\",x\y': ['say "hi"', "c:\\", r"x\y"],
        '"",""': ["", ""],
    }
    assert evaluate(spark, split_fields("text"), expected) == expected


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '1,"' + 'a,\\"' * 100_000 + '",2'
    assert evaluate(spark, split_fields("text"), [line]) == {
        line: ["1", 'a,"' * 100_000, "2"]
    }


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é'), min_size=1, max_size=5), min_size=1, max_size=20
    )
)
def test_quoted_fields_round_trip(spark, records):
    def quote_field(field):
        return '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'

    expected = {",".join(map(quote_field, fields)): fields for fields in records}
    assert evaluate(spark, split_fields("text"), expected) == expected


def test_sql_string_literals_round_trip(spark):
    values = spark.sql(
        f"SELECT array({', '.join(map(quoted, EDGE_CASE_TEXTS))})"
    ).first()[0]
    assert values == EDGE_CASE_TEXTS
