"""Tests for column expression helpers."""

import datetime

import pytest
from pyspark.sql.functions import ceil, col

from tallyframe.functions.columns import column, find_column, matches_values
from tallyframe.functions.dates import month_label, weekday_name
from tallyframe.functions.numbers import (
    exact_fraction_of,
    finite,
    nearly_equal,
    parse_integer,
)
from tallyframe.functions.text import words
from tests.helpers import collect_rows, settings
from tests.odd_tables import INF, NAN


def evaluate(table, data_type, function, values):
    df = table(f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


@pytest.mark.parametrize(
    "name", ["math score", "race/ethnicity", "a-b", "a.b", "back`tick"]
)
def test_column_resolves_names_with_special_characters(table, name):
    df = table("value int", [(1,)]).toDF(name)
    assert collect_rows(df.select(column(name))) == [(1,)]


def test_find_column_ignores_case_in_a_case_sensitive_session(spark, table):
    df = table("Total int", [(1,)])
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        assert collect_rows(df.select(find_column(df, "TOTAL"))) == [(1,)]
    with pytest.raises(KeyError):
        find_column(df, "sum")


def test_matches_values_handles_nulls_and_quotes(table):
    df = table("a string, b string", [("it's", None), ("it's", ""), (None, None)])
    assert collect_rows(df.filter(matches_values({"a": "it's", "b": None}))) == [
        ("it's", None)
    ]
    assert df.filter(matches_values({})).count() == 3


def test_finite(table):
    assert evaluate(table, "double", finite, [1.5, None, NAN, INF, -INF]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_integer_accepts_only_digits_with_optional_space_padding(table):
    cases = {
        "7": 7,
        " 007 ": 7,
        "100": 100,
        "1000": None,
        "-5": None,
        "5\n": None,
        "\t5": None,
        "": None,
    }
    assert evaluate(
        table, "string", lambda text: parse_integer(text, 3), cases
    ) == list(cases.values())


def test_exact_fraction_of_has_no_rounding_error(table):
    assert 100 * 0.07 > 7
    assert evaluate(
        table, "bigint", lambda count: ceil(exact_fraction_of(count, 0.07)), [100, 101]
    ) == [7, 8]


def test_nearly_equal(table):
    cases = {
        (1.0, 1 + 1e-12): True,
        (1.0, 1.001): False,
        (None, None): True,
        (None, 0.0): False,
    }
    cases |= {(INF, 1.0): False, (INF, INF): True, (0.0, 1e-300): False}
    df = table("a double, b double", list(cases))
    assert collect_rows(df.select(nearly_equal(df.a, df.b, 1e-9))) == [
        (v,) for v in cases.values()
    ]


def test_date_labels_handle_day_skipped_by_session_time_zone(table):
    timestamps = [
        datetime.datetime(2011, 12, 30, 12),
        datetime.datetime(2011, 7, 1),
        None,
    ]
    assert evaluate(table, "timestamp_ntz", weekday_name, timestamps) == [
        "Friday",
        "Friday",
        None,
    ]
    assert evaluate(table, "timestamp_ntz", month_label, timestamps) == [
        "2011-12",
        "2011-07",
        None,
    ]


def test_words_splits_only_on_spaces_tabs_and_line_breaks(table):
    texts = [" a,b\tC\r\nd\N{NO-BREAK SPACE}e ", "", None]
    assert evaluate(table, "string", words, texts) == [
        ["a,b", "C", "d\N{NO-BREAK SPACE}e"],
        [],
        None,
    ]
