"""Tests for filling missing values and for unioning, splitting, profiling and reconciling tables."""

import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tallyframe.operators import profile, reshape
from tallyframe.plans import flights, retail
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    collect_sql_rows,
)
from tests.odd_tables import INF, NAN


def test_fill_missing_is_idempotent(table):
    schema = "`a.b` int, x float, text string, day date"
    df = table(schema, [(None, NAN, None, None), (1, INF, "NaN", None)])
    filled_df = reshape.fill_missing(df, 0, "?", count_as="first")
    refilled_df = reshape.fill_missing(filled_df, 0, "?", count_as="second")
    assert_rows_equal(
        refilled_df, [(0, 0.0, "?", None, 3, 0), (1, INF, "NaN", None, 0, 0)]
    )


def test_fill_missing_can_skip_a_column_type(table):
    df = table("number int, text string", [(None, None)])
    assert collect_rows(reshape.fill_missing(df, number=7)) == [(7, None)]
    assert collect_rows(reshape.fill_missing(df, number=None, text="?")) == [
        (None, "?")
    ]


def test_union_tables_matches_columns_by_name(spark, table):
    tables = {
        2010: table("a string, b string", [("a", "b"), ("a", "b")]),
        2011: table("b string, a string", [("b", None)]),
        2012: table("a string, b string", []),
    }
    union_df = reshape.union_tables(
        spark, tables, "year", "year int, a string, b string"
    )
    assert_rows_equal(union_df, [(2010, "a", "b"), (2010, "a", "b"), (2011, None, "b")])
    with pytest.raises(AnalysisException):
        reshape.union_tables(spark, tables, "year", "year int, a string, c string")


def test_empty_yearly_union_has_declared_schema(spark):
    union_df = flights.union_yearly_routes(spark, {})
    assert union_df.isEmpty()
    assert [data_type for _, data_type in union_df.dtypes] == [
        "int",
        "string",
        "string",
        "bigint",
    ]


def test_appended_routes_are_not_deduplicated(table):
    df = table(
        "flight_count bigint, origin_country_name string, dest_country_name string",
        [(1, "B", "A")],
    )
    new_routes = [
        ("A", "B", 1),
        ("A", "B", 5),
        ("A", "Valdressia", 1),
        ("A", None, 1),
        (None, "B", 1),
    ]
    assert_rows_equal(
        flights.append_and_filter_single_flights(df, new_routes),
        [("A", "B", 1), ("A", "B", 1), (None, "B", 1)],
    )


def test_route_report_resolves_mixed_case_columns_with_special_characters(table):
    df = table(
        "`To-Country` string, `from/country` string, `No. of flights` int",
        [("Quillmark", "B", 2)],
    )
    report_df = flights.build_route_report(
        df, "to-country", "FROM/COUNTRY", "no. of Flights"
    )
    assert collect_rows(report_df) == [
        ("Quillmark", "B", 1, False, "B>Quillmark", 0, 2.0)
    ]


def test_split_by_time_includes_cutoff_in_test_set(table):
    cutoff = datetime.datetime(2011, 7, 1)
    rows = [(1, cutoff - datetime.timedelta(microseconds=1)), (2, cutoff), (3, None)]
    train_df, test_df = reshape.split_by_time(
        table("id int, time timestamp_ntz", rows), "time", cutoff
    )
    assert (collect_rows(train_df), collect_rows(test_df)) == (rows[:1], rows[1:2])


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_collect_sorted_returns_complete_lists_with_and_without_skew(
    table, large_table_plans, hot_rows
):
    rows = [(key, value) for key in range(150) for value in ("b", None, "a", "b")] + [
        (-1, None)
    ]
    rows += [(None, value) for value in ("y", None, "x")] * hot_rows
    lists_df = reshape.collect_sorted(
        table("key int, value string", rows), ["key"], "value", "values"
    )
    assert ("Union" in get_physical_plan(lists_df)) == bool(hot_rows)
    expected_hot = [(None, ["x"] * hot_rows + ["y"] * hot_rows)] if hot_rows else []
    assert_rows_equal(
        lists_df,
        [(-1, []), *expected_hot, *[(key, ["a", "b", "b"]) for key in range(150)]],
    )


def test_reconcile_counts_only_matching_rows(table):
    schema = "key string, mean double"
    left_df = table(
        schema,
        [
            (None, 1.0),
            ("empty", None),
            ("differs", 1.0),
            ("half", None),
            ("left", None),
        ],
    )
    right_df = table(
        schema,
        [(None, 1 + 1e-12), ("empty", None), ("differs", 1.00001), ("half", 0.0)],
    )
    assert collect_rows(profile.reconcile(left_df, right_df, ["key"])) == [(5, 4, 2)]


def test_retail_cardinality_estimates_are_within_tolerance(spark, data_dir):
    estimates = collect_rows(retail.approx_level_counts(spark, data_dir))
    assert len(estimates) == 6
    for column, non_null_count, estimate in estimates:
        [exact] = collect_sql_rows(
            f"SELECT count({column}), count(DISTINCT {column}) FROM retail_lines",
            data_dir,
        )
        assert (
            non_null_count == exact[0] and abs(estimate - exact[1]) <= 0.05 * exact[1]
        )


def test_cardinality_estimate_is_accurate_far_above_register_count(spark):
    df = spark.range(2_000_000).withColumn("text", col("id").cast("string"))
    for row in profile.estimate_level_counts(df, ["id", "text"]).collect():
        assert row.level_estimate == pytest.approx(2_000_000, rel=0.03)


def test_approximate_median_costs_are_within_rank_tolerance(spark, data_dir):
    groups = collect_sql_rows(
        f"""SELECT if(grouping(country) = 1, 'ALL', country), if(grouping(day) = 1, 'ALL', day),
                   grouping(country, day), list(cost ORDER BY cost)
            FROM (SELECT *, dayname(invoice_date) AS day FROM {retail.LINES_WITH_COST_SUBQUERY})
            WHERE cost IS NOT NULL AND day IS NOT NULL GROUP BY CUBE (country, day) HAVING count(*) > 0""",
        data_dir,
    )
    costs = {row[:3]: row[3] for row in groups}
    cube = collect_rows(retail.approx_median_cost_cube(spark, data_dir))
    assert_rows_equal(
        [row[:4] for row in cube],
        [(*key, len(values)) for key, values in costs.items()],
    )
    for *key, n, median in cube:
        median_rank = (n + 1) // 2
        tolerance = n // 1000 + 1
        assert (
            median
            in costs[tuple(key)][
                max(median_rank - tolerance - 1, 0) : median_rank + tolerance
            ]
        )
