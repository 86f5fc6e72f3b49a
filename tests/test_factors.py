"""Tests for cubes, marginals and cell statistics."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallyframe.operators import factors
from tallyframe.operators.moments import (
    POPULATION_DDOF,
    SAMPLE_DDOF,
    cell_moments,
    merge_moments,
    value_histogram,
)
from tests.helpers import assert_rows_equal, collect_rows
from tests.odd_tables import INF, NAN

SCHEMA = "a string, b string, x double"
ROWS = [
    ("ALL", "no", 1.0),
    ("ALL", "no", 3.0),
    (None, "no", 8.0),
    ("", None, 20.0),
    ("no", "ALL", None),
    ("no", "ALL", NAN),
    ("no", "ALL", INF),
]


@pytest.fixture
def cells(table):
    return cell_moments(table(SCHEMA, ROWS), ["a", "b"], "x")


def brute_force_cube(rows, factor_count):
    groups = defaultdict(list)
    for *levels, value in rows:
        for grouping_id, rollup_mask in enumerate(
            itertools.product([False, True], repeat=factor_count)
        ):
            labels = [
                "ALL" if rolled_up else level
                for level, rolled_up in zip(levels, rollup_mask, strict=True)
            ]
            groups[(*labels, grouping_id)].append(value)
    return [
        (
            *key,
            len(values),
            statistics.mean(values),
            statistics.variance(values) if values[1:] else 0.0,
        )
        for key, values in groups.items()
    ]


def test_cube_matches_brute_force(table):
    rng = random.Random(1)
    rows = [
        (*rng.choices([None, "", "ALL", "x"], k=3), rng.gauss(50, 20))
        for _ in range(300)
    ]
    cells = cell_moments(
        table("a string, b string, c string, x double", rows), ["a", "b", "c"], "x"
    )
    assert_rows_equal(factors.cube_stats(cells), brute_force_cube(rows, 3))


def test_merged_variance_is_numerically_stable_with_large_mean(table):
    rows = [
        (level, "b", 1e9 + offset)
        for level, offset in zip("aabbbc", [0, 1, 2, 3, 4, 9], strict=True)
    ]
    cube = factors.cube_stats(cell_moments(table(SCHEMA, rows), ["a", "b"], "x"))
    expected = statistics.variance(value for *_, value in rows)
    assert factors.cube_lookup(cube, {}).first().variance == pytest.approx(
        expected, rel=1e-6
    )


def test_merged_histogram_matches_cell_moments(table, cells):
    assert_rows_equal(
        merge_moments(
            value_histogram(table(SCHEMA, ROWS), ["a", "b"], "x"), ["a", "b"]
        ),
        cells,
    )


def test_level_stats_groups_by_factor_and_level(cells):
    assert_rows_equal(
        factors.level_stats(cells),
        [
            ("a", "ALL", 2, 2.0, 1.0),
            ("a", None, 1, 8.0, 0.0),
            ("a", "", 1, 20.0, 0.0),
            ("a", "no", 0, None, None),
            ("b", "no", 3, 4.0, 26 / 3),
            ("b", None, 1, 20.0, 0.0),
            ("b", "ALL", 0, None, None),
        ],
    )


def test_cube_marginals_match_level_stats(cells):
    assert_rows_equal(
        factors.cube_marginals(factors.cube_stats(cells, SAMPLE_DDOF)),
        factors.level_stats(cells, SAMPLE_DDOF),
    )


def test_level_lookup_returns_nulls_for_missing_level(table, cells):
    levels = table("factor string, level string", [("a", None), ("a", "absent")])
    result = factors.look_up_levels(levels, factors.cube_stats(cells))
    assert_rows_equal(
        result, [("a", None, 1, 8.0, 0.0), ("a", "absent", None, None, None)]
    )


def test_mean_of_cell_means_weights_cells_equally(cells):
    means = factors.mean_of_cell_means(factors.cube_stats(cells))
    assert_rows_equal(
        means.filter("factor = 'b'"),
        [("b", "no", 5.0), ("b", None, 20.0), ("b", "ALL", None)],
    )


@pytest.mark.parametrize(
    "fixed", [{}, {"a": "ALL"}, {"a": None}, {"b": None, "a": ""}, {"b": "it's"}]
)
def test_cube_row_matches_full_cube_lookup(table, cells, fixed):
    result = collect_rows(factors.cube_row(table(SCHEMA, ROWS), ["a", "b"], "x", fixed))
    assert len(result) == (0 if fixed == {"b": "it's"} else 1)
    assert_rows_equal(
        result, factors.cube_lookup(factors.cube_stats(cells, POPULATION_DDOF), fixed)
    )


def test_cube_lookup_rejects_unknown_factor(cells):
    with pytest.raises(ValueError, match="not among the factors"):
        factors.cube_lookup(factors.cube_stats(cells), {"c": "x"})


def test_cube_rejects_too_many_factors(spark):
    names = [f"f{i}" for i in range(factors.MAX_CUBE_FACTORS + 1)]
    df = spark.range(1).withColumns({name: lit("x") for name in names})
    with pytest.raises(ValueError, match="a cube takes"):
        factors.cube_stats(cell_moments(df, names, "id"))


def test_max_factors_is_configurable(cells):
    with pytest.raises(ValueError, match="a cube takes 1 to 1 factors"):
        factors.cube_stats(cells, max_factors=1)


def test_factors_support_arbitrary_column_names_and_types(table):
    names = ["race/ethnicity", "a.b `c`", "math score"]
    df = table("a int, b boolean, x int", [(1, True, 4)]).toDF(*names)
    cube = factors.cube_stats(cell_moments(df, names[:2], names[2]))
    assert_rows_equal(
        factors.cube_marginals(cube),
        [(names[0], "1", 1, 4.0, 0.0), (names[1], "true", 1, 4.0, 0.0)],
    )
    stats = factors.cell_stats(value_histogram(df, names[:2], names[2]), names[2])
    assert_rows_equal(stats, [(1, True, 4.0, 4.0, 0.0)])


@pytest.mark.parametrize("few_values", [True, False])
@pytest.mark.parametrize(
    ("interpolate", "median"),
    [(False, statistics.median_low), (True, statistics.median)],
)
def test_cell_medians(table, large_table_plans, few_values, interpolate, median):
    groups = {
        "odd": [8, 65, 100],
        "even": [55, 65],
        "one": [82],
        "ties": [1, 5, 5, 5, 9, 9],
        None: [3, 4],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [None, *values]
    ] + [("none", None)]
    histogram = value_histogram(table("cell string, x int", rows), ["cell"], "x")
    expected = [
        (
            name,
            statistics.fmean(values),
            float(median(values)),
            float(statistics.pvariance(values)),
        )
        for name, values in groups.items()
    ]
    stats = factors.cell_stats(
        histogram, "x", interpolate=interpolate, few_values=few_values
    )
    assert_rows_equal(stats, [*expected, ("none", None, None, None)])


def test_approximate_median_is_accurate_for_groups_much_larger_than_sketch(spark):
    num_rows = 1_000_000
    df = spark.range(num_rows, numPartitions=8).select(
        (col("id") % 2).alias("parity"),
        (col("id") * 7919 % num_rows + 1).alias("position"),
    )
    cube = factors.approximate_median_cube(df, ["parity"], "position").collect()
    assert {row.parity: row.n for row in cube} == {
        "0": num_rows // 2,
        "1": num_rows // 2,
        "ALL": num_rows,
    }
    assert all(abs(row.median - num_rows / 2) <= num_rows / 1000 for row in cube)
