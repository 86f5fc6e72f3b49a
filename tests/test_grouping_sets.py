"""Tests comparing grouping set aggregations with Spark's native ``GROUPING SETS``."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    lit,
    nullif,
    var_samp,
    xxhash64,
)

from tallyframe.operators.grouping_sets import (
    choose_parent_groupings,
    grouping_moments,
    grouping_stats,
)
from tests.helpers import assert_rows_equal
from tests.odd_tables import NAN

FACTORS = [f"f{i:02}" for i in range(16)]
FACTOR_PAIRS = list(combinations(FACTORS, 2))


def test_all_factor_pairs_use_one_scan_and_match_native_grouping_sets(spark):
    factor_cols = [
        nullif(xxhash64("id", lit(name)) % 2, lit(-1)).alias(name) for name in FACTORS
    ]
    df = spark.range(20_000, numPartitions=4).select(
        *factor_cols, (col("id") % 17 + 1e4).alias("value")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    groupings = [*FACTOR_PAIRS, *combinations(FACTORS, 1), ()]
    instrumented_df = df.mapInArrow(count_rows, df.schema)
    result_df = grouping_stats(
        grouping_moments(instrumented_df, FACTORS, "value", groupings)
    )

    def build_grouping_array(to_column):
        slices = [
            F.slice(array(to_column(name)), 1, 1 - F.grouping(name)) for name in FACTORS
        ]
        return concat(*slices).cast("array<string>")

    expected_df = df.groupingSets(
        [list(grouping) for grouping in groupings], *FACTORS
    ).agg(
        build_grouping_array(lit),
        build_grouping_array(col),
        count("value"),
        avg("value"),
        var_samp("value"),
    )
    assert_rows_equal(result_df, expected_df.drop(*FACTORS))
    assert rows_read.value == 20_000


def test_parent_groupings_cover_all_groupings_within_cell_limit():
    cardinalities = dict(
        zip(
            FACTORS,
            [3, 2, 7, 7, 12, 3, 5, 7, 12, 5, 25, 64, 25, 6, 50, 25],
            strict=True,
        )
    )
    parents = choose_parent_groupings(
        [frozenset(pair) for pair in FACTOR_PAIRS], cardinalities, 50_000
    )
    assert all(any(set(pair) <= parent for parent in parents) for pair in FACTOR_PAIRS)
    assert (
        len(parents) <= 24
        and max(math.prod(map(cardinalities.get, parent)) for parent in parents)
        <= 50_000
    )
    assert (
        len(
            choose_parent_groupings(
                [frozenset(pair) for pair in [*FACTOR_PAIRS, FACTORS[:1], ()]],
                cardinalities,
                0,
            )
        )
        == 120
    )


@pytest.mark.parametrize("max_parent_cells", [0, 1000])
def test_distinguishes_null_levels_from_rolled_up_factors(table, max_parent_cells):
    rows = [(None, 1, "x", 2.0), (None, 1, "x", 4.0), ("", None, "x", NAN)] * 500
    df = table("`a.b` string, c int, unused string, value double", rows)
    groupings = [["c", "a.b"], ["a.b"], ["a.b"], []]
    result_df = grouping_stats(
        grouping_moments(df, df.columns[:3], "value", groupings, max_parent_cells), 0
    )
    stats = (1000, 3.0, 1.0)
    empty_stats = (0, None, None)
    expected = [
        (["a.b", "c"], [None, "1"], *stats),
        (["a.b", "c"], ["", None], *empty_stats),
    ]
    assert_rows_equal(
        result_df,
        [
            *expected,
            (["a.b"], [None], *stats),
            (["a.b"], [""], *empty_stats),
            ([], [], *stats),
        ],
    )


@pytest.mark.parametrize("groupings", [[], [["other"]]])
def test_rejects_missing_groupings_and_unknown_factors(spark, groupings):
    with pytest.raises(ValueError, match="groupings of the factors"):
        grouping_moments(spark.range(1), ["id"], "id", groupings)
