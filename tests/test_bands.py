"""Tests for range joins, using a filtered cross join as the reference."""

import datetime
import random

import pytest
from pyspark.sql.functions import col, exp, expr, when

from tallyframe.datasets.retail import exchange_offers
from tallyframe.functions.columns import columns
from tallyframe.operators import bands
from tallyframe.operators.bands import range_join
from tallyframe.operators.joins import join_tables
from tests.helpers import assert_rows_equal, simulate_executor_loss, get_physical_plan
from tests.odd_tables import BIG_ID, INF, NAN, TIMES

BAND_JOIN_ROLES = ["point", "low", "high"]

VALUES = {
    "double": [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        5e-324,
        1.7e308,
        -1.7e308,
        *(1.3**n for n in range(40)),
    ],
    "bigint": [None, -(2**63), 2**63 - 1, *range(BIG_ID, BIG_ID + 9), *range(-5, 30)],
    "timestamp_ntz": [
        *TIMES,
        *(datetime.datetime(2011, 12, day, 6) for day in range(20, 32)),
    ],
}


@pytest.mark.parametrize("kind", VALUES)
def test_range_join_matches_filtered_cross_join(
    table, large_table_plans, monkeypatch, kind
):
    monkeypatch.setattr(bands, "_BANDS_PER_RUN", 2)
    values = VALUES[kind] + VALUES[kind][-3:-2] * 15
    choice = random.Random(2).choice
    ranges = [(n % 50, choice(values), choice(values)) for n in range(120)]
    left = table(f"id int, low {kind}, high {kind}", ranges)
    right = table(
        f"id int, point {kind}", [(n % 50, choice(values)) for n in range(150)]
    )
    result = range_join(
        left, right, *columns(BAND_JOIN_ROLES), col("id") < col("id_right")
    )
    plan = get_physical_plan(result)
    assert_rows_equal(
        result,
        left.join(
            right, expr("point BETWEEN low AND high") & (left["id"] < right["id"])
        ),
    )
    assert (
        "SortMergeJoin" in plan and "Cartesian" not in plan and "NestedLoop" not in plan
    )


@pytest.mark.parametrize("how", ["left", "right", "full", "semi", "anti"])
def test_range_join_handles_unmatched_rows_like_native_join(
    spark, table, large_table_plans, how
):
    ranges = [
        (1, 0, 5),
        (1, 0, 5),
        (9, 0, 5),
        (2, 7, 8),
        (3, 5, 0),
        (4, None, 9),
        (None, None, None),
    ] * 2
    points = [(2, 0), (2, 5), (2, 5), (0, 3), (5, 6), (5, 6), (5, None), (None, 4)]
    left = table("id int, low int, high int", ranges)
    right = table("id int, point int", points)
    result = range_join(
        left, right, *columns(BAND_JOIN_ROLES), col("id") < col("id_right"), how
    )
    simulate_executor_loss(spark)
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
    join_condition = expr("point BETWEEN low AND high") & (left["id"] < right["id"])
    assert_rows_equal(result, left.join(right, join_condition, how))


def test_exchange_offers_can_keep_unmatched_returns(table):
    sold = ("cup", 10.1, 1)
    returned = ("mug", 10.0, -1)
    unmatched = ("vase", 50.0, -1)
    lines = table(
        "stock_code string, unit_price double, quantity int",
        [sold, returned, unmatched, unmatched],
    )
    expected = [(*returned, "cup", 10.1), *[(*unmatched, None, None)] * 2]
    assert_rows_equal(exchange_offers(lines, keep_unmatched=True), expected)


def test_range_join_limits_candidate_pairs_on_skewed_points(spark, monkeypatch):
    candidate_counts = []

    def join_spy(left, right, on, **options):
        candidate_counts.append(left.join(right.rows, on).count())
        return join_tables(left, right, on, **options)

    monkeypatch.setattr(bands, "join_tables", join_spy)
    row_id = col("id")
    skewed_value = when(row_id < 100_000, row_id).otherwise(500.25)
    points = spark.range(150_000).select(exp(skewed_value / 5000).alias("point"))
    bounds = [exp((row_id + offset) / 5000) for offset in (0.5, 1.1)]
    ranges = spark.range(100_000).select(*bounds).toDF("low", "high")
    assert range_join(ranges, points, *columns(BAND_JOIN_ROLES)).count() == 99_999
    assert candidate_counts[0] < 500_000


def test_range_join_handles_empty_inputs_and_rejects_invalid_arguments(table):
    ranges = table("low int, high int", [(1, 2)])
    points = table("point double", [(1.5,)])
    assert_rows_equal(
        range_join(ranges, points, *columns(BAND_JOIN_ROLES)), [(1, 2, 1.5)]
    )
    assert_rows_equal(
        range_join(ranges.limit(0), points, *columns(BAND_JOIN_ROLES)), []
    )
    assert_rows_equal(
        range_join(ranges, points.limit(0), *columns(BAND_JOIN_ROLES)), []
    )
    assert_rows_equal(
        range_join(ranges, points.limit(0), *columns(BAND_JOIN_ROLES), how="full"),
        [(1, 2, None)],
    )
    with pytest.raises(ValueError, match="unknown join type"):
        range_join(ranges, points, *columns(BAND_JOIN_ROLES), how="cross")
    with pytest.raises(ValueError, match="numbers, times or dates"):
        range_join(
            ranges,
            points,
            *[column.cast("string") for column in columns(BAND_JOIN_ROLES)],
        )
