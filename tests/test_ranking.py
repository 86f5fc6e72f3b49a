"""Test that ranking groups split across partitions matches standard window functions."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from tallyframe.operators import ranking
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.fixture
def rows(table):
    rng = random.Random(3)
    keys = (
        ["hot"] * 300 + [None] * 120 + [f"key {i % 25}" for i in range(60)] + ["single"]
    )
    return table(
        "id int, key string, value int",
        [
            (row_id, key, rng.choice([None, *range(-40, 40)]))
            for row_id, key in enumerate(keys)
        ],
    )


def test_group_row_number_matches_window_function(rows):
    order = [desc_nulls_last("value"), asc("id")]
    expected_df = rows.withColumn(
        "no", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert_rows_equal(
        ranking.with_group_row_number(rows, ["key"], order, "no"), expected_df
    )


def test_hot_group_is_numbered_by_multiple_tasks(rows):
    numbered_df = ranking.with_group_row_number(rows, ["key"], [col("id")], "no")
    rows_with_task = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows_with_task if row.key == "hot"}) > 2


@pytest.mark.parametrize("few_values", [False, True])
def test_group_rank_matches_window_function(rows, few_values):
    window = Window.partitionBy("key").orderBy("value")
    expected_df = rows.dropna(subset="value").withColumn("rank", rank().over(window))
    assert_rows_equal(
        ranking.with_group_rank(rows, ["key"], "value", "rank", few_values=few_values),
        expected_df,
    )


@pytest.mark.parametrize("few_values", [False, True])
def test_lower_median(rows, few_values):
    groups = collect_rows(rows.groupBy("key").agg(collect_list("value")))
    expected = [
        (key, len(values), statistics.median_low(values))
        for key, values in groups
        if values
    ]
    assert_rows_equal(
        ranking.lower_median(rows, ["key"], "value", few_values=few_values), expected
    )


@pytest.mark.parametrize("limit", [0, 120, 1000])
@pytest.mark.parametrize("keys", [["key"], []])
def test_median_is_independent_of_slicing_threshold(rows, monkeypatch, keys, limit):
    monkeypatch.setattr(ranking, "MAX_PLAIN_GROUP", limit)
    groups = collect_rows(rows.groupBy(*keys).agg(collect_list("value")))
    expected = [
        (*key, len(values), statistics.median_low(values))
        for *key, values in groups
        if values
    ]
    assert_rows_equal(ranking.lower_median(rows, keys, "value"), expected)


def test_medians_of_small_groups_need_one_shuffle(rows, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_PLAIN_GROUP", 300)
    assert (
        get_physical_plan(ranking.lower_median(rows, ["key"], "value")).count(
            "Exchange"
        )
        == 1
    )


def test_global_row_number_sorts_rows_and_numbers_duplicates(rows):
    values_df = rows.select("value")
    numbered_rows = collect_rows(
        ranking.with_global_row_number(values_df, [desc_nulls_first("value")])
    )
    sorted_values = sorted(
        (value for (value,) in collect_rows(values_df)),
        key=lambda v: (v is not None, -(v or 0)),
    )
    assert numbered_rows == list(enumerate(sorted_values, 1))


def test_identical_rows_are_sorted_by_multiple_tasks(spark):
    duplicates_df = spark.range(1000, numPartitions=8).select(lit(1).alias("value"))
    numbered_df = ranking.with_global_row_number(duplicates_df, [col("value")])
    assert numbered_df.select(spark_partition_id()).distinct().count() > 2


def test_top_n_rows_avoids_global_sort(rows):
    top_df = ranking.top_n_rows(rows.select("id"), [desc("id")], 2)
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_df
    ) and "Exchange" not in get_physical_plan(top_df)
    assert collect_rows(top_df) == [(1, 480), (2, 479)]
