"""Tests that join operators match native Spark joins regardless of the join strategy."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    isnull,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tallyframe.operators import joins
from tallyframe.operators.sizing import is_broadcastable
from tallyframe.operators.skew import find_hot_keys
from tests.helpers import (
    LARGE_TABLE_SETTINGS,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    settings,
)

# Key 1 is hot on both sides, and keys 2 and 3 on one side each. Keys 4, 5 and null are hot but unmatched.
LEFT_KEYS = [1] * 40 + [2] * 40 + [3] + [4] * 30 + [None] * 30 + list(range(10, 30))
RIGHT_KEYS = [1] * 25 + [2] + [3] * 40 + [5] * 30 + [None] * 30 + list(range(20, 40))


@pytest.fixture
def sides(table):
    rng = random.Random(2)
    left = table("k bigint, a int", [(key, rng.randrange(20)) for key in LEFT_KEYS])
    right = table("j int, b int", [(key, rng.randrange(20)) for key in RIGHT_KEYS])
    return left, right


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_native_join(sides, large_table_plans, how, nulls_match):
    left, right = sides
    joined_df = joins.join_tables(left, right, {"k": "j"}, how, nulls_match=nulls_match)
    assert "_left_piece" in get_physical_plan(joined_df)
    condition = left.k.eqNullSafe(right.j) if nulls_match else left.k == right.j
    assert_rows_equal(joined_df, left.join(right, condition, how))


@pytest.mark.parametrize("nulls_match", [False, True])
def test_full_join_on_partially_null_composite_keys(
    table, large_table_plans, nulls_match
):
    rng = random.Random(6)

    def make_rows(texts, numbers):
        return [
            (rng.choice(texts), rng.choice(numbers), rng.randrange(5))
            for _ in range(120)
        ]

    left = table(
        "a string, b int, x int", make_rows([None, "", "p", "p", "q"], [None, 0, 0, 1])
    )
    right = table(
        "c string, d int, y int",
        make_rows([None, "", "", "p", "r"], [None, None, 0, 2]),
    )
    eq_op = "<=>" if nulls_match else "="
    expected_df = left.join(right, expr(f"a {eq_op} c AND b {eq_op} d"), "full")
    joined_df = joins.join_tables(
        left, right, {"a": "c", "b": "d"}, "full", nulls_match=nulls_match
    )
    assert_rows_equal(joined_df, expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_with_extra_condition_matches_native_join(
    sides, large_table_plans, how
):
    left, right = sides
    condition = expr("nullif(a, 3) > b + 15 OR a = 2 * b")
    joined_df = joins.join_tables(
        left, right, {"k": "j"}, how, condition=condition, indicator="found"
    )
    assert "_left_piece" in get_physical_plan(joined_df)
    indicator = (
        when(isnull("b"), "left_only").when(isnull("a"), "right_only").otherwise("both")
    )
    assert_rows_equal(
        joined_df,
        left.join(right, (left.k == right.j) & condition, how).withColumn(
            "found", indicator
        ),
    )


def test_right_join_matches_left_join_with_swapped_inputs(sides, large_table_plans):
    left, right = sides
    right_join_df = joins.join_tables(left, right, {"k": "j"}, "right")
    assert_rows_equal(
        joins.join_tables(right, left, {"j": "k"}, "left").select(
            right_join_df.columns
        ),
        right_join_df,
    )


def test_semi_and_anti_joins_match_native_joins(sides, large_table_plans):
    left, right = sides
    assert_rows_equal(
        joins.semi_join(left, right, {"k": "j"}),
        left.join(right, left.k == right.j, "left_semi"),
    )
    assert_rows_equal(
        joins.anti_join(left, right, {"k": "j"}),
        left.join(right, left.k == right.j, "left_anti"),
    )


@pytest.mark.parametrize("how", ["inner", "right", "full"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, how):
    df = spark.range(300_000, numPartitions=32).select(
        when(col("id") % 3 > 0, col("id")).alias("k")
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = joins.join_tables(
            df.fillna(0), spark.range(300_000), {"k": "id"}, how
        )
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_small_side_is_broadcast_without_hot_key_detection(sides):
    plan = get_physical_plan(joins.join_tables(*sides, {"k": "j"}, "left"))
    assert "BroadcastHashJoin" in plan and "_left_piece" not in plan


@pytest.mark.parametrize(
    ("groups", "strategy"), [(10, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_group_aggregates_are_broadcast_only_below_size_threshold(
    spark, tmp_path, groups, strategy
):
    spark.range(100_000).select((col("id") % groups).alias("k")).write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows")).withColumn(
        "text", repeat(lit("x"), 500)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5m"}):
        assert is_broadcastable(df)
        plan = get_physical_plan(
            joins.with_group_aggregates(df, ["k"], F.max("text").alias("greatest"))
        )
    assert strategy in plan and "BuildLeft" not in plan


def test_shared_join_keys_appear_once_and_conflicting_columns_are_renamed(table):
    left = table(
        "id int, name string, name_right string", [(1, "a", "x"), (2, "b", "y")]
    )
    right = table("ID int, Name string", [(2, "c"), (3, "d")])
    joined_df = joins.join_tables(left, right, ["id"], "full", indicator="origin")
    assert joined_df.columns == [
        "id",
        "name",
        "name_right",
        "Name_right_right",
        "origin",
    ]
    assert_rows_equal(
        joined_df,
        [
            (1, "a", "x", None, "left_only"),
            (2, "b", "y", "c", "both"),
            (3, None, None, "d", "right_only"),
        ],
    )


def test_self_join(table, large_table_plans):
    employees_df = table(
        "id int, boss int",
        [(1, None), *[(employee_id, 1) for employee_id in range(2, 50)]],
    )
    joined_df = joins.join_tables(employees_df, employees_df, {"boss": "id"})
    assert_rows_equal(
        joined_df, [(employee_id, 1, 1, None) for employee_id in range(2, 50)]
    )


def test_natural_join_uses_all_shared_columns_and_requires_at_least_one(table):
    left = table("x int, a int, b int", [(0, 1, 1), (0, 1, 2)])
    assert_rows_equal(
        joins.natural_join(left, table("B int, a int, y int", [(2, 1, 9)])),
        [(1, 2, 0, 9)],
    )
    with pytest.raises(ValueError, match="at least one key"):
        joins.natural_join(left, table("z int", []))


def test_join_as_structs_preserves_field_names(table):
    left = table("id int, name string", [(1, "a")])
    right = table("id int, name string", [(1, "b")])
    pair = joins.join_as_structs(left, right, ["id"], ("first", "second")).first()
    assert pair.asDict(True) == {
        "first": {"id": 1, "name": "a"},
        "second": {"id": 1, "name": "b"},
    }


def test_join_on_array_contains_matches_native_join(table):
    arrays_df = table(
        "id int, codes array<int>",
        [(1, [1, 1, 2]), (2, []), (3, None), (4, [None, 2, 9])],
    )
    codes_df = table("code int", [(1,), (2,), (2,), (None,)])
    expected_df = arrays_df.join(codes_df, array_contains("codes", codes_df.code)).drop(
        "codes"
    )
    assert_rows_equal(
        joins.join_on_array_contains(arrays_df, "codes", codes_df, "code"), expected_df
    )


def test_large_code_list_is_cross_joined_in_blocks(
    table, large_table_plans, monkeypatch
):
    monkeypatch.setattr(joins, "_GRID_BLOCK_BYTES", 100)
    rows = [(1,), (1,), (None,)]
    codes = [(code,) for code in [None, 0, *range(50)]]
    joined_df = joins.cross_join_codes(table("id int", rows), table("code int", codes))
    assert_rows_equal(joined_df, [row + code for row in rows for code in codes])


@pytest.mark.parametrize("max_inline", [0, 10])
def test_translate_codes_gives_same_result_for_inline_and_join_lookups(
    table, max_inline
):
    arrays_df = table(
        "id int, codes array<bigint>",
        [(1, [2, 1, 2]), (2, []), (3, None), (4, [None, 9])],
    )
    lookup_df = table("code bigint, text string", [(1, "one"), (2, "two")])
    translated_df = joins.translate_codes(
        arrays_df, "id", "codes", lookup_df, "?", max_inline
    )
    assert ("Exchange" in get_physical_plan(translated_df)) == (max_inline == 0)
    assert_rows_equal(
        translated_df, [(1, ["two", "one", "two"]), (2, []), (3, None), (4, ["?", "?"])]
    )


def test_key_is_hot_only_above_frequency_threshold(table):
    keys = [1] * 3 + [None] * 4 + list(range(10, 103))
    assert_rows_equal(
        find_hot_keys(table("k int", [(key,) for key in keys]), ["k"], 0.03), [(None,)]
    )
