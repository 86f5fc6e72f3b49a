"""Tests comparing window aggregates on skewed data with a Python reference and native Spark windows."""

import datetime
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tallyframe.operators import frames, skew
from tallyframe.operators.frames import Framed, Range, Rows, with_window_aggregates
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows

HOUR = datetime.timedelta(hours=1)
REFERENCE_AGGREGATES = {
    "sum": sum,
    "min": min,
    "max": max,
    "count": len,
    "avg": lambda values: sum(values) / len(values),
}

ROW_FRAMES = [
    Framed("sum", "value", Rows(None, 0)),
    Framed("min", "value", Rows(0, None)),
    Framed("avg", "value", Rows(-3, 2)),
    Framed("max", "value", Rows(-1, -1)),
    Framed("count", "value", Rows(2, 4)),
    Framed("sum", "value", Rows(None, -2)),
    Framed("count", "value", Rows(None, None)),
]
LONG_FRAMES = [
    Framed("sum", "value", Rows(-150, 30)),
    Framed("min", "value", Rows(-2, 0)),
]
RANGE_FRAMES = [
    Framed("sum", "value", Range("at", -7, 0)),
    Framed("max", "value", Range("at", -7, 0)),
    Framed("count", "value", Range("at", 0, 0)),
    Framed("avg", "value", Range("at", 3, 40)),
    Framed("min", "value", Range("at", None, -1)),
    Framed("sum", "value", Range("at", -2, None)),
]


def brute_force_window_aggregates(rows, aggregates):
    """Compute the expected output for (key, id, at, value) rows, partitioned by key and ordered by id."""
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
    ):
        group = [(*row, position) for position, row in enumerate(group, 1)]
        for row in group:
            results = []
            for function, _, frame in aggregates:
                order_idx = 4 if isinstance(frame, Rows) else 2
                values = [
                    other[3]
                    for other in group
                    if None not in (row[order_idx], other[order_idx], other[3])
                    and (
                        frame.start is None
                        or other[order_idx] - row[order_idx] >= frame.start
                    )
                    and (
                        frame.end is None
                        or other[order_idx] - row[order_idx] <= frame.end
                    )
                ]
                results.append(
                    REFERENCE_AGGREGATES[function](values)
                    if values or function == "count"
                    else None
                )
            expected.append((*row, *results))
    return expected


@pytest.mark.parametrize(
    "wanted", [ROW_FRAMES, LONG_FRAMES, RANGE_FRAMES], ids=["rows", "long", "ranges"]
)
def test_skewed_and_regular_groups_match_brute_force(
    table, large_table_plans, monkeypatch, wanted
):
    monkeypatch.setattr(frames, "MAX_BORDER_ROWS", 10)
    choice = random.Random(3).choice
    rows = [
        (
            choice([None, "hot", f"key {choice(range(60))}"]),
            row_id,
            choice([None, 5, *range(-30, 60, 2)]),
            value,
        )
        for row_id in range(900)
        for value in [choice([None, *range(-9, 30)])]
    ]
    rows += rows[:1] * 200
    source_df = table("`the key` string, id int, at int, value int", rows)
    result_df = with_window_aggregates(
        source_df,
        ["the key"],
        [col("id")],
        {f"f{n}": agg for n, agg in enumerate(wanted)},
    )
    assert "Union" in get_physical_plan(result_df)
    assert_rows_equal(result_df, brute_force_window_aggregates(rows, wanted))


def test_long_frames_without_hot_keys_use_one_shuffle_and_only_expanding_windows(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "probe_hot_keys", lambda *_: None)
    df = spark.range(100_000).withColumn("key", col("id") % 2)
    aggregates = {
        "near": Framed("count", "id", Range("id", -50_000, 0)),
        "ahead": Framed("max", "id", Rows(0, 20_000)),
    }
    result_df = with_window_aggregates(df, ["key"], [col("id")], aggregates)
    plan = get_physical_plan(result_df)
    assert plan.count("Exchange") == 1
    assert (
        plan.count("specifiedwindowframe")
        == plan.count("Frame, unboundedpreceding")
        > 0
    )
    expected = [
        (i, min(i // 2, 25_000) + 1, min(i + 40_000, 99_998 + i % 2))
        for i in range(100_000)
    ]
    assert sorted(collect_rows(result_df.select("id", *aggregates))) == expected


def test_global_window_is_distributed_and_matches_native_window(
    spark, large_table_plans
):
    df = spark.range(40_000, numPartitions=4).withColumn("value", xxhash64("id") % 1000)
    result_df = with_window_aggregates(
        df, [], [desc("id")], {"moving": Framed("sum", "value", Rows(-9, 0))}
    )
    window = Window.orderBy(desc("id"))
    expected_df = df.select(
        "*", row_number().over(window), F.sum("value").over(window.rowsBetween(-9, 0))
    )
    assert_rows_equal(result_df, expected_df)
    partition_sizes_df = (
        result_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("moving"))
    )
    assert max(
        size for _, size in partition_sizes_df.collect()
    ) < 10_000 and "SinglePartition" not in get_physical_plan(result_df)


@pytest.mark.parametrize("groups", [2000, 40, 1])
def test_partition_size_stays_bounded_for_large_inputs(spark, monkeypatch, groups):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    df = spark.range(12_000, numPartitions=2).withColumn("key", col("id") % groups)
    actual = with_window_aggregates(
        df, ["key"], [col("id")], {"least": Framed("min", "id", Rows(-1, 0))}
    )
    actual = collect_rows(
        actual.select("id", "position", "least", spark_partition_id())
    )
    expected = [
        (i, i // groups + 1, i - groups if i >= groups else i) for i in range(12_000)
    ]
    assert sorted(row[:3] for row in actual) == expected
    assert max(Counter(row[3] for row in actual).values()) <= 2 * 500


@pytest.mark.parametrize("copies", [1, 20])
def test_time_frames_use_wall_clock_time_and_keep_precision_after_large_values(
    table, large_table_plans, copies
):
    start = datetime.datetime(2011, 12, 29, 12)
    timestamps = [
        start + datetime.timedelta(days, 0, micros)
        for days, micros in [(0, 0), (1, 0), (1, 1), (2, 0)]
    ]
    rows = list(zip(timestamps, [1e30, 1.0, 2.0, 4.0], strict=True))
    rolling_24h = {"total": Framed("sum", "value", Range("time", -24 * HOUR, 0 * HOUR))}
    df = table("time timestamp_ntz, value double", rows * copies)
    result_df = with_window_aggregates(df, [], [col("time")], rolling_24h).select(
        "time", col("total") / copies
    )
    assert_rows_equal(
        result_df, list(zip(timestamps, [1e30, 1e30, 3.0, 7.0], strict=True)) * copies
    )


@pytest.mark.parametrize(
    ("framed", "complaint"),
    [
        (Framed("median", "id", Rows(0, 0)), "not one of"),
        (Framed("sum", "id", Rows(1, 0)), "ends before"),
        (Framed("sum", "id", Range("id", -HOUR, None)), "must be int"),
        (Framed("sum", "id", Range("name", 0, 0)), "integers, times or dates"),
    ],
)
def test_rejects_invalid_window_aggregates(table, framed, complaint):
    with pytest.raises(ValueError, match=complaint):
        with_window_aggregates(
            table("id int, name string", []), [], [col("id")], {"result": framed}
        )
