"""Operators for partitioning rows into numbered shards.

Each output partition holds rows from a single shard. Shard ``n`` maps to partition ``n`` and, if too large for
one task, to every ``shards``-th partition after it. Sorted shards span multiple partitions only on request.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyframe.functions.columns import column, columns
from tallyframe.literals import create_literal_df
from tallyframe.operators.ranking import BEFORE, with_positions
from tallyframe.operators.sizing import task_count
from tallyframe.operators.skew import flag_hot_keys, find_hot_keys, salt_hash

SHARD_NO = "shard_no"
SHARD_ROW = "shard_row"
IS_HOT = "is_hot"

# A task can sort this many narrow rows in a few hundred MB of memory.
ROWS_PER_SORT = 1_000_000

# Unsorted shards that average more rows than this are split across multiple tasks.
ROWS_PER_TASK = 2_000_000


def shard_round_robin(rows: DataFrame, shards: int) -> DataFrame:
    """Distribute rows round-robin, so that shard sizes are nearly equal regardless of the data."""
    return rows.repartition(_aligned_task_count(rows, shards)).select(
        _shard_id_column(spark_partition_id(), shards), "*"
    )


def shard_by_key(
    rows: DataFrame, keys: Sequence[str], row_id_col: str, shards: int, hot_share: float
) -> DataFrame:
    """Hash-partition by key, spreading keys with more than ``hot_share`` of the rows across all shards.

    ``row_id_col`` uniquely identifies rows, so even exact duplicates of a hot key's rows are spread out.
    """
    flagged_df = flag_hot_keys(rows, keys, find_hot_keys(rows, keys, hot_share), IS_HOT)
    shard_hash = when(col(IS_HOT), xxhash64(column(row_id_col))).otherwise(
        xxhash64(*columns(keys))
    )
    num_tasks = _aligned_task_count(rows, shards)
    sharded_df = flagged_df.select(
        _shard_id_column(shard_hash, num_tasks), IS_HOT, *columns(rows.columns)
    )
    return sharded_df.repartitionById(num_tasks, SHARD_NO).withColumn(
        SHARD_NO, _shard_id_column(col(SHARD_NO), shards)
    )


def shard_and_sort(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    shards: int,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Hash-partition by key and number each shard's rows by ``order_by``, ascending.

    Keys are never split, so a shard is at least as large as its largest key. If ``rows_per_task`` is set,
    larger shards are sorted in parallel and returned as consecutive partitions of at most that many rows.
    """
    sharded_df = rows.select(_shard_id_column(xxhash64(*columns(keys)), shards), "*")
    return _sort_shards(sharded_df, order_by, shards, rows_per_task)


def merge_shards(
    sharded_df: DataFrame,
    order_by: Sequence[str],
    shards: int,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Merge whole shards from :func:`shard_and_sort` into fewer shards, keeping each key in one shard."""
    merged_df = sharded_df.drop(SHARD_ROW).withColumn(
        SHARD_NO, _shard_id_column(col(SHARD_NO), shards)
    )
    return _sort_shards(merged_df, order_by, shards, rows_per_task)


def _aligned_task_count(rows: DataFrame, shards: int) -> int:
    """Return a task count that is a multiple of ``shards``, so partitioning by task also assigns shards."""
    return shards * task_count(rows, shards * ROWS_PER_TASK)


def _shard_id_column(number: Column, shards: int) -> Column:
    return pmod(number, lit(shards)).cast("int").alias(SHARD_NO)


def _sort_shards(
    sharded_df: DataFrame,
    order_by: Sequence[str],
    shards: int,
    rows_per_task: int | None,
) -> DataFrame:
    output_cols = columns([SHARD_NO, SHARD_ROW, *sharded_df.drop(SHARD_NO).columns])
    # At most one row per shard is collected and broadcast.
    shard_sizes = (
        []
        if rows_per_task is None
        else sorted(sharded_df.groupBy(SHARD_NO).count().collect())
    )
    oversized = [(shard, size) for shard, size in shard_sizes if size > rows_per_task]
    if not oversized:
        return _sort_whole_shards(sharded_df, order_by, shards).select(*output_cols)

    *task_offsets, num_tasks = accumulate(
        (math.ceil(size / rows_per_task) for _, size in oversized), initial=0
    )
    shard_offsets = [
        (shard, offset)
        for (shard, _), offset in zip(oversized, task_offsets, strict=True)
    ]
    offsets_df = create_literal_df(
        sharded_df.sparkSession, shard_offsets, f"{SHARD_NO} int, _first_task int"
    )
    small_sorted_df = _sort_whole_shards(
        sharded_df.join(broadcast(offsets_df), SHARD_NO, "left_anti"), order_by, shards
    )

    # Ties in ``order_by`` can cause skew of their own, so add a salt as a tiebreaker.
    large_df = sharded_df.withColumn("_scatter", salt_hash(sharded_df)).join(
        broadcast(offsets_df), SHARD_NO
    )
    sort_cols = columns([*order_by, "_scatter", *sharded_df.columns])
    positioned_df = with_positions(
        large_df, [SHARD_NO], sort_cols, lit(1), slices=num_tasks
    )
    positioned_df = positioned_df.withColumn(SHARD_ROW, col(BEFORE) + 1)
    task_id = col("_first_task") + floor((col(SHARD_ROW) - 1) / rows_per_task)
    large_sorted_df = positioned_df.repartitionById(
        num_tasks, task_id.cast("int")
    ).sortWithinPartitions(SHARD_ROW)
    return small_sorted_df.select(*output_cols).union(
        large_sorted_df.select(*output_cols)
    )


def _sort_whole_shards(
    sharded_df: DataFrame, order_by: Sequence[str], shards: int
) -> DataFrame:
    running_window = (
        Window.partitionBy(SHARD_NO)
        .orderBy(*columns(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Use a running count because it is 64-bit, whereas ``row_number`` is only 32-bit.
    return sharded_df.repartitionById(shards, SHARD_NO).withColumn(
        SHARD_ROW, count("*").over(running_window)
    )
