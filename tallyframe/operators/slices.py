"""Range-partitioning of groups into sorted slices, and running aggregates that carry totals across slices."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyframe.functions.columns import columns, group_key
from tallyframe.operators.sizing import get_shuffle_partitions
from tallyframe.operators.skew import salt_hash
from tallyframe.storage import checkpoint

SLICE = "_slice"
SERIAL = "_serial"


class Merge(NamedTuple):
    """An aggregate that can merge its own partial results, over rows or pairwise. Null is the identity."""

    of_rows: Callable[[Column], Column]
    of_two: Callable[[Column, Column], Column]


SUM = Merge(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = Merge(F.min, least)
MAX = Merge(F.max, greatest)


class Running(NamedTuple):
    """Aggregate of ``value`` from the group's start through each row, or from it to the end if ``backward``."""

    merge: Merge
    value: Column
    backward: bool = False


def sort_into_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    num_slices: int | None = None,
) -> DataFrame:
    """Sort by group and ``order_by`` into balanced partitions, adding ``SLICE`` and an increasing ``SERIAL``.

    Ties may span adjacent slices. The result is checkpointed so that every downstream step and every retry
    sees the same slice boundaries and the same order of ties.
    """
    range_cols = [*columns(keys), *order_by]
    salted_df = df.withColumn("_scatter", salt_hash(df))
    ranged_df = salted_df.repartitionByRange(
        num_slices or get_shuffle_partitions(df.sparkSession), *range_cols, "_scatter"
    )
    sorted_df = ranged_df.drop("_scatter").sortWithinPartitions(*range_cols)
    position_cols = {SLICE: spark_partition_id(), SERIAL: monotonically_increasing_id()}
    return checkpoint(sorted_df.withColumns(position_cols))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: Mapping[str, Running],
    num_slices: int | None = None,
) -> DataFrame:
    """Add or replace columns with running aggregates over groups of any size, using ``num_slices`` slices."""
    num_slices = num_slices or get_shuffle_partitions(df.sparkSession)
    values_df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    sliced_df = sort_into_slices(values_df, keys, order_by, num_slices)
    slice_keys = [*keys, SLICE]

    def build_running_cols(
        window: WindowSpec, order_col: str, frame_end: int
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        windows = {
            False: frame.orderBy(asc(order_col)),
            True: frame.orderBy(desc(order_col)),
        }
        return {
            name: agg.merge.of_rows(col(name)).over(windows[agg.backward])
            for name, agg in aggregates.items()
        }

    slice_totals_df = sliced_df.groupBy(*columns(slice_keys)).agg(
        *[agg.merge.of_rows(col(name)).alias(name) for name, agg in aggregates.items()]
    )
    group_window = Window.partitionBy(*columns(keys))
    # Only the first and last group of a slice can span other slices, so this has at most two rows per slice.
    carryover_df = (
        slice_totals_df.withColumns(
            {
                **build_running_cols(group_window, SLICE, -1),
                "_slices": count("*").over(group_window),
            }
        )
        .filter(col("_slices") > 1)
        .select(
            group_key(slice_keys).alias("_part"), struct(*aggregates).alias("_carried")
        )
    )
    merged_cols = {
        name: agg.merge.of_two(col("_carried")[name], col(name))
        for name, agg in aggregates.items()
    }
    return (
        sliced_df.repartitionById(num_slices, SLICE)
        .withColumns(
            build_running_cols(
                Window.partitionBy(*columns(slice_keys)), SERIAL, Window.currentRow
            )
        )
        .join(broadcast(carryover_df), group_key(slice_keys) == col("_part"), "left")
        .withColumns(merged_cols)
        .drop(SLICE, SERIAL, "_part", "_carried")
    )
