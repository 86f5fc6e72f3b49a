"""Positions, ranks and exact medians for groups of any size.

A window function sorts each group in a single task. These operators range-partition groups into consecutive
slices that are sorted in parallel, and exchange only the slice sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
)

from tallyframe.functions.columns import column, columns, group_key
from tallyframe.operators.joins import join_group_summary, join_tables
from tallyframe.operators.sizing import measure, default_partition_count
from tallyframe.operators.skew import probe_hot_keys, split_by_hot_keys
from tallyframe.storage import materialize

# Columns added by :func:`with_positions`.
BEFORE = "_before"
GROUP_SIZE = "_group_size"

# Groups with a row count up to this limit may be sorted in a single task.
MAX_PLAIN_GROUP = 100_000

_SLICE = "_slice"
_COPIES = "_copies"
_MAX_RUN_LENGTH = 100_000


def top_n_rows(
    rows: DataFrame, order_by: Sequence[Column], count: int, name: str = "place"
) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, with a 1-based row number as the first column.

    Each task keeps only its local top rows, so the window processes at most ``count`` rows.
    """
    top_df = rows.orderBy(*order_by).limit(count)
    return top_df.select(row_number().over(Window.orderBy(*order_by)).alias(name), "*")


def with_positions(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    weight: Column,
    *,
    small_groups: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Add ``BEFORE``, the weight of the preceding rows in the group, and ``GROUP_SIZE``, its total weight.

    ``order_by`` must be unique within each group. Set ``small_groups`` only if the group size is bounded by
    construction, as in a histogram of percentages; a plain window is then used. If ``slices`` is set, the
    sort is spread evenly over that many tasks, regardless of the session's shuffle partition count.
    """
    if small_groups:
        return _window_positions(rows, keys, order_by, weight)

    # Range boundaries are sampled, so materialize the slices before reading them twice.
    range_cols = [*columns(keys), *order_by]
    ranged_df = (
        rows.repartitionByRange(slices, *range_cols)
        if slices
        else rows.repartitionByRange(*range_cols)
    )
    sliced_df = materialize(
        ranged_df.withColumn(_SLICE, spark_partition_id()), "slices"
    )
    slice_keys = [*keys, _SLICE]
    slice_sizes_df = sliced_df.groupBy(*columns(slice_keys)).agg(
        F.sum(weight).alias("_part_size")
    )
    # Only the first and last group of a slice can span other slices, so this has at most two rows per slice.
    offsets_df = (
        _window_positions(slice_sizes_df, keys, [col(_SLICE)], col("_part_size"))
        .filter(col(GROUP_SIZE) > col("_part_size"))
        .select(
            group_key(slice_keys).alias("_part"),
            col(BEFORE).alias("_in_earlier_slices"),
            col(GROUP_SIZE).alias("_in_all_slices"),
        )
    )
    partitioned_df = sliced_df.repartitionById(slices, _SLICE) if slices else sliced_df
    return (
        _window_positions(partitioned_df, slice_keys, order_by, weight)
        .join(broadcast(offsets_df), group_key(slice_keys) == col("_part"), "left")
        .select(
            *columns(rows.columns),
            (col(BEFORE) + coalesce("_in_earlier_slices", lit(0))).alias(BEFORE),
            coalesce("_in_all_slices", GROUP_SIZE).alias(GROUP_SIZE),
        )
    )


def _window_positions(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    window = Window.partitionBy(*columns(keys)).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            BEFORE: F.sum(weight).over(running_window) - weight,
            GROUP_SIZE: F.sum(weight).over(full_window),
        }
    )


def covers_position(position: Column, weight: Column) -> Column:
    """Check whether a row covers the 1-based ``position`` in its group. Requires :func:`with_positions`."""
    return (col(BEFORE) < position) & (position <= col(BEFORE) + weight)


def lower_median_position() -> Column:
    """Return the position of the group's lower median. Requires :func:`with_positions`."""
    return shiftright(col(GROUP_SIZE) + 1, 1)


def upper_median_position() -> Column:
    """Return the position of the group's upper median. Requires :func:`with_positions`."""
    return shiftright(col(GROUP_SIZE), 1) + 1


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column], name: str = "place"
) -> DataFrame:
    """Sort globally and add a 1-based row number as the first column. Ties get consecutive numbers.

    Only distinct rows are sorted. Duplicates are expanded at the end, in bounded-length runs that are
    partitioned by position, so tasks stay balanced even if one row is heavily duplicated.
    """
    input_cols = columns(rows.columns)
    counts_df = rows.groupBy(*input_cols).agg(F.count("*").alias(_COPIES))
    positioned_df = with_positions(
        counts_df, [], [*order_by, *input_cols], col(_COPIES)
    )

    num_tasks = default_partition_count(rows)
    rows_per_task = ceil(col(GROUP_SIZE) / num_tasks)
    run_length = least(rows_per_task, lit(_MAX_RUN_LENGTH))
    run_start = col("_first")
    last_position = col(BEFORE) + col(_COPIES)
    runs_df = (
        positioned_df.withColumn(
            "_first", explode(sequence(col(BEFORE) + 1, last_position, run_length))
        )
        .withColumn("_task", floor((run_start - 1) / rows_per_task).cast("int"))
        .repartitionById(num_tasks, "_task")
        .sortWithinPartitions(run_start)
    )
    row_numbers = sequence(run_start, least(run_start + run_length - 1, last_position))
    return runs_df.select(explode(row_numbers).alias(name), *input_cols)


def with_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    name: str,
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a ``row_number`` within groups of any size. ``order_by`` must be unique within each group.

    Only hot groups are split into slices; the rest use a plain window. If ``rows`` is an aggregate, pass
    its input as ``probe`` to make hot key detection cheaper.
    """
    hot_keys_df = probe_hot_keys(
        rows if probe is None else probe, keys, MAX_PLAIN_GROUP
    )
    regular_df, hot_df = (
        (rows, None)
        if hot_keys_df is None
        else split_by_hot_keys(rows, keys, hot_keys_df)
    )
    positioned_df = _window_positions(regular_df, keys, order_by, lit(1))
    if hot_df is not None:
        positioned_df = positioned_df.unionByName(
            with_positions(hot_df, keys, order_by, lit(1))
        )
    return positioned_df.select(*columns(rows.columns), (col(BEFORE) + 1).alias(name))


def with_group_rank(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    *,
    few_values: bool = False,
) -> DataFrame:
    """Add a ``rank`` by ascending ``value`` within each group. Rows with a null value are dropped.

    Ranks are computed once per distinct value and joined back, so the input rows are never sorted.
    Set ``few_values`` only if ``value`` has a small, fixed range.
    """
    non_null_df = rows.filter(column(value).isNotNull())
    ranks_df = _distinct_values_with_positions(
        non_null_df, keys, value, few_values
    ).select(*columns([*keys, value]), (col(BEFORE) + 1).alias(name))
    return join_group_summary(non_null_df, ranks_df, [*keys, value])


def lower_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "median",
    *,
    few_values: bool = False,
) -> DataFrame:
    """Return each group's non-null count ``n`` and the value at position ``floor((n + 1) / 2)``.

    The result is exact and never interpolated. Groups with only nulls are omitted. Only groups with more
    than ``MAX_PLAIN_GROUP`` rows are split into slices; the rest need a single shuffle.
    """
    has_value = column(value).isNotNull()
    values_df = rows.select(*columns([*keys, value]))
    if few_values:
        positioned_df = _distinct_values_with_positions(
            values_df.filter(has_value), keys, value, few_values
        )
    else:
        small_df, large_df = _split_by_group_size(values_df, keys)
        unit_weight_df = small_df.filter(has_value).withColumn(_COPIES, lit(1))
        positioned_df = _window_positions(
            unit_weight_df, keys, [column(value)], col(_COPIES)
        )
        if large_df is not None:
            positioned_df = positioned_df.unionByName(
                _distinct_values_with_positions(
                    large_df.filter(has_value), keys, value, few_values
                )
            )
    return positioned_df.filter(
        covers_position(lower_median_position(), col(_COPIES))
    ).select(*columns(keys), col(GROUP_SIZE).alias("n"), column(value).alias(name))


def _split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of up to ``MAX_PLAIN_GROUP`` rows and larger ones (``None`` if there are none)."""
    group_sizes_df = rows.groupBy(*columns(keys)).agg(F.count("*").alias(GROUP_SIZE))
    large_keys = measure(group_sizes_df.filter(col(GROUP_SIZE) > MAX_PLAIN_GROUP))
    if large_keys.size == 0:
        return rows, None
    if not keys:
        return rows.filter(lit(False)), rows
    flagged_df = join_tables(
        rows, large_keys, keys, "left", nulls_match=True, right_is_unique=True
    )
    is_large = isnotnull(GROUP_SIZE)
    return flagged_df.filter(~is_large).drop(GROUP_SIZE), flagged_df.filter(
        is_large
    ).drop(GROUP_SIZE)


def _distinct_values_with_positions(
    rows: DataFrame, keys: Sequence[str], value: str, few_values: bool
) -> DataFrame:
    """Return each group's distinct values and positions. Duplicates are aggregated before the first shuffle."""
    counts_df = rows.groupBy(*columns([*keys, value])).agg(F.count("*").alias(_COPIES))
    return with_positions(
        counts_df, keys, [column(value)], col(_COPIES), small_groups=few_values
    )
