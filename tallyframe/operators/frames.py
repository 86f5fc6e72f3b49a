"""Cumulative and sliding window aggregates that scale to any group size and frame size.

Spark's native window recomputes a sliding frame for every row. Unless a frame is known to be short, its axis
is therefore split into blocks of the frame's length, so that each frame is a suffix of one block plus a prefix
of the next (van Herk, 1992). Both are running aggregates. Nothing is subtracted, so min and max are supported
and sums avoid cancellation error.

Non-skewed groups need one shuffle for all their frames, with the partition count derived from the row count.
A hot key's rows are never collected into a single partition:

- Row numbers and running aggregates, including per-block ones, use sorted slices with one subtotal each.
- For short row frames, the group is split into tiles, and rows near a boundary are replicated to both tiles.
"""

import datetime
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    floor,
    last,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from tallyframe.functions.columns import column, columns
from tallyframe.functions.dates import epoch_micros, to_micros
from tallyframe.operators.joins import join_tables
from tallyframe.operators.sizing import measure, get_shuffle_partitions, task_count
from tallyframe.operators.skew import probe_hot_keys, split_by_hot_keys
from tallyframe.operators.slices import (
    MAX,
    MIN,
    SUM,
    Merge,
    Running,
    with_running_aggregates,
)
from tallyframe.storage import checkpoint

Offset = int | datetime.timedelta | None

# Row frames whose offsets are within this limit are computed in overlapping tiles.
MAX_BORDER_ROWS = 1000

# A task buffers its rows once per sort order the frames require: six times for one sliding range frame. AQE
# sizes partitions by compressed bytes and does not account for this, so they are sized explicitly here.
ROWS_PER_TASK = 250_000

# Ratio of a tile's own rows to the overlap rows replicated from adjacent tiles.
_TILE_TO_BORDER = 16
_POSITION = "_position"
_WHOLE_TABLE = "_whole_table"
_MERGES = {"sum": SUM, "count": SUM, "min": MIN, "max": MAX}
_PARTS = {**{function: [function] for function in _MERGES}, "avg": ["sum", "count"]}
_FINISHES = {"avg": try_divide, "count": zeroifnull}


class Rows(NamedTuple):
    """A frame of row offsets ``start`` to ``end``, inclusive. Negative is preceding; ``None`` is unbounded."""

    start: int | None
    end: int | None


class Range(NamedTuple):
    """A frame of offsets ``start`` to ``end``, inclusive, from the current row's value in column ``along``.

    Offsets are integers for integral columns, ``timedelta`` for timestamps and dates, or ``None`` for
    unbounded. A row where the column is null has an empty frame and is excluded from all other frames.
    """

    along: str
    start: Offset
    end: Offset


class Framed(NamedTuple):
    """The ``sum``, ``count``, ``avg``, ``min`` or ``max`` of a column's non-null values in a frame."""

    function: str
    value: str
    frame: Rows | Range


class _Span(NamedTuple):
    """A window frame normalized to offsets along an integer column."""

    axis: str
    start: int | None
    end: int | None

    @property
    def is_running(self) -> bool:
        return self in ((_POSITION, None, 0), (_POSITION, 0, None))

    @property
    def fits_tiles(self) -> bool:
        return (
            self.axis == _POSITION
            and None not in self
            and max(-self.start, self.end) <= MAX_BORDER_ROWS
        )

    @property
    def slides_far(self) -> bool:
        """Whether the frame is bounded on both ends and may contain many rows."""
        return None not in self and not self.fits_tiles

    def block_of(self, value: Column) -> Column:
        """Return the start of the block containing ``value``. An unbounded frame has a single block."""
        return (
            lit(0)
            if None in self
            else value - pmod(value, lit(self.end - self.start + 1))
        )


class _Part(NamedTuple):
    """An intermediate column that holds a row's input value and is later replaced by its frame's aggregate."""

    name: str
    merge: Merge
    span: _Span


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: Mapping[str, Framed],
    position: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group as ``position``, and one column for each entry in ``aggregates``.

    Null keys form their own group, and with no keys the whole table is one group. Rows that tie in
    ``order_by`` get consecutive row numbers. An empty frame yields null, or 0 for ``count``.
    """
    helper_cols, partials, result_cols = _decompose_aggregates(rows, aggregates)

    def finalize(aggregated_df: DataFrame) -> DataFrame:
        result_df = aggregated_df.withColumns({position: col(_POSITION), **result_cols})
        return result_df.drop(_POSITION, _WHOLE_TABLE, *helper_cols)

    prepared_df = rows.withColumns(
        helper_cols if keys else {**helper_cols, _WHOLE_TABLE: lit(0)}
    )
    num_partitions = max(
        task_count(rows, ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    if not keys:
        keys = [_WHOLE_TABLE]
        regular_df = prepared_df.filter(lit(False))
        hot_df = prepared_df
    elif (hot_keys := probe_hot_keys(prepared_df, keys, 0, num_partitions)) is not None:
        regular_df, hot_df = split_by_hot_keys(prepared_df, keys, hot_keys)
    else:
        return finalize(
            _aggregate_whole_groups(
                prepared_df, keys, order_by, partials, num_partitions
            )
        )
    regular_result = finalize(
        _aggregate_whole_groups(regular_df, keys, order_by, partials, num_partitions)
    )
    hot_result = finalize(_aggregate_in_slices(hot_df, keys, order_by, partials))
    return regular_result.union(
        hot_result.select(
            *[
                column(field.name).cast(field.dataType)
                for field in regular_result.schema
            ]
        )
    )


def _decompose_aggregates(
    rows: DataFrame, aggregates: Mapping[str, Framed]
) -> tuple[dict[str, Column], list[_Part], dict[str, Column]]:
    """Return the helper columns, the partial aggregates over them, and the final result expressions."""
    helper_cols, partials, result_cols = {}, [], {}
    for name, (function, value, frame) in aggregates.items():
        if function not in _PARTS:
            raise ValueError(f"{name}: {function!r} is not one of {sorted(_PARTS)}")
        (span, axis), has_frame, partial_cols = (
            _frame_to_span(rows, frame),
            lit(True),
            [],
        )
        if axis is not None:
            helper_cols[span.axis], has_frame = axis, axis.isNotNull()
        for partial_function in _PARTS[function]:
            part = _Part(f"_part_{len(partials)}", _MERGES[partial_function], span)
            input_col = (
                column(value).isNotNull().cast("bigint")
                if partial_function == "count"
                else column(value)
            )
            helper_cols[part.name] = when(has_frame, input_col)
            partial_cols.append(when(has_frame, col(part.name)))
            partials.append(part)
        result_cols[name] = (
            _FINISHES[function](*partial_cols)
            if function in _FINISHES
            else partial_cols[0]
        )
    return helper_cols, partials, result_cols


def _frame_to_span(rows: DataFrame, frame: Rows | Range) -> tuple[_Span, Column | None]:
    """Return the frame's span and its axis expression, which is ``None`` for a row frame."""
    axis_name, axis, offset_type = _POSITION, None, int
    if isinstance(frame, Range):
        axis_name = f"_axis_{rows.columns.index(frame.along)}"
        axis = column(frame.along)
        data_type = rows.schema[frame.along].dataType
        if isinstance(data_type, IntegralType):
            axis = axis.cast("bigint")
        elif isinstance(data_type, TimestampType):
            axis, offset_type = unix_micros(axis), datetime.timedelta
        elif isinstance(data_type, (TimestampNTZType, DateType)):
            axis, offset_type = epoch_micros(axis), datetime.timedelta
        else:
            raise ValueError(
                f"a range needs integers, times or dates, not {data_type.simpleString()}"
            )
    offsets = (frame.start, frame.end)
    if not all(offset is None or isinstance(offset, offset_type) for offset in offsets):
        raise ValueError(
            f"the offsets of {frame} must be {offset_type.__name__} or None"
        )
    start, end = (
        to_micros(offset) if isinstance(offset, datetime.timedelta) else offset
        for offset in offsets
    )
    if None not in offsets and start > end:
        raise ValueError(f"{frame} ends before it starts")
    return _Span(axis_name, start, end), axis


def _aggregate_whole_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    partials: Sequence[_Part],
    num_partitions: int,
) -> DataFrame:
    group_window = Window.partitionBy(*columns(keys))
    partitioned_df = rows.repartition(num_partitions, *columns(keys))
    numbered_df = partitioned_df.withColumn(
        _POSITION, row_number().over(group_window.orderBy(*order_by)).cast("bigint")
    )
    window_cols = {
        part.name: _aggregate_over_window(part, group_window)
        for part in partials
        if not part.span.slides_far
    }
    aggregated_df = numbered_df.withColumns(window_cols)
    for span in dict.fromkeys(part.span for part in partials if part.span.slides_far):
        aggregated_df = _aggregate_by_blocks(
            aggregated_df, keys, span, [part for part in partials if part.span == span]
        )
    return aggregated_df


def _aggregate_by_blocks(
    rows: DataFrame, keys: Sequence[str], span: _Span, partials: Sequence[_Part]
) -> DataFrame:
    """Aggregate a sliding frame within unsplit groups, using only expanding windows.

    The frame's first row holds the suffix aggregate of its block, and its last row holds the prefix aggregate.
    The suffix is used only if it is in the block where the frame starts, and the prefix only if in the next.
    """
    axis, key_cols = col(span.axis), columns(keys)
    bounds = {
        "_opens": (axis.desc(), -span.start, span.block_of(axis + span.start)),
        "_closes": (axis.asc(), span.end, span.block_of(axis + span.end + 1)),
    }
    rows = rows.withColumn("_block", span.block_of(axis))
    for bound, (sort_order, offset, expected_block) in bounds.items():
        block_window = Window.partitionBy(*key_cols, "_block").orderBy(sort_order)
        bound_window = (
            Window.partitionBy(*key_cols)
            .orderBy(sort_order)
            .rangeBetween(Window.unboundedPreceding, offset)
        )
        block_aggs = [
            part.merge.of_rows(col(part.name)).over(block_window).alias(part.name)
            for part in partials
        ]
        rows = (
            rows.withColumn(bound, struct("_block", *block_aggs))
            .withColumn(bound, last(bound).over(bound_window))
            .withColumn(bound, when(col(bound)["_block"] == expected_block, col(bound)))
        )
    merged_cols = {
        part.name: part.merge.of_two(*[col(bound)[part.name] for bound in bounds])
        for part in partials
    }
    return rows.withColumns(merged_cols).drop("_block", *bounds)


def _aggregate_over_window(part: _Part, group: WindowSpec) -> Column:
    axis = col(part.span.axis)
    start = part.span.start
    end = part.span.end
    if end is None and start is not None:
        # Spark recomputes an unbounded-following frame for every row; reversing the sort makes it a single pass.
        axis, start, end = axis.desc(), None, -start
    ordered_window = group.orderBy(axis)
    between = (
        ordered_window.rowsBetween
        if part.span.axis == _POSITION
        else ordered_window.rangeBetween
    )
    lower_bound = Window.unboundedPreceding if start is None else start
    upper_bound = Window.unboundedFollowing if end is None else end
    return part.merge.of_rows(col(part.name)).over(between(lower_bound, upper_bound))


def _aggregate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    partials: Sequence[_Part],
) -> DataFrame:
    running_aggs = {_POSITION: Running(SUM, lit(1))}
    tiled_partials = []
    block_partials = defaultdict(list)
    for part in partials:
        if part.span.is_running:
            running_aggs[part.name] = Running(
                part.merge, col(part.name), backward=part.span.end is None
            )
        else:
            (
                tiled_partials if part.span.fits_tiles else block_partials[part.span]
            ).append(part)
    num_partitions = max(
        task_count(rows, ROWS_PER_TASK), get_shuffle_partitions(rows.sparkSession)
    )
    numbered_df = with_running_aggregates(
        rows, keys, order_by, running_aggs, num_partitions
    )
    if block_partials:
        numbered_df = checkpoint(numbered_df)
    aggregated_df = (
        _aggregate_in_tiles(numbered_df, keys, tiled_partials, num_partitions)
        if tiled_partials
        else numbered_df
    )
    for span, span_partials in block_partials.items():
        aggregated_df = join_tables(
            aggregated_df.drop(*[part.name for part in span_partials]),
            measure(
                _aggregate_across_blocks(
                    numbered_df, keys, span, span_partials, num_partitions
                )
            ),
            [*keys, span.axis],
            "left",
            nulls_match=True,
            right_is_unique=True,
            probe=numbered_df,
        )
    return aggregated_df


def _aggregate_in_tiles(
    numbered_df: DataFrame,
    keys: Sequence[str],
    partials: Sequence[_Part],
    num_partitions: int,
) -> DataFrame:
    max_preceding = max(0, *[-part.span.start for part in partials])
    max_following = max(0, *[part.span.end for part in partials])

    def get_tile_id(offset: int) -> Column:
        return floor(
            (col(_POSITION) + offset)
            / (_TILE_TO_BORDER * (max_preceding + max_following + 1))
        )

    replicated_df = numbered_df.withColumn(
        "_tile",
        explode(sequence(get_tile_id(-max_following), get_tile_id(max_preceding))),
    )
    tile_window = Window.partitionBy(*columns(keys), "_tile")
    partitioned_df = replicated_df.repartition(num_partitions, *columns(keys), "_tile")
    aggregated_df = partitioned_df.withColumns(
        {part.name: _aggregate_over_window(part, tile_window) for part in partials}
    )
    return aggregated_df.filter(col("_tile") == get_tile_id(0)).drop("_tile")


def _aggregate_across_blocks(
    numbered_df: DataFrame,
    keys: Sequence[str],
    span: _Span,
    partials: Sequence[_Part],
    num_partitions: int,
) -> DataFrame:
    """Return the frame aggregates for every distinct axis value in each group.

    Each axis value emits one marker row at the start of its frame and one just past the end. The start marker
    gets the suffix aggregate of its block, and the end marker gets the prefix aggregate of its own block.
    """
    axis = col(span.axis)
    group_cols = columns([*keys, span.axis])
    marker_type = col("_mark")
    marker_positions = {"value": axis}
    if span.start is not None:
        marker_positions["opens"] = axis + span.start
    if span.end is not None or span.start is None:
        marker_positions["closes"] = (
            lit(2**63 - 1) if span.end is None else axis + span.end + 1
        )
    markers = create_map(
        *[
            entry
            for kind, position in marker_positions.items()
            for entry in (lit(kind), position)
        ]
    )
    block = span.block_of(col("_at"))

    grouped = numbered_df.filter(axis.isNotNull()).groupBy(*group_cols)
    totals_df = grouped.agg(
        *[part.merge.of_rows(col(part.name)).alias(part.name) for part in partials]
    )
    bounds = [kind for kind in marker_positions if kind != "value"]
    running_aggs = {
        f"{part.name}_{kind}": Running(
            part.merge, when(marker_type == "value", col(part.name)), kind == "opens"
        )
        for part in partials
        for kind in bounds
    }
    markers_df = totals_df.select(
        "*", explode(markers).alias("_mark", "_at")
    ).withColumn("_block", block)
    running_df = with_running_aggregates(
        markers_df,
        [*keys, "_block"],
        [col("_at"), marker_type == "value"],
        running_aggs,
        num_partitions,
    )

    def get_bound_aggregate(part: _Part) -> Column:
        return coalesce(
            *[when(marker_type == kind, col(f"{part.name}_{kind}")) for kind in bounds]
        )

    frame_aggs = [
        part.merge.of_rows(get_bound_aggregate(part)).alias(part.name)
        for part in partials
    ]
    return running_df.groupBy(*group_cols).agg(*frame_aggs)
