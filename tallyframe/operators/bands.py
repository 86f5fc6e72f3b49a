"""Range joins that use binning to avoid a Cartesian product.

The value domain is split into bins, called bands. Each point falls in one band and each range is exploded to
every band it overlaps. This turns the range join into an equi-join that yields each matching pair exactly once.

Bands are equal-frequency bins based on the quantiles of the points, so they are narrow where points are dense.
Each holds about as many points as the average range matches. A range therefore overlaps two bands on average,
and the number of candidate pairs stays close to the number of matches.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tallyframe.functions.dates import epoch_micros
from tallyframe.functions.numbers import finite
from tallyframe.literals import constant
from tallyframe.operators.joins import anti_join, join_tables, semi_join
from tallyframe.operators.sizing import SizedDataFrame, measure
from tallyframe.storage import checkpoint

_QUANTILES = 1024
# Very long ranges are exploded in chunks of this many bands to keep the row size bounded.
_BANDS_PER_RUN = 10_000
_POINT = "_point"
_LOW = "_low"
_HIGH = "_high"
_BAND = "_band"
_LEFT_ROW, _RIGHT_ROW = "_left_row", "_right_row"


@dataclass(frozen=True)
class _Ranks:
    """The distinct quantile values of the points, with the first and last quantile index of each."""

    values: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def fit(cls, points_df: DataFrame, value: Column) -> "_Ranks":
        probabilities = np.linspace(0, 1, _QUANTILES + 1).tolist()
        values_df = points_df.select(finite(value).alias("place"))
        quantiles = values_df.approxQuantile("place", probabilities, 0.25 / _QUANTILES)
        values, first_indexes, counts = np.unique(
            quantiles or [0.0], return_index=True, return_counts=True
        )
        return cls(values, first_indexes, first_indexes + counts - 1)

    def of(self, value: Column) -> Column:
        """Return the approximate quantile rank of ``value``. The join relies on this being non-decreasing.

        A value that spans many quantiles gets their midrank, which separates it from the bands of
        adjacent values.
        """
        values, first_indexes, last_indexes = (
            constant(array.tolist(), "array<double>")
            for array in (self.values, self.firsts, self.lasts)
        )
        clamped = greatest(least(value, lit(self.values[-1])), lit(self.values[0]))

        def binary_search_step(index: Column, step: Column) -> Column:
            return when(get(values, index + step) <= clamped, index + step).otherwise(
                index
            )

        def interpolate(index: Column) -> Column:
            lower = get(values, index)
            upper = get(values, index + 1)
            # Halve the operands so the differences cannot overflow to infinity.
            fraction = zeroifnull(
                try_divide(clamped / 2 - lower / 2, upper / 2 - lower / 2)
            )
            midrank = (get(first_indexes, index) + get(last_indexes, index)) / 2
            return when(clamped == lower, midrank).otherwise(
                get(last_indexes, index) + fraction
            )

        steps = [1 << bit for bit in reversed(range(len(self.values).bit_length()))]
        return zeroifnull(
            aggregate(lit(steps), lit(0), binary_search_step, interpolate)
        )


def range_join(
    left: DataFrame,
    right: DataFrame,
    point: Column,
    low: Column,
    high: Column,
    condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join rows where the right side's ``point`` is between the left side's ``low`` and ``high``, inclusive.

    The three columns must be numeric, or timestamps or dates, and follow ``BETWEEN`` semantics: null never
    matches. Duplicate rows produce duplicate pairs. Both sides may be large and skewed on any point or range.
    The right side is broadcast if its measured size is small, and the left side's bounds are scanned once
    up front.

    Args:
        condition: An additional join predicate. It uses the output column names, where conflicting right
            columns get a ``_right`` suffix. A row is unmatched if all of its range matches fail the predicate.
        how: The join type. ``left``, ``right`` and ``full`` also return the unmatched rows of those sides,
            padded with nulls. ``semi`` and ``anti`` return only the matched or unmatched left rows,
            respectively. Any side that needs row IDs for this is checkpointed.
    """
    if how not in ("inner", "left", "right", "full", "semi", "anti"):
        raise ValueError(f"unknown join type {how!r}")
    if how in ("left", "full", "semi", "anti"):
        left = _with_row_ids(left, _LEFT_ROW)
    if how in ("right", "full"):
        right = _with_row_ids(right, _RIGHT_ROW)
    joined_df = matched_df = _find_matching_pairs(
        left, right, point, low, high, condition
    )
    if how in ("semi", "anti"):
        return (semi_join if how == "semi" else anti_join)(
            left, matched_df, [_LEFT_ROW]
        ).drop(_LEFT_ROW)
    sides = {
        _LEFT_ROW: left,
        _RIGHT_ROW: right.toDF(*matched_df.columns[len(left.columns) :]),
    }
    for id_col, side_df in sides.items():
        if id_col in side_df.columns:
            joined_df = joined_df.unionByName(
                anti_join(side_df, matched_df, [id_col]), allowMissingColumns=True
            )
    return joined_df.drop(*sides)


def _with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique row ID column, checkpointed so the IDs are stable across reads and task retries."""
    return checkpoint(rows.withColumn(name, monotonically_increasing_id()))


def _find_matching_pairs(
    left: DataFrame,
    right: DataFrame,
    point: Column,
    low: Column,
    high: Column,
    condition: Column | None,
) -> DataFrame:
    left_with_bounds = left.withColumns({_LOW: low, _HIGH: high})
    right_with_point = right.withColumn(_POINT, point)
    type_probe_df = left_with_bounds.select(coalesce(_LOW, _HIGH)).union(
        right_with_point.select(_POINT)
    )
    common_type = type_probe_df.schema[0].dataType

    def to_double(name: str) -> Column:
        value = col(name).cast(common_type)
        if isinstance(common_type, (TimestampNTZType, DateType)):
            return epoch_micros(value).cast("double")
        if isinstance(common_type, (NumericType, TimestampType)):
            return value.cast("double")
        raise ValueError(
            f"a range needs numbers, times or dates, not {common_type.simpleString()}"
        )

    ranges_df = left_with_bounds.filter(col(_LOW) <= col(_HIGH))
    points = measure(right_with_point.filter(to_double(_POINT).isNotNull()))
    ranks = _Ranks.fit(points.rows, to_double(_POINT))
    mean_width = (
        ranges_df.agg(
            avg(ranks.of(to_double(_HIGH)) - ranks.of(to_double(_LOW)))
        ).first()[0]
        or 0
    )
    band_width = max(mean_width, _QUANTILES / max(points.rows.count(), 1))

    def to_band_id(name: str) -> Column:
        return zeroifnull(floor(ranks.of(to_double(name)) / band_width))

    chunk_band_ids = sequence("_run", least(col("_run") + _BANDS_PER_RUN - 1, "_last"))
    banded_ranges = (
        ranges_df.withColumn("_last", to_band_id(_HIGH))
        .withColumn(
            "_run", explode(sequence(to_band_id(_LOW), "_last", lit(_BANDS_PER_RUN)))
        )
        .withColumn(_BAND, explode(chunk_band_ids))
        .drop("_run", "_last")
    )
    predicate = col(_POINT).between(col(_LOW), col(_HIGH))
    if condition is not None:
        predicate &= condition
    banded_points = SizedDataFrame(
        points.rows.withColumn(_BAND, to_band_id(_POINT)), points.size
    )
    return join_tables(banded_ranges, banded_points, [_BAND], condition=predicate).drop(
        _POINT, _LOW, _HIGH, _BAND
    )
