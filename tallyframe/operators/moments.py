"""Mergeable summary statistics for computing the mean and variance of any union of groups.

A *moments table* has one row per group: its key columns, and the count, sum and sum of squared deviations
of a numeric target. It is built in a single pass. Cubes, marginals and streaming updates then operate on
this small table without rescanning the source. Null, NaN and infinite targets are skipped, but their groups
are kept with a count of zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    lit,
    try_divide,
    var_pop,
    when,
)

from tallyframe.functions.columns import column, columns
from tallyframe.functions.numbers import finite

COUNT = "_count"
TOTAL = "_total"
SUM_OF_SQUARES = "_squares"
MOMENTS = (COUNT, TOTAL, SUM_OF_SQUARES)

# Delta degrees of freedom: the variance divisor is ``count - ddof``.
POPULATION_DDOF = 0
SAMPLE_DDOF = 1


def cell_moments(df: DataFrame, factors: Sequence[str], target: str) -> DataFrame:
    """Return the moments table of ``target`` grouped by ``factors``. Supports streaming DataFrames."""
    value = finite(column(target))
    return df.groupBy(*columns(factors)).agg(
        count(value).alias(COUNT),
        F.sum(value).alias(TOTAL),
        (var_pop(value) * count(value)).alias(SUM_OF_SQUARES),
    )


def value_histogram(df: DataFrame, factors: Sequence[str], target: str) -> DataFrame:
    """Return the finest-grained moments table, with ``target`` as the last key. Required for medians."""
    counts_df = df.groupBy(*columns(factors), finite(column(target)).alias(target)).agg(
        count("*").alias(COUNT)
    )
    has_value = column(target).isNotNull()
    return counts_df.withColumns(
        {
            COUNT: when(has_value, col(COUNT)).otherwise(0),
            TOTAL: column(target) * col(COUNT),
            SUM_OF_SQUARES: when(has_value, 0.0),
        }
    )


def get_key_columns(moments: DataFrame) -> list[str]:
    """Return the key columns of a moments table."""
    return [name for name in moments.columns if name not in MOMENTS]


def merged_moments() -> list[Column]:
    """Return aggregate expressions that merge rows of a moments table into the moments of their union.

    The between-group sum of squares is computed from two covariances. The textbook difference of squared
    sums suffers from catastrophic cancellation when the mean is large relative to the standard deviation.
    """
    pooled_mean = try_divide(F.sum(TOTAL), F.sum(COUNT))
    between_group_ss = count(mean()) * (
        covar_pop(TOTAL, mean()) - pooled_mean * covar_pop(COUNT, mean())
    )
    return [
        F.sum(COUNT).alias(COUNT),
        F.sum(TOTAL).alias(TOTAL),
        (F.sum(SUM_OF_SQUARES) + greatest(between_group_ss, lit(0.0))).alias(
            SUM_OF_SQUARES
        ),
    ]


def merge_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up a moments table to a subset of its keys."""
    return moments.groupBy(*columns(keys)).agg(*merged_moments())


def mean() -> Column:
    """Return the mean for each row of a moments table, or null if the count is zero."""
    return try_divide(TOTAL, COUNT)


def variance(ddof: int) -> Column:
    """Return the variance for each row of a moments table: 0 for a single value, null if the count is zero."""
    return col(SUM_OF_SQUARES) / greatest(col(COUNT) - ddof, lit(1))
