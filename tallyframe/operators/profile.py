"""Column profiling and reconciliation of two result sets."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from tallyframe.functions.columns import all_of, column, columns
from tallyframe.functions.numbers import finite, is_missing, nearly_equal

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
_REGISTER_BITS = 15

_WEIGHT = "_weight"


def profile_columns(
    df: DataFrame,
    measures: Mapping[str, Column],
    factors: Sequence[str] = (),
    missing_texts: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column with the table's shape, non-null and missing counts, and summary statistics.

    Args:
        measures: Columns to summarize numerically, each mapped to the expression for its numeric value.
            Only finite values are included. ``number_count`` to ``max_number`` are null for other columns.
        factors: Categorical string columns. Only these get ``min_text`` and ``max_text``.
        missing_texts: Strings to treat as missing, in addition to null and floating-point NaN.
    """
    measure_aliases = {name: f"_number_{index}" for index, name in enumerate(measures)}

    def profile_field(field: StructField) -> Column:
        return struct(
            lit(field.name).alias("column_name"),
            _weighted_count_if(lit(True)).alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            _weighted_count_if(column(field.name).isNotNull()).alias("filled_count"),
            _weighted_count_if(_is_missing(field, missing_texts)).alias(
                "missing_count"
            ),
            *_number_summary(measure_aliases.get(field.name)),
            *_text_summary(field.name if field.name in factors else None),
        )

    measure_cols = {
        measure_aliases[name]: finite(value) for name, value in measures.items()
    }
    unit_weight_df = df.withColumns({**measure_cols, _WEIGHT: lit(1)})
    # String min/max disables whole-stage codegen for an aggregate, so factors are profiled from the counts of
    # their combinations, which have low cardinality. Each column is still read only once.
    factor_counts_df = df.groupBy(*columns(factors)).agg(count("*").alias(_WEIGHT))
    aggregations = [
        (
            factor_counts_df,
            [profile_field(field) for field in df.schema if field.name in factors],
        ),
        (
            unit_weight_df,
            [profile_field(field) for field in df.schema if field.name not in factors],
        ),
    ]
    profile_dfs = [
        _aggregate_structs_to_rows(source_df, structs)
        for source_df, structs in aggregations
        if structs
    ]
    return reduce(lambda acc, profile_df: acc.union(profile_df), profile_dfs)


def estimate_level_counts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each column's non-null count (``filled_count``) and approximate distinct count (``level_estimate``)."""
    column_stats = []
    for name in column_names:
        # Hash first to support all data types and to count empty strings, which the sketch would ignore.
        hashed = when(column(name).isNotNull(), xxhash64(column(name)))
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count(column(name)).alias("filled_count"),
                hll_sketch_estimate(hll_sketch_agg(hashed, _REGISTER_BITS)).alias(
                    "level_estimate"
                ),
            )
        )
    return _aggregate_structs_to_rows(df, column_stats)


def reconcile(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Return one row of ``left_rows``, ``right_rows`` and ``common_rows`` for two DataFrames with unique ``keys``.

    Rows match if their keys are equal and their other columns, which must be numeric, agree within the
    relative tolerance. Comparisons are null-safe.
    """
    value_cols = [name for name in left.columns if name not in keys]
    is_left = col("_on_left")
    combined_df = left.withColumn("_on_left", lit(True)).unionByName(
        right.withColumn("_on_left", lit(False))
    )
    values_match = all_of(
        nearly_equal(
            F.max(when(is_left, value)), F.max(when(~is_left, value)), tolerance
        )
        for value in columns(value_cols)
    )
    counts_per_key = combined_df.groupBy(*columns(keys)).agg(
        count_if(is_left).alias("left_rows"),
        count_if(~is_left).alias("right_rows"),
        (bool_or(is_left) & bool_or(~is_left) & values_match)
        .cast("bigint")
        .alias("common_rows"),
    )
    count_cols = ("left_rows", "right_rows", "common_rows")
    return counts_per_key.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    )


def _weighted_count_if(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col(_WEIGHT))))


def _is_missing(field: StructField, missing_texts: Sequence[str]) -> Column:
    is_null_or_nan = is_missing(column(field.name), field.dataType)
    if missing_texts and isinstance(field.dataType, StringType):
        return is_null_or_nan | column(field.name).isin(list(missing_texts))
    return is_null_or_nan


def _number_summary(name: str | None) -> list[Column]:
    agg_functions = {
        "mean": avg,
        "stddev": stddev_samp,
        "min_number": F.min,
        "max_number": F.max,
    }
    if name is None:
        null_col = lit(None).cast("double")
        return [
            null_col.cast("bigint").alias("number_count"),
            *[null_col.alias(alias) for alias in agg_functions],
        ]
    return [
        count(name).alias("number_count"),
        *[
            agg_function(name).alias(alias)
            for alias, agg_function in agg_functions.items()
        ],
    ]


def _text_summary(name: str | None) -> list[Column]:
    if name is None:
        null_col = lit(None).cast("string")
        return [null_col.alias("min_text"), null_col.alias("max_text")]
    return [
        F.min(column(name)).alias("min_text"),
        F.max(column(name)).alias("max_text"),
    ]


def _aggregate_structs_to_rows(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass and return each as a row."""
    return df.agg(array(*structs).alias("_summaries")).select(inline("_summaries"))
