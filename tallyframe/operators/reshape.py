"""Operators for filling missing values and for unioning, splitting and collecting rows."""

import datetime
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from tallyframe.functions.columns import column, columns
from tallyframe.functions.numbers import is_missing
from tallyframe.functions.text import words
from tallyframe.literals import create_literal_df
from tallyframe.operators.skew import probe_hot_keys, split_by_hot_keys

TRAIN = "train"
TEST = "test"


def fill_missing(
    df: DataFrame,
    number: float | None = 0,
    text: str | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Replace null and NaN with ``number`` in numeric columns, and null with ``text`` in string columns.

    Pass ``None`` to leave columns of that type unchanged. ``count_as`` names a new column that counts the
    values replaced in each row.
    """
    replacements, missing_flags = {}, []
    for field in df.schema:
        if isinstance(field.dataType, NumericType) and number is not None:
            fill_value = lit(number).cast(field.dataType)
        elif isinstance(field.dataType, StringType) and text is not None:
            fill_value = lit(text)
        else:
            continue
        needs_fill = is_missing(column(field.name), field.dataType)
        replacements[field.name] = when(needs_fill, fill_value).otherwise(
            column(field.name)
        )
        missing_flags.append(needs_fill.cast("int"))
    if count_as is not None:
        replacements[count_as] = reduce(operator.add, missing_flags, lit(0))
    return df.withColumns(replacements)


def union_tables(
    spark: SparkSession,
    tables: Mapping[object, DataFrame],
    source_col: str,
    schema: StructType | str,
) -> DataFrame:
    """Union any number of tables by column name, storing each row's key from ``tables`` in ``source_col``.

    ``schema`` is the output schema, including ``source_col``. The result is empty if there are no tables.
    """
    tagged_dfs = [df.withColumn(source_col, lit(key)) for key, df in tables.items()]
    empty_df = create_literal_df(spark, [], schema)
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs, empty_df).to(
        empty_df.schema
    )


def split_by_time(
    df: DataFrame, time_col: str, cutoff: datetime.datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before a wall-clock cutoff and rows at or after it. Null timestamps are dropped."""
    before_cutoff = _is_before(column(time_col), cutoff)
    return df.filter(before_cutoff), df.filter(~before_cutoff)


def split_name(timestamp: Column, cutoff: datetime.datetime) -> Column:
    """Label rows ``train`` or ``test`` as in :func:`split_by_time`, to process both sets in one pass."""
    before_cutoff = _is_before(timestamp, cutoff)
    return when(before_cutoff, TRAIN).when(~before_cutoff, TEST)


def _is_before(timestamp: Column, cutoff: datetime.datetime) -> Column:
    # A datetime literal would be interpreted in the system time zone; a string is parsed without conversion.
    return timestamp < lit(cutoff.isoformat()).cast("timestamp_ntz")


def collect_sorted(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each group's non-null values into an ascending array, keeping duplicates.

    Duplicates in hot groups are shuffled as counts and expanded only in the result, so the aggregation cost
    is bounded by the number of distinct values. Other groups skip this second shuffle.
    """
    sorted_values = sort_array(collect_list(column(value_col))).alias(output_col)
    hot_keys_df = probe_hot_keys(df, keys)
    if hot_keys_df is None:
        return df.groupBy(*columns(keys)).agg(sorted_values)
    regular_df, hot_df = split_by_hot_keys(df, keys, hot_keys_df)
    collected_df = regular_df.groupBy(*columns(keys)).agg(sorted_values)
    return collected_df.union(_collect_from_counts(hot_df, keys, value_col, output_col))


def _collect_from_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    counts_df = df.groupBy(*columns(keys), column(value_col).alias("_value")).agg(
        count("*").alias("_copies")
    )
    run = when(col("_value").isNotNull(), struct("_value", "_copies"))
    runs_df = counts_df.groupBy(*columns(keys)).agg(
        sort_array(collect_list(run)).alias("_runs")
    )
    expanded_runs = transform(
        "_runs", lambda x: array_repeat(x["_value"], x["_copies"].cast("int"))
    )
    return runs_df.select(*columns(keys), flatten(expanded_runs).alias(output_col))


def count_words(df: DataFrame, text: str) -> DataFrame:
    """Return each ``word`` in a text column with its ``occurrences``. Each distinct text is tokenized once."""
    text_counts_df = df.groupBy(column(text)).agg(count("*").alias("_copies"))
    words_df = text_counts_df.select(
        explode(words(column(text))).alias("word"), "_copies"
    )
    return words_df.groupBy("word").agg(F.sum("_copies").alias("occurrences"))
