"""Apply user-defined Python functions to values, records and groups.

Data is passed to Python in Arrow batches, which preserve nulls and full 64-bit integer precision. Built-in
column expressions are faster, so use these operators only for logic that they cannot express.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_set, sort_array
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyframe.functions.columns import column, columns
from tallyframe.functions.numbers import FLOATING_TYPES
from tallyframe.literals import to_struct_type
from tallyframe.operators.skew import salt_hash
from tallyframe.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 5000
_IS_OPEN = "_is_open"


class GroupAggregator(NamedTuple):
    """A two-phase aggregation over a group's records, so that a whole group never has to fit in memory.

    Both phases return a mapping of column name to values, with any number of rows.

    Attributes:
        summarise: Computes a partial result from a non-empty, ordered chunk of one group's full records.
        merge: Combines the partial results from all chunks of one group, received in any order.
        schema: The output schema of ``merge``.
        partial_schema: The output schema of ``summarise``, if it differs from ``schema``.
        open_rows: The number of boundary rows at each end of a partial result that can change when merged
            with an adjacent chunk. If set, both phases must return ordered rows of ``schema``. ``merge`` then
            receives only boundary rows and must pass unrelated ones through unchanged. Set this if a group's
            result can be large.
    """

    summarise: Callable[[pa.RecordBatch], Mapping[str, Sequence]]
    merge: Callable[[pa.RecordBatch], Mapping[str, Sequence]]
    schema: StructType | str
    partial_schema: StructType | str | None = None
    open_rows: int | None = None


def make_scalar_udf(
    func: Callable, return_type: DataType | str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each value. Nulls pass through without calling ``func``."""
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply_func(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else func(value) for value in values.to_pylist()],
            arrow_type,
        )

    return arrow_udf(apply_func, spark_type)


def register_scalar_udf(
    spark: SparkSession, name: str, func: Callable, return_type: DataType | str
) -> None:
    """Wrap ``func`` with :func:`make_scalar_udf` and register it as the SQL function ``name``."""
    spark.udf.register(name, make_scalar_udf(func, return_type))


def filter_and_map_records(
    df: DataFrame,
    predicate: Column | Callable[[pa.RecordBatch], pa.Array],
    map_func: Callable[[pa.RecordBatch], Mapping[str, pa.Array]],
    schema: StructType | str,
) -> DataFrame:
    """Filter records and map the remaining ones to ``schema``.

    Args:
        predicate: The filter condition; null counts as false. A function takes a batch and returns a Boolean
            mask. A column expression is pushed down to the scan instead, so rejected records never reach Python.
        map_func: Takes a filtered batch and returns the output columns by name.
    """
    spark_schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    batch_predicate = None if isinstance(predicate, Column) else predicate

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filtered_batch = (
                batch
                if batch_predicate is None
                else batch.filter(batch_predicate(batch))
            )
            yield pa.RecordBatch.from_pydict(map_func(filtered_batch), arrow_schema)

    input_df = df.where(predicate) if batch_predicate is None else df
    return input_df.mapInArrow(map_batches, spark_schema)


def summarise_groups(
    df: DataFrame,
    keys: Mapping[str, Column],
    value: Column,
    func: Callable[[list], tuple],
    schema: StructType | str,
) -> DataFrame:
    """Group by computed ``keys`` and aggregate each group's distinct values into one record of ``schema``.

    ``func`` receives the non-null values in ascending order. Values are deduplicated before the shuffle, so
    group size does not matter as long as ``value`` has bounded cardinality per group, such as the days of
    a month.
    """
    grouped = df.groupBy(*[key.alias(name) for name, key in keys.items()])
    values_df = grouped.agg(sort_array(collect_set(value)).alias("_values"))
    summary_df = values_df.withColumn(
        "_summary", make_scalar_udf(func, to_struct_type(schema))(col("_values"))
    )
    return summary_df.select(*columns(keys), "_summary.*")


def apply_to_groups(
    df: DataFrame,
    keys: Mapping[str, Column],
    aggregator: GroupAggregator,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Group records, including duplicates, by computed ``keys`` and return the keys with the aggregator's output.

    Records are range-partitioned by key and ``order_by``, so a large group is summarised by many tasks. Only its
    partial results are shuffled to a single task; with ``open_rows``, only each task's boundary rows are.
    """
    key_names = list(keys)
    sort_cols = [*columns(key_names), *order_by]
    salted_df = with_group_keys(df, keys).withColumn("_scatter", salt_hash(df))
    partitioned_df = salted_df.repartitionByRange(*sort_cols, "_scatter")
    sorted_df = partitioned_df.drop("_scatter").sortWithinPartitions(*sort_cols)
    schema = to_struct_type(aggregator.schema)
    partial_schema = to_struct_type(aggregator.partial_schema or aggregator.schema)
    summarise = _wrap_with_keys(aggregator.summarise, key_names, partial_schema)
    merge = _wrap_with_keys(aggregator.merge, key_names, schema)
    key_fields = sorted_df.select(*columns(key_names)).schema

    def summarise_chunks(batches: Batches) -> Batches:
        return _coalesce_batches(
            summarise(chunk) for _, chunk in iter_key_runs(batches, key_names)
        )

    def merge_groups(batches: Batches) -> Batches:
        return _coalesce_batches(
            merge(pa.concat_batches(list(group)))
            for group in iter_groups(batches, key_names)
        )

    def aggregate_partition(batches: Batches) -> Batches:
        summaries = (map(summarise, group) for group in iter_groups(batches, key_names))
        merged = (
            batch
            for group in summaries
            for batch in _merge_adjacent_summaries(group, merge, aggregator.open_rows)
        )
        return _flag_boundary_rows(_coalesce_batches(merged), aggregator.open_rows)

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        shuffled_df = partials_df.repartition(*columns(key_names)).sortWithinPartitions(
            *columns(key_names)
        )
        return shuffled_df.mapInArrow(merge_groups, StructType([*key_fields, *schema]))

    if aggregator.open_rows is None:
        return merge_partials(
            sorted_df.mapInArrow(
                summarise_chunks, StructType([*key_fields, *partial_schema])
            )
        )
    if aggregator.open_rows == 0:
        return sorted_df.mapInArrow(
            summarise_chunks, StructType([*key_fields, *schema])
        )
    flagged_schema = StructType([*key_fields, *schema]).add(_IS_OPEN, "boolean")
    flagged_df = materialize(
        sorted_df.mapInArrow(aggregate_partition, flagged_schema), "stretches"
    )
    is_open = col(_IS_OPEN)
    return (
        flagged_df.where(~is_open)
        .drop(_IS_OPEN)
        .union(merge_partials(flagged_df.where(is_open).drop(_IS_OPEN)))
    )


def with_group_keys(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Add computed key columns. Normalize -0.0 to 0.0, because Spark sorts them as equal and Arrow does not."""
    keyed_df = df.withColumns(dict(keys))
    key_types = {name: keyed_df.schema[name].dataType for name in keys}
    float_keys = [name for name in keys if isinstance(key_types[name], FLOATING_TYPES)]
    return keyed_df.withColumns(
        {name: (column(name) + 0).cast(key_types[name]) for name in float_keys}
    )


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch at key changes and yield ``(key, chunk)``. Keys are stringified so that NaN equals NaN."""
    for batch in batches:
        key_arrays = [batch[key] for key in keys]
        run_ends = {
            end
            for array in key_arrays
            for end in pc.run_end_encode(array).run_ends.to_pylist()
        }
        for start, stop in pairwise([0, *sorted(run_ends)]):
            yield repr([array[start].as_py() for array in key_arrays]), batch[
                start:stop
            ]


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[Batches]:
    """Yield an iterator of chunks for each group. The batches must be sorted by key."""
    for _, runs in groupby(iter_key_runs(batches, keys), lambda run: run[0]):
        yield (chunk for _, chunk in runs)


def _wrap_with_keys(
    func: Callable, keys: list[str], schema: StructType
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Wrap an aggregation phase so that it returns a batch with the group's key columns prepended."""
    arrow_schema = to_arrow_schema(schema)

    def wrapper(batch: pa.RecordBatch) -> pa.RecordBatch:
        result = pa.RecordBatch.from_pydict(func(batch), arrow_schema)
        key_arrays = [pa.repeat(batch[key][0], len(result)) for key in keys]
        return pa.RecordBatch.from_arrays(
            [*key_arrays, *result.columns], [*keys, *arrow_schema.names]
        )

    return wrapper


def _merge_adjacent_summaries(
    summaries: Batches, merge: Callable, open_rows: int
) -> Batches:
    """Yield the summaries of one group's consecutive chunks, merging the rows at each chunk boundary."""
    pending = next(summaries)
    for summary in summaries:
        yield pending[:-open_rows]
        boundary = pa.concat_batches([pending[-open_rows:], summary[:open_rows]])
        pending = pa.concat_batches(
            [merge(boundary) if len(boundary) else boundary, summary[open_rows:]]
        )
    yield pending


def _flag_boundary_rows(batches: Batches, open_rows: int) -> Batches:
    """Flag a partition's first and last ``open_rows`` rows, which may need merging with an adjacent partition."""
    num_emitted, buffer = 0, []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        head = combined[:-open_rows]
        buffer = [combined[-open_rows:]]
        yield head.append_column(
            _IS_OPEN, pa.array(np.arange(len(head)) + num_emitted < open_rows)
        )
        num_emitted += len(head)
    for tail in buffer:
        yield tail.append_column(_IS_OPEN, pa.repeat(True, len(tail)))


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches, because each batch costs a round trip to the JVM."""
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_size += len(batch) + 1
        if buffer_size >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
