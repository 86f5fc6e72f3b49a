"""Helpers for running NumPy code in Spark tasks with bounded memory and materializing intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyframe.llm.arrays import find_run_bounds
from tallyframe.llm.workers import get_stage_cache
from tallyframe.storage import (
    resolve_absolute_path,
    get_filesystem_and_path,
    materialize,
    generate_scratch_path,
)

Batches = Iterator[pa.RecordBatch]

# Approximate chunk size for text processing; a longer text gets its own chunk.
CHUNK_BYTES = 2**20
_ROW_BYTES = 256
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library = WeakSet()

# Recommended session config for corpus jobs. Operators never override a value set explicitly on the session.
SESSION_SETTINGS = {_BATCH_BYTES: str(2 * CHUNK_BYTES), _SHUFFLE_CLEANUP: "true"}


def store(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``df`` as a table in the shared directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP, None) is not None:
        return materialize(df, label)
    conf.set(_SHUFFLE_CLEANUP, SESSION_SETTINGS[_SHUFFLE_CLEANUP])
    try:
        return materialize(df, label)
    finally:
        conf.unset(_SHUFFLE_CLEANUP)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the iterator of Arrow batches in each partition."""

    def process_partition(batches: Batches) -> Batches:
        get_stage_cache()
        return func(batches)

    _prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of rows with about ``CHUNK_BYTES`` of data in the column ``by``."""
    return map_batches(df, lambda batches: map(func, iter_chunks(batches, by)), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream the rows of each group through ``func``. The grouping keys must be non-null integers.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def process_groups(batches: Batches) -> Batches:
        for _, group in groupby(_iter_key_slices(batches, keys), itemgetter(0)):
            yield from func(map(itemgetter(1), group))

    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        partitioned_df,
        lambda batches: _coalesce_batches(process_groups(batches)),
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that passes a text column and any further columns to ``func`` in bounded chunks."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        get_stage_cache()
        chunks = (
            [column[start:stop] for column in columns]
            for start, stop in _chunk_ranges(columns[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    _prepare_workers(spark)
    # Marked nondeterministic so the optimizer does not duplicate the expensive call in a filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def iter_chunks(batches: Iterable[pa.RecordBatch], by: str = "text") -> Batches:
    """Split batches into chunks with about ``CHUNK_BYTES`` of data in the string or binary column ``by``."""
    for batch in batches:
        for start, stop in _chunk_ranges(batch[by]):
            yield batch[start:stop]


def _chunk_ranges(values: pa.Array) -> Iterator[tuple[int, int]]:
    row_sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return pairwise(find_run_bounds(np.cumsum(row_sizes) // CHUNK_BYTES).tolist())


def _iter_key_slices(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(find_run_bounds(*key_columns).tolist()):
            yield [column[start] for column in key_columns], batch[start:stop]


def _coalesce_batches(batches: Batches) -> Batches:
    """Merge small batches, because each one costs a round trip to the JVM."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.get_total_buffer_size() + _ROW_BYTES * batch.num_columns
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and limit Arrow batches to a few chunks, unless a limit is configured.

    Each batch is held both off-heap in the JVM and in the Python worker, and Spark's default is far larger.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SESSION_SETTINGS[_BATCH_BYTES])
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it without access to its source directory."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = resolve_absolute_path(
        spark, generate_scratch_path(spark, package_dir.name) + ".zip"
    )
    fs, hadoop_path = get_filesystem_and_path(spark, zip_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(zip_path)
    _contexts_with_library.add(sc)
