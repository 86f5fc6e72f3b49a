"""Folding a whole table into one result with a caller's own accumulator, merged in a tree of any depth."""

import pickle
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.literals import to_struct_type, create_literal_df
from tallyframe.storage import materialize

# The helpers that tasks run travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

State = Any

DEFAULT_MAX_MERGED = 64

_PARTS_SCHEMA = "part bigint, state binary"


class Accumulator(NamedTuple):
    """A state that takes in rows. It may be any object that can be pickled, and may be changed in place.

    Attributes:
        empty: Makes the state of no rows.
        add: The state after a further batch of whole records.
        merge: The state of two neighbouring runs of partitions, the earlier one first.
        finish: The columns of ``schema`` by name, for any number of result rows.
    """

    empty: Callable[[], State]
    add: Callable[[State, pa.RecordBatch], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], Mapping[str, Sequence]]
    schema: StructType | str


def fold_table(
    rows: DataFrame, accumulator: Accumulator, max_merged: int = DEFAULT_MAX_MERGED
) -> DataFrame:
    """The accumulator's result for all ``rows``; for none, that of its empty state.

    Each partition makes one state. These are merged level by level, at most ``max_merged`` in one task and
    none on the driver. A state is a task's output and not a side effect, so retried work counts once. The
    rows are read when this is called, and their states are stored, so a later failure rereads none.
    """
    if max_merged < 2:
        raise ValueError(
            f"at least two states must be merged at a time, not {max_merged}"
        )
    struct = to_struct_type(accumulator.schema)
    arrow_schema = to_arrow_schema(struct)

    def merged(batches: Iterator[pa.RecordBatch]) -> State:
        states = (
            pickle.loads(state.as_py()) for batch in batches for state in batch["state"]
        )
        return reduce(accumulator.merge, states)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_state(reduce(accumulator.add, batches, accumulator.empty()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_state(merged(batches))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict(
            accumulator.finish(merged(batches)), arrow_schema
        )

    parts = materialize(rows.mapInArrow(fold, _PARTS_SCHEMA), "states")
    count = parts.count()
    if not count:
        nothing = [(0, cloudpickle.dumps(accumulator.empty()))]
        parts = create_literal_df(rows.sparkSession, nothing, _PARTS_SCHEMA)
        count = 1
    while True:
        count = -(-count // max_merged)
        task = floor(col("part") / max_merged).cast("int")
        neighbours = parts.repartitionById(count, task).sortWithinPartitions("part")
        if count == 1:
            return neighbours.mapInArrow(finish, struct)
        parts = neighbours.mapInArrow(merge, _PARTS_SCHEMA)


def _serialize_state(state: State) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": [TaskContext.get().partitionId()], "state": [cloudpickle.dumps(state)]}
    )
