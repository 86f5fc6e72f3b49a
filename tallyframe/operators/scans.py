"""User-defined stateful scans over each group's ordered records, with one output row per record.

Input and output are streamed in batches, so neither has to fit in memory. Hot groups use a parallel prefix
scan: each task summarizes its slice as an effect (a transition that applies to any state), the effects are
applied in order to find each slice's entry state, and all slices are then scanned in parallel.
"""

import pickle
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.functions.columns import columns
from tallyframe.literals import to_struct_type
from tallyframe.operators.custom import iter_groups, iter_key_runs, with_group_keys
from tallyframe.operators.sizing import measure, get_shuffle_partitions
from tallyframe.operators.skew import probe_hot_keys, split_by_hot_keys
from tallyframe.operators.slices import SERIAL, SLICE, sort_into_slices

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

State = Effect = Any

_ENTRY_STATE = "_entry_state"
_EFFECT = "_effect"


class ScanCombiner(NamedTuple):
    """Functions that summarize records as an effect, independent of prior state. Effects must stay small.

    Attributes:
        summarise: Computes the effect of a non-empty batch of records.
        chain: Composes the effects of two consecutive batches, the earlier one first.
        apply: Computes the state after a batch from the previous state and the batch's effect.
    """

    summarise: Callable[[pa.RecordBatch], Effect]
    chain: Callable[[Effect, Effect], Effect]
    apply: Callable[[State, Effect], State]


class ScanRule(NamedTuple):
    """The definition of a scan that keeps separate state for each group.

    Attributes:
        start: Creates a group's initial state.
        run: Takes the state and the group's next batch of full records. Returns the ``schema`` columns by
            name, with one value per record, and the updated state.
        shortcut: Optional combiner for scanning hot groups in parallel. Without it, the state is unknown
            until all earlier records are processed, so each group streams through one task at any size.
    """

    start: Callable[[], State]
    run: Callable[[State, pa.RecordBatch], tuple[Mapping[str, Sequence], State]]
    schema: StructType | str
    shortcut: ScanCombiner | None = None


def scan_groups(
    df: DataFrame,
    keys: Mapping[str, Column],
    order_by: Sequence[Column],
    rule: ScanRule,
) -> DataFrame:
    """Add the computed ``keys`` and the rule's output columns. Duplicates are kept; null is a valid key."""
    keyed_df = with_group_keys(df, keys)
    key_names = list(keys)
    if conflicting_cols := set(keyed_df.columns) & set(
        to_struct_type(rule.schema).names
    ):
        raise ValueError(
            f"the records already have the rule's columns {sorted(conflicting_cols)}"
        )
    hot_keys_df = probe_hot_keys(keyed_df, key_names) if rule.shortcut else None
    regular_df, hot_df = (
        (keyed_df, None)
        if hot_keys_df is None
        else split_by_hot_keys(keyed_df, key_names, hot_keys_df)
    )
    sorted_df = regular_df.repartition(*columns(key_names)).sortWithinPartitions(
        *columns(key_names), *order_by
    )
    scanned_df = _run(sorted_df, key_names, rule)
    if hot_df is None:
        return scanned_df

    sliced_df = sort_into_slices(hot_df, key_names, order_by)
    entry_states = measure(
        _compute_entry_states(
            _compute_slice_effects(sliced_df, key_names, rule.shortcut), key_names, rule
        )
    )
    with_state_df = sliced_df.join(entry_states.for_join(), SERIAL, "left")
    if not entry_states.fits_broadcast:
        num_tasks = get_shuffle_partitions(df.sparkSession)
        with_state_df = with_state_df.repartitionById(
            num_tasks, SLICE
        ).sortWithinPartitions(SERIAL)
    return scanned_df.union(
        _run(
            with_state_df.select(*columns(keyed_df.columns), _ENTRY_STATE),
            key_names,
            rule,
        )
    )


def _run(sorted_df: DataFrame, keys: list[str], rule: ScanRule) -> DataFrame:
    """Apply the rule to sorted records. A record with an ``_ENTRY_STATE`` resumes a group from another task."""
    input_schema = sorted_df.drop(_ENTRY_STATE).schema
    result_schema = to_struct_type(rule.schema)
    input_cols = input_schema.names
    arrow_schema = to_arrow_schema(result_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = state = None
        for batch in filter(len, batches):
            records = batch.select(input_cols)
            results = []
            offset = 0
            entry_states = (
                batch[_ENTRY_STATE]
                if batch.num_columns > len(input_cols)
                else pa.nulls(len(batch))
            )
            for key, group_batch in iter_key_runs([records], keys):
                if key != current_key:
                    entry_state = entry_states[offset].as_py()
                    current_key = key
                    state = (
                        rule.start()
                        if entry_state is None
                        else pickle.loads(entry_state)
                    )
                values, state = rule.run(state, group_batch)
                results.append(pa.RecordBatch.from_pydict(values, arrow_schema))
                if len(results[-1]) != len(group_batch):
                    raise ValueError(
                        f"the rule gave {len(results[-1])} rows for {len(group_batch)} records"
                    )
                offset += len(group_batch)
            yield pa.record_batch(
                [*records.columns, *pa.concat_batches(results).columns],
                input_cols + result_schema.names,
            )

    return sorted_df.mapInArrow(
        scan_partition, StructType([*input_schema, *result_schema])
    )


def _compute_slice_effects(
    sliced_df: DataFrame, keys: list[str], combiner: ScanCombiner
) -> DataFrame:
    """Return one row per group and slice, with its keys, first ``SERIAL`` and combined effect."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_batches in iter_groups(batches, keys):
            first_batch = next(group_batches)
            records = (
                batch.drop_columns([SLICE, SERIAL])
                for batch in chain([first_batch], group_batches)
            )
            effect = reduce(combiner.chain, map(combiner.summarise, records))
            first_row = first_batch[:1].select([*keys, SERIAL])
            yield first_row.append_column(
                _EFFECT, pa.array([cloudpickle.dumps(effect)])
            )

    return sliced_df.mapInArrow(
        summarize_partition,
        sliced_df.select(*columns(keys), SERIAL).schema.add(_EFFECT, "binary"),
    )


def _compute_entry_states(
    effects_df: DataFrame, keys: list[str], rule: ScanRule
) -> DataFrame:
    """Return the state before each row of :func:`_compute_slice_effects`, keyed by ``SERIAL``."""

    def apply_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_batches in iter_groups(batches, keys):
            state = rule.start()
            for batch in group_batches:
                entry_states = []
                for effect in batch[_EFFECT].to_pylist():
                    entry_states.append(cloudpickle.dumps(state))
                    state = rule.shortcut.apply(state, pickle.loads(effect))
                yield pa.record_batch(
                    {SERIAL: batch[SERIAL], _ENTRY_STATE: entry_states}
                )

    sorted_df = effects_df.repartition(*columns(keys)).sortWithinPartitions(SERIAL)
    return sorted_df.mapInArrow(
        apply_effects, f"{SERIAL} bigint, {_ENTRY_STATE} binary"
    )
