"""Moments for arbitrary grouping sets over many factors, each rolled up from its smallest parent.

``GROUPING SETS`` replicates every row once per grouping. Here rows are replicated only for a few parents:
unions of groupings with low enough cardinality for map-side aggregation. All other groupings are rolled up
from aggregated cells: factor pairs from such a parent, a single factor from its smallest pair, and so on.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    get,
    map_from_arrays,
    struct,
    transform,
    when,
)

from tallyframe.functions.columns import column, columns
from tallyframe.literals import constant
from tallyframe.operators import moments
from tallyframe.operators.moments import MOMENTS, SAMPLE_DDOF
from tallyframe.operators.sizing import repartition_if_small
from tallyframe.storage import materialize

Grouping = frozenset[str]

# Column listing the factors a row is grouped by, in the same order as the full factor list.
GROUPED_BY = "grouped_by"

MAX_PARENT_CELLS = 50_000

# Each task shuffles its own partial aggregate of every cell, so it should have at least this many rows per cell.
_MIN_ROWS_PER_CELL = 50
_GROUPING_INDEX = "_grouping"


def grouping_moments(
    df: DataFrame,
    factors: Sequence[str],
    target: str,
    groupings: Iterable[Iterable[str]],
    max_parent_cells: int = MAX_PARENT_CELLS,
) -> DataFrame:
    """Return a moments table of ``target`` keyed by ``GROUPED_BY`` and all factors, null where rolled up.

    A grouping is any subset of ``factors``, or empty for the grand total. Duplicate groupings are ignored, and
    empty input gives an empty result. ``df`` is evaluated once: its factor and target columns are materialized
    while the factor cardinalities are estimated. These estimates and ``max_parent_cells`` only determine the
    parent groupings and do not affect the result.
    """
    requested = list(dict.fromkeys(map(frozenset, groupings)))
    if not requested or not frozenset().union(*requested) <= set(factors):
        raise ValueError(
            f"expected one or more groupings of the factors {list(factors)}"
        )
    observation = Observation()
    cardinality_aggs = [
        approx_count_distinct(struct(column(name))).alias(name) for name in factors
    ]
    projected_df = df.select(*columns(factors), column(target).alias("_target"))
    materialized_df = materialize(
        projected_df.observe(
            observation, F.count("*").alias("_rows"), *cardinality_aggs
        ),
        "factors",
    )
    rows_per_core = (
        observation.get["_rows"] // df.sparkSession.sparkContext.defaultParallelism
    )
    parents = choose_parent_groupings(
        requested,
        observation.get,
        min(max_parent_cells, rows_per_core // _MIN_ROWS_PER_CELL),
    )

    all_groupings = list(dict.fromkeys([*requested, *parents]))
    index_by_grouping = {
        grouping: index for index, grouping in enumerate(all_groupings)
    }
    keys = [_GROUPING_INDEX, *factors]
    parent_indices = constant(
        [index_by_grouping[parent] for parent in parents], "array<int>"
    )
    expanded_df = _expand_grouping_sets(
        repartition_if_small(materialized_df), parent_indices, factors, all_groupings
    )
    rollup_dfs = [
        materialize(moments.cell_moments(expanded_df, keys, "_target"), "groupings")
    ]
    cell_counts, pending = {}, set(requested) - set(parents)
    while pending and observation.get["_rows"]:
        cell_counts |= {
            all_groupings[index]: count
            for index, count in rollup_dfs[-1]
            .groupBy(_GROUPING_INDEX)
            .count()
            .collect()
        }
        ready = [
            grouping
            for grouping in pending
            if not any(grouping < other for other in pending)
        ]
        children = defaultdict(list)
        for grouping in ready:
            smallest_parent = min(
                (computed for computed in cell_counts if grouping < computed),
                key=cell_counts.get,
            )
            children[smallest_parent].append(index_by_grouping[grouping])
        parents_df = reduce(DataFrame.union, rollup_dfs).filter(
            _grouping_index_in(index_by_grouping[parent] for parent in children)
        )
        child_indices = constant(
            [children[grouping] for grouping in all_groupings], "array<array<int>>"
        )[col(_GROUPING_INDEX)]
        merged_df = moments.merge_moments(
            _expand_grouping_sets(parents_df, child_indices, factors, all_groupings),
            keys,
        )
        rollup_dfs.append(materialize(merged_df, "groupings"))
        pending -= set(ready)

    factor_names = constant(
        [[name for name in factors if name in grouping] for grouping in requested],
        "array<array<string>>",
    )
    result_df = reduce(DataFrame.union, rollup_dfs).filter(
        col(_GROUPING_INDEX) < len(requested)
    )
    return result_df.select(
        get(factor_names, col(_GROUPING_INDEX)).alias(GROUPED_BY),
        *columns(factors),
        *MOMENTS,
    )


def grouping_stats(moments_df: DataFrame, ddof: int = SAMPLE_DDOF) -> DataFrame:
    """Convert :func:`grouping_moments` output to ``GROUPED_BY``, string ``levels``, ``n``, ``mean``, ``variance``."""
    factors = moments.get_key_columns(moments_df.drop(GROUPED_BY))
    level_strings = array(*[level.cast("string") for level in columns(factors)]).cast(
        "array<string>"
    )
    level_by_factor = map_from_arrays(constant(factors, "array<string>"), level_strings)
    return moments_df.select(
        GROUPED_BY,
        transform(GROUPED_BY, lambda name: level_by_factor[name]).alias("levels"),
        col(moments.COUNT).alias("n"),
        moments.mean().alias("mean"),
        moments.variance(ddof).alias("variance"),
    )


def choose_parent_groupings(
    requested: Sequence[Grouping], cardinalities: Mapping[str, int], max_cells: int
) -> list[Grouping]:
    """Greedily choose a few parent groupings that cover all ``requested`` ones, given factor ``cardinalities``.

    The largest uncovered grouping is merged with others as long as it stays within ``max_cells``, preferring
    merges that cover the most groupings for the smallest increase in cell count.
    """

    def estimate_cells(grouping: Grouping) -> int:
        return math.prod(max(cardinalities[name], 2) for name in grouping)

    def score_candidate(candidate: Grouping) -> float:
        return sum(grouping <= candidate for grouping in uncovered) / math.log(
            estimate_cells(candidate - parents[-1])
        )

    uncovered, parents = sorted(requested, key=estimate_cells, reverse=True), []
    while uncovered:
        parents.append(uncovered[0])
        while True:
            uncovered = [
                grouping for grouping in uncovered if not grouping <= parents[-1]
            ]
            candidates = dict.fromkeys(parents[-1] | grouping for grouping in uncovered)
            eligible = [
                candidate
                for candidate in candidates
                if estimate_cells(candidate) <= max_cells
            ]
            if not eligible:
                break
            parents[-1] = max(eligible, key=score_candidate)
    return parents


def _expand_grouping_sets(
    df: DataFrame,
    indices: Column,
    factors: Sequence[str],
    all_groupings: Sequence[Grouping],
) -> DataFrame:
    """Replicate each row once per grouping in ``indices``, setting factors outside that grouping to null."""
    indices_by_factor = {
        name: [
            index for index, grouping in enumerate(all_groupings) if name in grouping
        ]
        for name in factors
    }
    masked_factors = {
        name: when(_grouping_index_in(indices_by_factor[name]), column(name))
        for name in factors
    }
    return df.withColumn(_GROUPING_INDEX, explode(indices)).withColumns(masked_factors)


def _grouping_index_in(indices: Iterable[int]) -> Column:
    return col(_GROUPING_INDEX).isin(*indices)
