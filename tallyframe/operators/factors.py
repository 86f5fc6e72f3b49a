"""Statistics of a numeric target grouped by categorical factors.

A *factor* is a categorical column and a *level* is one of its values, including null. A *cell* fixes the level
of every factor, and a *marginal* fixes exactly one. A *cube* has a row for every subset of the factors and
combination of their levels. Its ``grouping_id`` is a bitmask of the rolled-up factors, with the first factor
as the most significant bit. Rolled-up factors display a label but are identified only by ``grouping_id``, so
real levels may be null or equal to the label.

Most functions take the moments table produced by :func:`tallyframe.operators.moments.cell_moments`.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    element_at,
    floor,
    getbit,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyframe.functions.columns import column, columns, matches_values
from tallyframe.operators import moments
from tallyframe.operators.joins import join_tables
from tallyframe.operators.moments import COUNT, MOMENTS, POPULATION_DDOF, SAMPLE_DDOF
from tallyframe.operators.ranking import (
    covers_position,
    lower_median_position,
    upper_median_position,
    with_positions,
)

GROUPING_ID = "grouping_id"
LEVEL_KEYS = ("factor", "level")
ROLLUP_LABEL = "ALL"

# Each cell contributes to 2 ** factors cube rows, so wider cubes require opting in with ``max_factors``.
MAX_CUBE_FACTORS = 12

# Size of the KLL quantile sketches. Their rank error stays below 0.03% with 99% confidence.
_SKETCH_SIZE = 12000
_SKETCHES_PER_MERGE = 256


def compute_grouping_id(factors: Sequence[str], fixed_factors: Collection[str]) -> int:
    """Return the ``grouping_id`` of the cube rows that group by ``fixed_factors`` and roll up the rest."""
    unknown_factors = set(fixed_factors) - set(factors)
    if unknown_factors:
        raise ValueError(
            f"not among the factors {list(factors)}: {sorted(unknown_factors)}"
        )
    return sum(
        1 << bit
        for bit, factor in enumerate(reversed(factors))
        if factor not in fixed_factors
    )


def labelled_cube(
    df: DataFrame,
    factors: Sequence[str],
    aggregates: Sequence[Column],
    label: str = ROLLUP_LABEL,
    max_factors: int = MAX_CUBE_FACTORS,
) -> DataFrame:
    """Build a cube with the factors as strings, followed by ``grouping_id`` and the given aggregates."""
    if not 0 < len(factors) <= max_factors:
        raise ValueError(f"a cube takes 1 to {max_factors} factors, not {len(factors)}")
    cube_df = df.cube(*columns(factors)).agg(
        F.grouping_id().cast("bigint").alias(GROUPING_ID), *aggregates
    )
    return cube_df.withColumns(
        {
            factor: when(getbit(GROUPING_ID, lit(bit)) == 1, label).otherwise(
                _cast_to_level(factor)
            )
            for bit, factor in enumerate(reversed(factors))
        }
    )


def cube_stats(
    cells_df: DataFrame,
    ddof: int = SAMPLE_DDOF,
    label: str = ROLLUP_LABEL,
    max_factors: int = MAX_CUBE_FACTORS,
) -> DataFrame:
    """Build a cube of count ``n``, ``mean`` and ``variance``, expanding pre-aggregated cells instead of raw rows."""
    factors = moments.get_key_columns(cells_df)
    cube_df = labelled_cube(
        cells_df, factors, moments.merged_moments(), label, max_factors
    )
    return cube_df.select(*columns(factors), GROUPING_ID, *_summary_stat_columns(ddof))


def cube_row(
    df: DataFrame,
    factors: Sequence[str],
    target: str,
    fixed_levels: Mapping[str, object],
    ddof: int = POPULATION_DDOF,
    label: str = ROLLUP_LABEL,
) -> DataFrame:
    """Compute the cube row for ``fixed_levels``, with other factors rolled up, without building the full cube.

    The filter is pushed down to the scan. The result is empty if no input row matches.
    """
    filtered_df = df.filter(matches_values(fixed_levels)).withColumns(
        {
            factor: _cast_to_level(factor) if factor in fixed_levels else lit(label)
            for factor in factors
        }
    )
    grouping_id = (
        lit(compute_grouping_id(factors, fixed_levels))
        .cast("bigint")
        .alias(GROUPING_ID)
    )
    moments_df = moments.cell_moments(filtered_df, factors, target)
    return moments_df.select(
        *columns(factors), grouping_id, *_summary_stat_columns(ddof)
    )


def level_stats(cells_df: DataFrame, ddof: int = POPULATION_DDOF) -> DataFrame:
    """Return ``factor``, ``level``, ``n``, ``mean`` and ``variance`` for every level of every factor."""
    unpivoted_df = unpivot_levels(cells_df, moments.get_key_columns(cells_df), MOMENTS)
    return moments.merge_moments(unpivoted_df, LEVEL_KEYS).select(
        *LEVEL_KEYS, *_summary_stat_columns(ddof)
    )


def cell_stats(
    histogram_df: DataFrame,
    target: str,
    ddof: int = POPULATION_DDOF,
    *,
    interpolate: bool = False,
    few_values: bool = False,
) -> DataFrame:
    """Compute the ``mean``, exact ``median`` and ``variance`` per cell from ``moments.value_histogram`` output.

    For an even count, the median is the lower middle value, or the mean of both if ``interpolate`` is set.
    Set ``few_values`` only if the target has low, bounded cardinality.
    """
    factors = [key for key in moments.get_key_columns(histogram_df) if key != target]
    ranked_df = with_positions(
        histogram_df, factors, [column(target)], col(COUNT), small_groups=few_values
    )
    is_median = covers_position(lower_median_position(), col(COUNT))
    if interpolate:
        is_median |= covers_position(upper_median_position(), col(COUNT))
    cells_df = ranked_df.groupBy(*columns(factors)).agg(
        *moments.merged_moments(), avg(when(is_median, column(target))).alias("median")
    )
    return cells_df.select(
        *columns(factors),
        moments.mean().alias("mean"),
        "median",
        moments.variance(ddof).alias("variance"),
    )


def approximate_median_cube(
    df: DataFrame,
    factors: Sequence[str],
    target: str,
    output_col: str = "median",
    label: str = ROLLUP_LABEL,
) -> DataFrame:
    """Build a cube of the exact count ``n`` and the target's approximate median, within 0.1% rank error.

    Each cell is sketched once in bounded memory, and subtotals are computed by merging the cell sketches. Null
    and NaN are ignored. Infinite values are ranked like any other value, as in an exact median.
    """
    value = column(target).cast("double").alias("_value")
    values_df = df.select(*columns(factors), value).dropna(subset="_value")
    # Sketches are large, so bucket the input partitions to keep a single task from merging all of their sketches.
    bucket_id = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    grouped = values_df.withColumn("_bundle", bucket_id).groupBy(
        *columns(factors), "_bundle"
    )
    sketches_df = grouped.agg(
        kll_sketch_agg_double("_value", _SKETCH_SIZE).alias("_sketch")
    )
    merged_sketch = kll_merge_agg_double("_sketch", _SKETCH_SIZE).alias("_sketch")
    return labelled_cube(sketches_df, factors, [merged_sketch], label).select(
        *columns(factors),
        GROUPING_ID,
        kll_sketch_get_n_double("_sketch").alias("n"),
        kll_sketch_get_quantile_double("_sketch", lit(0.5)).alias(output_col),
    )


def factor_levels(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return the distinct ``factor`` and ``level`` pairs, computed in a single pass."""
    return unpivot_levels(df.select(*columns(factors)).distinct(), factors).distinct()


def level_structs(factors: Sequence[str]) -> Column:
    """Build an array column with one struct of ``factor`` and ``level`` per factor."""
    return array(
        *[
            struct(lit(f).alias("factor"), _cast_to_level(f).alias("level"))
            for f in factors
        ]
    )


def unpivot_levels(
    df: DataFrame, factors: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row into one row per factor, with ``factor``, ``level`` and the ``keep_cols`` columns."""
    return df.select(inline(level_structs(factors)), *columns(keep_cols))


def cube_factors(cube_df: DataFrame) -> list[str]:
    """Return the cube's factor names, which are the columns before ``grouping_id``."""
    return cube_df.columns[: cube_df.columns.index(GROUPING_ID)]


def cube_cells(cube_df: DataFrame) -> DataFrame:
    """Return the cube rows in which no factor is rolled up."""
    return cube_df.filter(col(GROUPING_ID) == 0)


def cube_lookup(
    cube_df: DataFrame, fixed_levels: Mapping[str, str | None]
) -> DataFrame:
    """Look up the row of a precomputed cube that matches ``fixed_levels`` and rolls up all other factors."""
    return cube_df.filter(
        (col(GROUPING_ID) == compute_grouping_id(cube_factors(cube_df), fixed_levels))
        & matches_values(fixed_levels)
    )


def cube_marginals(cube_df: DataFrame) -> DataFrame:
    """Return the cube's single-factor rows as ``factor``, ``level`` and the statistic columns."""
    factors = cube_factors(cube_df)
    stat_cols = cube_df.columns[len(factors) + 1 :]
    grouping_ids = [compute_grouping_id(factors, [factor]) for factor in factors]
    position = array_position(lit(grouping_ids), col(GROUPING_ID)).cast("int")
    return cube_df.filter(col(GROUPING_ID).isin(grouping_ids)).select(
        element_at(lit(factors), position).alias("factor"),
        element_at(array(*columns(factors)), position).alias("level"),
        *columns(stat_cols),
    )


def look_up_levels(levels_df: DataFrame, cube_df: DataFrame) -> DataFrame:
    """Left join the cube's marginal statistics on ``factor`` and ``level``. Unmatched levels get nulls."""
    return join_tables(
        levels_df,
        cube_marginals(cube_df),
        LEVEL_KEYS,
        "left",
        nulls_match=True,
        right_is_unique=True,
    )


def mean_of_cell_means(cube_df: DataFrame) -> DataFrame:
    """Compute the unweighted average of the cell means for each level, ignoring cell size."""
    unpivoted_df = unpivot_levels(cube_cells(cube_df), cube_factors(cube_df), ["mean"])
    return unpivoted_df.groupBy(*LEVEL_KEYS).agg(avg("mean").alias("mean"))


def _cast_to_level(factor: str) -> Column:
    return column(factor).cast("string")


def _summary_stat_columns(ddof: int) -> list[Column]:
    return [
        col(COUNT).alias("n"),
        moments.mean().alias("mean"),
        moments.variance(ddof).alias("variance"),
    ]
