"""Seeded samples and splits that do not depend on how a table is partitioned.

Spark's ``sample`` and ``randomSplit`` depend on row position within a partition, so their results change with
the number of cores and, after a shuffle, with retries. Here each row's random value is a hash of the seed and
a unique column: a key, or the row ID that ``read_parquet_with_row_ids`` adds to tables without one.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    signum,
    struct,
    xxhash64,
)

from tallyframe.functions.columns import column, columns
from tallyframe.functions.numbers import exact_fraction_of
from tallyframe.operators.joins import join_group_summary
from tallyframe.operators.ranking import (
    BEFORE,
    GROUP_SIZE,
    covers_position,
    with_positions,
)

# A double has 53 bits of precision.
_RANDOM_BITS = 53


def draw(row_id_col: str, seed: int) -> Column:
    """Return a uniform pseudorandom value in [0, 1), determined by the row ID and the seed."""
    row_hash = xxhash64(lit(seed).cast("bigint"), column(row_id_col))
    return shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) / float(2**_RANDOM_BITS)


def sample_rows(
    df: DataFrame, row_id_col: str, fraction: float, seed: int
) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    _validate_fraction(fraction)
    return df.filter(draw(row_id_col, seed) < fraction)


def sample_with_replacement(
    df: DataFrame, row_id_col: str, fraction: float, seed: int
) -> DataFrame:
    """Repeat each row a Poisson-distributed number of times, with mean ``fraction``."""
    _validate_fraction(fraction)
    # With a mean of at most 1, the probability of more than 20 copies is below the resolution of ``draw``.
    poisson_pmf = [
        math.exp(-fraction) * fraction**k / math.factorial(k) for k in range(20)
    ]
    with_random_df = df.withColumn("_draw", draw(row_id_col, seed))
    num_copies = _bucket_index(col("_draw"), list(accumulate(poisson_pmf)))
    return with_random_df.withColumn(
        "_draw", explode(array_repeat(lit(0), num_copies))
    ).drop("_draw")


def sample_stratified(
    df: DataFrame,
    row_id_col: str,
    stratum_col: str,
    fractions: Mapping[object, float],
    seed: int,
) -> DataFrame:
    """Sample each stratum at its given fraction. Unlisted strata are dropped; a ``None`` key matches null."""
    is_sampled = lit(False)
    for stratum, fraction in fractions.items():
        _validate_fraction(fraction)
        is_sampled |= column(stratum_col).eqNullSafe(stratum) & (
            draw(row_id_col, seed) < fraction
        )
    return df.filter(is_sampled)


def assign_splits(
    df: DataFrame,
    row_id_col: str,
    weights: Sequence[float],
    seed: int,
    output_col: str = "split_no",
) -> DataFrame:
    """Assign each row a 0-based split index, with probabilities proportional to ``weights``."""
    if min(weights, default=-1) < 0 or sum(weights) == 0:
        raise ValueError(
            f"weights must not be negative and must not all be zero: {list(weights)}"
        )
    boundaries = [weight / sum(weights) for weight in accumulate(weights[:-1])]
    return df.select(
        _bucket_index(draw(row_id_col, seed), boundaries).alias(output_col), "*"
    )


def random_split(
    df: DataFrame, row_id_col: str, weights: Sequence[float], seed: int
) -> list[DataFrame]:
    """Return the splits from :func:`assign_splits`, disjoint and exhaustive even if evaluated separately."""
    assigned_df = assign_splits(df, row_id_col, weights, seed, "_split")
    return [
        assigned_df.filter(col("_split") == index).drop("_split")
        for index in range(len(weights))
    ]


def sample_stratified_exact(
    df: DataFrame, row_id_col: str, strata: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample the ``ceil(N * fraction)`` rows with the lowest random values from each stratum of N rows.

    The cutoff value is close to ``fraction``, so values are counted in bands that double in width with
    their distance from it. Only the band containing the cutoff is sorted, which is about ``sqrt(N)`` rows.
    The full table is then filtered by the cutoff instead of being ranked.
    """
    _validate_fraction(fraction)
    keyed_df = df.withColumn(
        "_ticket", struct(draw(row_id_col, seed).alias("draw"), column(row_id_col))
    )
    distance = col("_ticket.draw") - fraction
    band = signum(distance) * ceil(log2(1 + F.abs(distance) * float(2**_RANDOM_BITS)))
    sort_keys_df = keyed_df.select(
        *columns(strata), "_ticket", band.cast("int").alias("_band")
    )

    band_sizes_df = sort_keys_df.groupBy(*columns(strata), "_band").agg(
        count("*").alias("_size")
    )
    sample_size = ceil(exact_fraction_of(col(GROUP_SIZE), fraction)).cast("bigint")
    cutoff_bands_df = (
        with_positions(
            band_sizes_df, strata, [col("_band")], col("_size"), small_groups=True
        )
        .filter(covers_position(sample_size, col("_size")))
        .select(
            *columns(strata),
            "_band",
            (sample_size - col(BEFORE)).alias("_still_needed"),
        )
    )
    band_window = Window.partitionBy(*columns(strata)).orderBy("_ticket")
    cutoffs_df = (
        join_group_summary(sort_keys_df, cutoff_bands_df, [*strata, "_band"])
        .withColumn("_place", row_number().over(band_window))
        .filter(col("_place") == col("_still_needed"))
        .select(*columns(strata), col("_ticket").alias("_last_ticket"))
    )
    sampled_df = join_group_summary(keyed_df, cutoffs_df, strata).filter(
        col("_ticket") <= col("_last_ticket")
    )
    return sampled_df.select(*columns(df.columns))


def _bucket_index(value: Column, boundaries: Sequence[float]) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``value``."""
    return sum(((value >= boundary).cast("int") for boundary in boundaries), lit(0))


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must be between 0 and 1, not {fraction}")
