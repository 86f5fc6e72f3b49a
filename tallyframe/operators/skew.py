"""Hot key detection and salting for skewed joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tallyframe.functions.columns import all_of, column, columns, group_key
from tallyframe.functions.numbers import exact_fraction_of
from tallyframe.operators.sizing import measure, get_shuffle_partitions

# Fraction of the join keys sampled to detect hot keys. The sample only affects partitioning; every row is
# joined regardless.
PROBE_FRACTION = 0.01

# A salt bucket is a quarter of an average task, so a few buckets colliding in one task do not cause skew.
_PIECES_PER_TASK = 4

# Fewer sampled rows than this are not enough evidence that a key is hot.
_MIN_PROBED_ROWS = 10

SHARE = "_share"

_KEY = "_hot_key"


class JoinSide(NamedTuple):
    """Names of the helper columns that :func:`salt_hot_keys` uses for one side of a join."""

    piece: str
    pieces: str
    repeated: str
    copies: str


LEFT = JoinSide("_left_piece", "_left_pieces", "_left_repeated", "_left_copies")
RIGHT = JoinSide("_right_piece", "_right_pieces", "_right_repeated", "_right_copies")


def flag_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, name: str
) -> DataFrame:
    """Add a Boolean column ``name`` that flags rows whose key is in the result of :func:`find_hot_keys`."""
    lookup_df = broadcast(
        hot_keys_df.select(group_key(hot_keys_df.columns).alias(_KEY))
    )
    joined_df = rows.join(lookup_df, group_key(keys) == col(_KEY), "left")
    return joined_df.withColumn(name, col(_KEY).isNotNull()).drop(_KEY)


def find_hot_keys(rows: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Return the keys, including null, that account for more than ``share`` of all rows by exact count.

    There are fewer than ``1 / share`` such keys regardless of table size, so they are safe to broadcast.
    """
    return hot_key_shares(rows, keys, share).drop(SHARE)


def hot_key_shares(
    rows: DataFrame, keys: Sequence[str], share: float, min_rows: float = 0
) -> DataFrame:
    """Like :func:`find_hot_keys`, but require more than ``min_rows`` rows and include each key's ``SHARE``."""
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    counts_df = rows.groupBy(*columns(keys)).agg(count("*").alias("_rows"))
    total_rows = counts_df.agg(F.sum("_rows")).scalar()
    hot_keys_df = counts_df.filter(
        (col("_rows") > exact_fraction_of(total_rows, share))
        & (col("_rows") > min_rows)
    )
    return hot_keys_df.withColumn(SHARE, col("_rows") / total_rows).drop("_rows")


def probe_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = 0, min_tasks: int = 1
) -> DataFrame | None:
    """Return the keys that would fill a quarter of a task and have about ``min_rows`` or more, or ``None``.

    Counts come from a sample, so use the result to choose how groups are processed, not to filter them. There
    are at most four keys per task, for the larger of the session's shuffle partitions and ``min_tasks``.
    """
    num_tasks = max(get_shuffle_partitions(rows.sparkSession), min_tasks)
    sample_df = rows.select(*columns(keys)).sample(PROBE_FRACTION, seed=0)
    min_sampled_rows = max(min_rows * PROBE_FRACTION, _MIN_PROBED_ROWS)
    hot_keys = measure(
        hot_key_shares(
            sample_df, keys, 1 / (num_tasks * _PIECES_PER_TASK), min_sampled_rows
        ).drop(SHARE)
    )
    return hot_keys.rows if hot_keys.size else None


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with regular keys and rows with hot keys. ``hot_keys_df`` must fit in a broadcast."""
    lookup_df = broadcast(
        hot_keys_df.select(group_key(hot_keys_df.columns).alias(_KEY))
    )
    join_condition = group_key(keys) == col(_KEY)
    return rows.join(lookup_df, join_condition, "left_anti"), rows.join(
        lookup_df, join_condition, "left_semi"
    )


def plan_salt_buckets(
    left_keys_df: DataFrame, right_keys_df: DataFrame | None
) -> DataFrame | None:
    """Return the number of salt buckets per side for each hot join key, or ``None`` if no key is hot.

    Every hot key exceeds one bucket, so the plan has at most four rows per shuffle partition. It is
    checkpointed because both sides of the join must see the same plan, even after a retry.
    """
    num_tasks = get_shuffle_partitions(left_keys_df.sparkSession)
    sample_df = _sample_join_keys(left_keys_df, on_left=True)
    if right_keys_df is not None:
        sample_df = sample_df.union(_sample_join_keys(right_keys_df, on_left=False))
    counts_df = sample_df.groupBy(_KEY).agg(
        count_if("on_left").alias("left_rows"),
        count_if(~col("on_left")).alias("right_rows"),
    )
    total_rows = F.sum(col("left_rows") + col("right_rows"))
    rows_per_bucket = counts_df.agg(
        ceil(total_rows / (num_tasks * _PIECES_PER_TASK))
    ).scalar()
    hot_keys_df = counts_df.filter(
        greatest("left_rows", "right_rows") > rows_per_bucket
    )
    salt_plan = measure(
        hot_keys_df.select(
            _KEY,
            ceil(col("left_rows") / rows_per_bucket).cast("int").alias(LEFT.pieces),
            ceil(col("right_rows") / rows_per_bucket).cast("int").alias(RIGHT.pieces),
        )
    )
    return salt_plan.rows if salt_plan.size else None


def get_salted_keys(salt_plan_df: DataFrame) -> DataFrame:
    """Return the hot keys from :func:`plan_salt_buckets` in the format :func:`split_by_hot_keys` expects."""
    return salt_plan_df.select(f"{_KEY}.*")


def _sample_join_keys(keys: DataFrame, on_left: bool) -> DataFrame:
    return keys.sample(PROBE_FRACTION, seed=0).select(
        group_key(keys.columns).alias(_KEY), lit(on_left).alias("on_left")
    )


def salt_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    salt_plan_df: DataFrame,
    side: JoinSide,
    nulls_match: bool,
) -> DataFrame:
    """Add the salt columns ``LEFT.piece`` and ``RIGHT.piece`` to one side of a join as extra join keys.

    Each row is assigned one bucket on its own side and replicated across all buckets of the other side, so
    each matching pair is joined exactly once. ``side.repeated`` flags the replicas and ``side.copies`` counts
    them. An unmatched replica does not mean that the original row is unmatched.
    """
    other_side = RIGHT if side == LEFT else LEFT
    can_match = (
        lit(True) if nulls_match else all_of(column(key).isNotNull() for key in keys)
    )
    own_buckets = greatest(col(side.pieces), lit(1))
    other_buckets = greatest(when(can_match, col(other_side.pieces)), lit(1))
    return rows.join(
        broadcast(salt_plan_df), group_key(keys) == col(_KEY), "left"
    ).select(
        *columns(rows.columns),
        (other_buckets > 1).alias(side.repeated),
        other_buckets.alias(side.copies),
        when(own_buckets > 1, pmod(salt_hash(rows), own_buckets))
        .otherwise(0)
        .alias(side.piece),
        explode(sequence(lit(0), other_buckets - 1)).alias(other_side.piece),
    )


def salt_hash(rows: DataFrame) -> Column:
    """Return a hash that spreads out the rows of one key and is stable across task retries.

    The input partition ID separates exact duplicates. Floating-point columns are excluded because recomputed
    sums may differ in their last bit.
    """
    stable_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    ]
    return F.hash(spark_partition_id(), *columns(stable_cols))
