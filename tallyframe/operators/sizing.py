"""Size checks that choose between a plan for small tables and a plan for tables of any size."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from tallyframe.functions.columns import column, columns
from tallyframe.storage import checkpoint

# Spark's broadcast threshold is meant for compressed files. In-memory rows may exceed it by this factor.
_UNCOMPRESSED_FACTOR = 8

_BYTES_PER_FIELD = 8
_BYTES_PER_PART = 256 * 1024 * 1024
_MIN_PARTS = 8


class SizedDataFrame(NamedTuple):
    """A checkpointed DataFrame and its measured in-memory size in bytes."""

    rows: DataFrame
    size: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast. False if the session disables broadcasts."""
        return self.size <= _UNCOMPRESSED_FACTOR * _broadcast_threshold(
            self.rows.sparkSession
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")


def measure(df: DataFrame) -> SizedDataFrame:
    """Eagerly checkpoint an aggregate and measure it in the same pass, so joins can use its actual size.

    Spark assumes that an aggregate is about as large as its input. By default it would shuffle a large
    table to join it with a small summary of itself, or broadcast the table instead of the summary.
    """
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, F.sum(estimate_row_bytes(df.schema)).alias("size"))
    )
    return SizedDataFrame(checkpointed_df, observation.get["size"] or 0)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    size = lit(_BYTES_PER_FIELD * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(column(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            size += zeroifnull(octet_length(to_json(column(field.name))))
    return size


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _broadcast_threshold(df.sparkSession)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, so expensive per-row work is not left to one or two tasks.

    Large tables already have enough partitions and are not shuffled.
    """
    if not is_broadcastable(df):
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *columns(df.columns)
    )


def default_partition_count(df: DataFrame) -> int:
    """Return a default number of shards, buckets or files that scales with the table size."""
    return max(estimated_bytes(df) // _BYTES_PER_PART + 1, _MIN_PARTS)


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return the number of tasks needed to average at most ``rows_per_task`` rows per task.

    Runs a count, because compressed file size is a poor predictor of row count.
    """
    return max(math.ceil(df.count() / rows_per_task), 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
