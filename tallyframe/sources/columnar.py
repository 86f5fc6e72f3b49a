"""Read Parquet with stable row IDs and control file sizes on write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, substring_index, xxhash64
from pyspark.sql.types import StructType

from tallyframe.functions.columns import columns
from tallyframe.operators.sizing import estimated_bytes, default_partition_count
from tallyframe.operators.skew import salt_hash

ROW_ID = "_row_id"

_SMALL_WRITE_BYTES = 32 * 1024 * 1024


def read_parquet_with_row_ids(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet file or directory and add a ``ROW_ID`` column that is unique even for duplicate rows.

    The ID combines a hash of the file path with the row index. It is stable across runs and retries,
    regardless of input splits, and does not change if the table moves to another parent directory.
    """
    relative_path = substring_index(
        "_metadata.file_path", "/" + path.rstrip("/").rsplit("/", 1)[-1], -1
    )
    row_id = struct(xxhash64(relative_path).alias("file"), col("_metadata.row_index"))
    return spark.read.schema(schema).parquet(path).withColumn(ROW_ID, row_id)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition to avoid every task writing to every partition directory.

    Oversized partitions are split across tasks. The rebalance hint does this without an extra pass, but would
    send a small table to one task that writes all files sequentially, so small tables are range-partitioned.
    """
    if not partition_by:
        return rows
    if estimated_bytes(rows) <= _SMALL_WRITE_BYTES:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        salted_df = rows.withColumn("_scatter", salt_hash(rows))
        return salted_df.repartitionByRange(
            parallelism, *columns(partition_by), "_scatter"
        ).drop("_scatter")
    return rows.hint("rebalance", *columns(partition_by))


def write_partitioned(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a new partitioned Parquet table. Null values get their own partition directory."""
    rebalance_for_write(rows, partition_by).write.partitionBy(*partition_by).parquet(
        path
    )


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Write ``rows`` using dynamic partition overwrite, leaving all other partitions unchanged."""
    writer = rebalance_for_write(rows, partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def compact_files(
    spark: SparkSession, source: str, output: str, *, files: int | None = None
) -> DataFrame:
    """Compact small Parquet files into fewer, larger files at ``output`` without a shuffle.

    ``files`` caps the file count and by default scales with the table size. Returns the compacted copy.
    """
    df = spark.read.parquet(source)
    df.coalesce(files or default_partition_count(df)).write.parquet(output)
    return spark.read.schema(df.schema).parquet(output)
