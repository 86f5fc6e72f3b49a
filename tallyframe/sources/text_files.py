"""Read raw text files with line numbers, so that load errors can identify the malformed line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tallyframe.operators.joins import join_group_summary
from tallyframe.storage import materialize


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, a 1-based ``line_no`` and ``line_text`` for all files under ``path``.

    Large files are still read and numbered in parallel. Only the per-block line counts are shuffled.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_block_start"),
        monotonically_increasing_id().alias("_serial"),
        col("value").alias("line_text"),
    )
    # Materialize to pin the generated IDs: they are consecutive within a block, but may change between scans.
    lines_df = materialize(lines_df, "lines")
    block_keys = ["file_name", "_block_start"]
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("_lines"), F.max("_serial").alias("_last")
    )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_block_start")
    )
    offsets_df = block_stats_df.select(
        *block_keys, (cumulative_lines - col("_last")).alias("_shift")
    )
    line_no = (col("_serial") + col("_shift")).alias("line_no")
    return join_group_summary(lines_df, offsets_df, block_keys).select(
        "file_name", line_no, "line_text"
    )
