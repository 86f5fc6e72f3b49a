"""Co-bucketed tables that can be joined on the bucket key without a shuffle.

Spark reads each bucket with a single task, so a hot key would make its bucket the bottleneck of every later
join. Hot keys are therefore stored in a separate partition, using the same set of keys in every table.
Regular keys use a bucketed join, while read parallelism for the hot partition scales with its size.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    when,
)

from tallyframe.functions.columns import column, columns, group_key
from tallyframe.operators.skew import SHARE, hot_key_shares, salt_hash
from tallyframe.storage import checkpoint

KEY_CLASS_COLUMN = "key_class"
HOT_KEY_CLASS = "hot"
REGULAR_KEY_CLASS = "ordinary"

# Spark's default maximum number of buckets per table.
MAX_BUCKETS = 100_000


class BucketedTable(NamedTuple):
    """A catalog table name and its bucket column."""

    name: str
    key: str


def write_cobucketed_tables(
    tables: Mapping[BucketedTable, DataFrame], num_buckets: int
) -> None:
    """Create managed tables with the same number of buckets. A key that fills half a bucket counts as hot.

    Each hot key gets one salt value per bucket it would fill. The key shares sum to one, so a table has at
    most three files per bucket on average.
    """
    key_dfs = [
        df.select(column(table.key).alias("_hot_key")) for table, df in tables.items()
    ]
    all_keys_df = reduce(lambda acc, key_df: acc.union(key_df), key_dfs)
    hot_keys_df = checkpoint(
        hot_key_shares(all_keys_df, ["_hot_key"], 0.5 / num_buckets)
    )
    num_salts = coalesce(ceil(col(SHARE) * num_buckets), lit(1))
    for table, df in tables.items():
        # Bucketing also uses ``hash``, so each task writes one bucket plus salted rows of preceding buckets.
        partition_id = pmod(
            F.hash(column(table.key)) + pmod(salt_hash(df), num_salts), num_buckets
        ).cast("int")
        repartitioned_df = (
            df.join(
                broadcast(hot_keys_df),
                column(table.key).eqNullSafe(col("_hot_key")),
                "left",
            )
            .withColumns(
                {
                    KEY_CLASS_COLUMN: when(isnull(SHARE), REGULAR_KEY_CLASS).otherwise(
                        HOT_KEY_CLASS
                    ),
                    "_task": partition_id,
                }
            )
            .repartitionById(num_buckets, "_task")
            .drop("_hot_key", SHARE, "_task")
        )
        writer = (
            repartitioned_df.write.partitionBy(KEY_CLASS_COLUMN)
            .bucketBy(num_buckets, table.key)
            .sortBy(table.key)
        )
        writer.saveAsTable(table.name, "parquet")


def count_join_matches(
    spark: SparkSession,
    left: BucketedTable,
    right: BucketedTable,
    group_cols: Sequence[str],
) -> DataFrame:
    """Join the per-key row counts of two co-bucketed tables, avoiding many-to-many row explosion.

    Returns one row per matched key and combination of the right table's ``group_cols``. Each row contains
    those columns, ``left_rows`` and ``right_rows``, and represents ``left_rows * right_rows`` joined rows.
    """
    joined_dfs = []
    for key_class in (REGULAR_KEY_CLASS, HOT_KEY_CLASS):
        left_counts_df = _count_rows_by_key(spark, left, key_class, [], "left_rows")
        right_counts_df = _count_rows_by_key(
            spark, right, key_class, group_cols, "right_rows"
        )
        joined_dfs.append(left_counts_df.join(right_counts_df, "_key").drop("_key"))
    return joined_dfs[0].unionByName(joined_dfs[1])


def _count_rows_by_key(
    spark: SparkSession,
    table: BucketedTable,
    key_class: str,
    group_cols: Sequence[str],
    count_col: str,
) -> DataFrame:
    df = spark.table(table.name).filter(
        (col(KEY_CLASS_COLUMN) == key_class) & column(table.key).isNotNull()
    )
    # Grouping by anything but the raw bucket column makes Spark split the scan by file size, not by bucket.
    key = group_key([table.key]) if key_class == HOT_KEY_CLASS else column(table.key)
    return df.groupBy(key.alias("_key"), *columns(group_cols)).agg(
        count("*").alias(count_col)
    )
