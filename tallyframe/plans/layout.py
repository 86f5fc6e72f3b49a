"""Storage layouts for downstream readers: archiving, partitioning, bucketing and sharding."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, raise_error, when
from pyspark.sql.types import StructType

from tallyframe.datasets.flights import DEST_COL, FLIGHT_COUNT_COL
from tallyframe.datasets.tables import read_table
from tallyframe.jobs import retail
from tallyframe.operators import sharding
from tallyframe.operators.sharding import IS_HOT, SHARD_NO, SHARD_ROW
from tallyframe.operators.sizing import default_partition_count
from tallyframe.sources.bucketed import (
    MAX_BUCKETS,
    BucketedTable,
    count_join_matches,
    write_cobucketed_tables,
)
from tallyframe.sources.catalog import create_scratch_database
from tallyframe.sources.columnar import ROW_ID
from tallyframe.storage import (
    get_filesystem_and_path,
    join_path,
    list_directory,
    require_paths_absent,
    generate_scratch_path,
)

# Sort keys for the rows within each flight shard.
SHARD_ORDER = (DEST_COL, FLIGHT_COUNT_COL)


def retail_parquet_archive(
    spark: SparkSession,
    data_dir: str,
    rows_per_file: int = retail.DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Archive all retail lines as compressed Parquet files of bounded size and read them back."""
    lines_df = read_table(spark, data_dir, "retail_lines")
    return retail.archive_lines(
        lines_df, generate_scratch_path(spark, "archive"), rows_per_file=rows_per_file
    )


RETAIL_PARQUET_ARCHIVE_SQL = "FROM retail_lines"


def people_orc_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the people table, including array columns, to ORC and read it back using the embedded schema."""
    path = generate_scratch_path(spark, "people_orc")
    read_table(spark, data_dir, "people").write.orc(path)
    return spark.read.orc(path)


PEOPLE_ORC_EXPORT_SQL = "FROM people"


def retail_monthly_folders(
    spark: SparkSession, data_dir: str, month: str = "2011-07"
) -> DataFrame:
    """Write all retail lines partitioned by month and read back the partition for ``month``."""
    path = generate_scratch_path(spark, "months")
    retail.write_monthly_partitions(read_table(spark, data_dir, "retail_lines"), path)
    return retail.read_month_partition(spark, path, month)


RETAIL_MONTHLY_FOLDERS_SQL = """
    SELECT *, strftime(invoice_date, '%Y-%m') AS invoice_month
    FROM retail_lines WHERE invoice_month = '2011-07'
"""


def retail_audited_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the retail lines into a table and collect data quality metrics in the same pass."""
    table_name = f"{create_scratch_database(spark, 'audited')}.retail_lines"
    return retail.load_with_audit(
        read_table(spark, data_dir, "retail_lines"), table_name
    )


RETAIL_AUDITED_LOAD_SQL = """
    SELECT count(*) AS line_count, count(*) FILTER (customer_id IS NULL) AS no_customer,
           count(*) FILTER (invoice_date IS NULL) AS no_date,
           count(*) FILTER (unit_price IS NULL OR isnan(unit_price)) AS no_price,
           count(*) FILTER (quantity < 0) AS return_lines,
           count(*) FILTER (file_date > invoice_date::DATE) AS late_lines
    FROM retail_lines
"""


def people_programs_bucketed(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Write people and programs as co-bucketed tables, then count enrolment per school and degree."""
    database = create_scratch_database(spark, "bucketed")
    people_table = BucketedTable(f"{database}.people", "graduate_program")
    programs_table = BucketedTable(f"{database}.programs", "program_id")
    dfs_by_table = {
        people_table: read_table(spark, data_dir, "people"),
        programs_table: read_table(spark, data_dir, "graduate_programs"),
    }
    write_cobucketed_tables(
        dfs_by_table,
        buckets
        or min(default_partition_count(dfs_by_table[people_table]), MAX_BUCKETS),
    )
    # Each person has one row and one program, so per-program counts can be summed without a distinct count.
    match_counts_df = count_join_matches(
        spark, people_table, programs_table, ["school", "degree"]
    )
    return match_counts_df.groupBy("school", "degree").agg(
        F.sum(col("left_rows") * col("right_rows")).alias("pair_count"),
        F.sum("left_rows").alias("person_count"),
    )


PEOPLE_PROGRAMS_BUCKETED_SQL = """
    SELECT school, degree, count(*) AS pair_count, count(DISTINCT person_id) AS person_count
    FROM people JOIN graduate_programs ON graduate_program = program_id GROUP BY ALL
"""


def retail_even_shards(
    spark: SparkSession, data_dir: str, shards: int | None = None
) -> DataFrame:
    """Distribute the retail lines round-robin into nearly equal shards, regardless of input file skew."""
    lines_df = read_table(spark, data_dir, "retail_lines")
    return sharding.shard_round_robin(
        lines_df, shards or default_partition_count(lines_df)
    )


def retail_hot_customer_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int | None = None,
    hot_share: float = 0.03,
) -> DataFrame:
    """Shard the retail lines by customer, spreading hot keys across all shards to limit skew."""
    lines_df = read_table(spark, data_dir, "retail_lines", row_ids=True)
    sharded = sharding.shard_by_key(
        lines_df,
        ["customer_id"],
        ROW_ID,
        shards or default_partition_count(lines_df),
        hot_share,
    )
    return sharded.select(
        SHARD_NO, IS_HOT, "invoice_no", "stock_code", "quantity", "customer_id"
    )


def store_shards(
    sharded: DataFrame, path: str, *, join_runs: bool = False
) -> DataFrame:
    """Write one sorted file per non-empty shard and read the rows back.

    A shard that spans several partitions is written as several sorted runs, ordered by file name.
    With ``join_runs``, the runs go to a scratch directory and are then concatenated into one file per shard.
    """
    spark = sharded.sparkSession
    runs_path = path
    if join_runs:
        require_paths_absent(spark, path)
        runs_path = generate_scratch_path(spark, "shard_runs")
    sorted_df = sharded.sortWithinPartitions(SHARD_NO, SHARD_ROW)
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(
        runs_path, partitionBy=SHARD_NO
    )
    if join_runs:
        _concat_sorted_runs(spark, runs_path, path, sharded.drop(SHARD_NO).schema)
    return spark.read.schema(sharded.schema).parquet(path).select(*sharded.columns)


def _concat_sorted_runs(
    spark: SparkSession, source: str, output: str, schema: StructType
) -> None:
    """Concatenate each shard's sorted runs into one file. Rows are not re-sorted, so no task buffers them."""

    def concat_shard(shard_dir: str) -> None:
        file_names = [
            name
            for name in list_directory(spark, join_path(source, shard_dir))
            if name.startswith("part-")
        ]
        # Read each file separately, since a single directory scan would order them by size instead of name.
        run_dfs = [
            spark.read.schema(schema).parquet(join_path(source, shard_dir, name))
            for name in file_names
        ]
        is_in_order = col(SHARD_ROW) == monotonically_increasing_id() + 1
        validated_row_number = when(is_in_order, col(SHARD_ROW)).otherwise(
            raise_error(f"{shard_dir} was read out of order")
        )
        shard_df = (
            _union_in_order(run_dfs)
            .coalesce(1)
            .withColumn(SHARD_ROW, validated_row_number)
        )
        shard_df.write.option("maxRecordsPerFile", 0).parquet(
            join_path(output, shard_dir)
        )

    file_system, output_dir = get_filesystem_and_path(spark, output)
    file_system.mkdirs(output_dir)
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        list(
            pool.map(
                concat_shard,
                [
                    name
                    for name in list_directory(spark, source)
                    if name.startswith(f"{SHARD_NO}=")
                ],
            )
        )


def _union_in_order(dfs: list[DataFrame]) -> DataFrame:
    mid = len(dfs) // 2
    return (
        _union_in_order(dfs[:mid]).union(_union_in_order(dfs[mid:])) if mid else dfs[0]
    )


def flights_clustered_by_destination(
    spark: SparkSession,
    data_dir: str,
    shards: int | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write the flights as sorted shards clustered by destination, for readers that filter on that column.

    All rows for a destination go to the same shard. Each shard is a single file, even when multiple tasks sort
    it. Pass ``rows_per_file`` to split larger shards into several files.
    """
    flights_df = read_table(spark, data_dir, "flight_routes")
    shards = shards or default_partition_count(flights_df)
    rows_per_task = sharding.ROWS_PER_SORT if rows_per_file is None else rows_per_file
    sharded = sharding.shard_and_sort(
        flights_df, [DEST_COL], SHARD_ORDER, shards, rows_per_task
    )
    return store_shards(
        sharded,
        generate_scratch_path(spark, "flight_shards"),
        join_runs=rows_per_file is None,
    )
