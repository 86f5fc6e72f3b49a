"""Tests for sharding, bucketing, archiving and monthly partitioning."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from tallyframe.datasets.tables import read_table
from tallyframe.jobs import retail
from tallyframe.operators import sharding
from tallyframe.operators.sizing import default_partition_count
from tallyframe.plans import layout
from tallyframe.sources import bucketed
from tallyframe.sources.catalog import create_scratch_database
from tallyframe.sources.columnar import compact_files, write_partitioned
from tests.helpers import (
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
    collect_rows,
    settings,
    collect_sql_rows,
)


def collect_shard_assignments(keys_and_shards):
    shard_counts_by_key = defaultdict(Counter)
    for key, shard in keys_and_shards:
        shard_counts_by_key[key][shard] += 1
    return shard_counts_by_key


def assert_sorted_shards(rows, num_shards):
    """Assert that each destination is in one shard and each shard is sorted and numbered from 1.

    Each row holds the shard number, the row number within the shard and the five flight columns.
    """
    assert all(
        len(counts) == 1
        for counts in collect_shard_assignments(
            (row[4], row[0]) for row in rows
        ).values()
    )
    assert {row[0] for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = sorted(row for row in rows if row[0] == shard)
        assert [row[1] for row in shard_rows] == list(range(1, len(shard_rows) + 1))
        sort_keys = [
            (row[4] is not None, row[4] or "", row[6] is not None, row[6] or 0)
            for row in shard_rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_even_shards(spark, data_dir):
    rows = collect_rows(layout.retail_even_shards(spark, data_dir, shards=5))
    assert_rows_equal(
        [row[1:] for row in rows], collect_sql_rows("FROM retail_lines", data_dir)
    )
    sizes = Counter(row[0] for row in rows)
    assert all(abs(sizes[shard] - len(rows) / 5) <= 1 for shard in range(5))


@pytest.mark.parametrize("by_key", [False, True])
def test_splitting_large_shards_across_tasks_preserves_shard_sizes(
    spark, monkeypatch, by_key
):
    source_df = spark.range(6000, numPartitions=1).withColumn(
        "key", greatest("id", lit(2000))
    )

    def shard_and_collect():
        if by_key:
            sharded_df = sharding.shard_by_key(source_df, ["key"], "id", 5, 0.1)
        else:
            sharded_df = sharding.shard_round_robin(source_df, 5)
        return collect_rows(sharded_df.select("id", "shard_no", spark_partition_id()))

    baseline_rows = shard_and_collect()
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 390)
    split_rows = shard_and_collect()
    assert sorted(row[0] for row in split_rows) == list(range(6000))
    assert Counter(row[1] for row in split_rows) == Counter(
        row[1] for row in baseline_rows
    )
    shard_counts_per_task = collect_shard_assignments(
        (task, shard) for _, shard, task in split_rows
    ).values()
    assert all(
        len(counts) == 1 and counts.total() <= 390 for counts in shard_counts_per_task
    )


def test_only_hot_customers_are_split_across_shards(spark, data_dir):
    sharded_df = layout.retail_hot_customer_shards(spark, data_dir, shards=6)
    rows = collect_rows(sharded_df.withColumn("task", spark_partition_id()))
    lines = collect_sql_rows(
        "SELECT invoice_no, stock_code, quantity, customer_id FROM retail_lines",
        data_dir,
    )
    assert_rows_equal([row[2:6] for row in rows], lines)
    assert all(row[0] == row[6] < 6 for row in rows)
    for (customer, is_hot), counts in collect_shard_assignments(
        ((row[5], row[1]), row[0]) for row in rows
    ).items():
        assert is_hot == (counts.total() * 100 > 3 * len(rows)), customer
        assert (
            max(counts.values()) <= 2 * counts.total() / 6 + 20
            if is_hot
            else len(counts) == 1
        )


def test_flights_are_written_to_one_sorted_file_per_shard(spark, data_dir):
    stored_df = layout.flights_clustered_by_destination(spark, data_dir, shards=4)
    rows = collect_rows(stored_df)
    assert_rows_equal(
        [row[2:] for row in rows], collect_sql_rows("FROM flight_routes", data_dir)
    )
    assert_sorted_shards(rows, 4)
    assert len(stored_df.inputFiles()) == (4 if rows else 0)
    for path in stored_df.inputFiles():
        row_numbers = (
            pq.ParquetFile(path.removeprefix("file://")).read()["shard_row"].to_pylist()
        )
        assert row_numbers == sorted(row_numbers)


def test_large_shard_is_sorted_in_parallel_and_written_to_one_file(
    spark, odd_dir, monkeypatch
):
    flights = collect_sql_rows("FROM flight_routes", odd_dir)
    limit = len(flights) // 12
    task_sizes = Counter()
    store_shards = layout.store_shards

    def count_and_store(sharded_df, *args, **kwargs):
        task_sizes.update(
            row[0] for row in collect_rows(sharded_df.select(spark_partition_id(), "*"))
        )
        return store_shards(sharded_df, *args, **kwargs)

    monkeypatch.setattr(sharding, "ROWS_PER_SORT", limit)
    monkeypatch.setattr(layout, "store_shards", count_and_store)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        stored_df = layout.flights_clustered_by_destination(spark, odd_dir, shards=3)
    assert max(task_sizes.values()) <= limit
    rows = collect_rows(stored_df)
    assert_rows_equal([row[2:] for row in rows], flights)
    assert_sorted_shards(rows, 3)
    assert len(stored_df.inputFiles()) == 3
    for path in stored_df.inputFiles():
        row_numbers = (
            pq.ParquetFile(path.removeprefix("file://")).read()["shard_row"].to_pylist()
        )
        assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_shard_defaults_to_one_partition_regardless_of_size(spark):
    # Counting this many rows would never finish, so planning must not depend on the row count.
    huge_df = spark.range(2**60).withColumn("key", col("id") % 3)
    plan = get_physical_plan(
        sharding.shard_and_sort(huge_df, ["key"], ["id"], shards=4)
    )
    assert plan.count("Exchange") == 1 and "Union" not in plan


def test_default_partition_count_scales_with_input_size(spark):
    assert default_partition_count(spark.range(2**45)) > 1_000_000


def test_rows_per_file_splits_oversized_shard_into_multiple_files(spark, odd_dir):
    flights = collect_sql_rows("FROM flight_routes", odd_dir)
    limit = len(flights) // 5
    stored_df = layout.flights_clustered_by_destination(
        spark, odd_dir, shards=8, rows_per_file=limit
    )
    rows = collect_rows(stored_df)
    assert_rows_equal([row[2:] for row in rows], flights)
    assert_sorted_shards(rows, 8)

    runs_by_shard = defaultdict(list)
    for path in sorted(stored_df.inputFiles()):
        row_numbers = (
            pq.ParquetFile(path.removeprefix("file://")).read()["shard_row"].to_pylist()
        )
        runs_by_shard[path.rsplit("/", 2)[1]].append(row_numbers)
    assert (
        min(map(len, runs_by_shard.values()))
        == 1
        < max(map(len, runs_by_shard.values()))
    )
    for sorted_runs in runs_by_shard.values():
        row_numbers = [row_number for run in sorted_runs for row_number in run]
        assert row_numbers == list(range(1, len(row_numbers) + 1))
        assert (
            len(sorted_runs) == math.ceil(len(row_numbers) / limit)
            and max(map(len, sorted_runs)) <= limit
        )


def test_shard_of_identical_rows_is_split_across_tasks(spark):
    duplicates_df = spark.range(1000, numPartitions=8).select(lit("hub").alias("key"))
    sharded_df = sharding.shard_and_sort(
        duplicates_df, ["key"], ["key"], shards=4, rows_per_task=250
    )
    rows = collect_rows(sharded_df.select("shard_row", spark_partition_id()))
    assert sorted(row_number for row_number, _ in rows) == list(range(1, 1001))
    assert list(Counter(task for _, task in rows).values()) == [250] * 4


def test_merge_shards_keeps_each_destination_in_one_shard(spark, odd_dir):
    stored_df = layout.flights_clustered_by_destination(spark, odd_dir, shards=7)
    rows = collect_rows(sharding.merge_shards(stored_df, layout.SHARD_ORDER, 2))
    assert_rows_equal(
        [row[2:] for row in rows], collect_sql_rows("FROM flight_routes", odd_dir)
    )
    assert_sorted_shards(rows, 2)


def test_bucketed_join_handles_hot_keys_separately(spark, table, large_table_plans):
    database = create_scratch_database(spark, "buckets")
    left = bucketed.BucketedTable(f"{database}.a", "k")
    right = bucketed.BucketedTable(f"{database}.b", "j")
    left_rows = [(key,) for key in [1] * 50 + [None, *range(2, 40)]]
    right_rows = [(1, "x"), (1, "x"), (1, "y"), (2, "x"), (None, "z")]
    tables = {
        left: table("k bigint", left_rows),
        right: table("j bigint, detail string", right_rows),
    }
    bucketed.write_cobucketed_tables(tables, 4)

    assert_rows_equal(spark.table(left.name).select("k"), left_rows)
    assert_rows_equal(
        spark.table(right.name).filter("key_class = 'hot'").select("j", "detail"),
        right_rows[:3],
    )
    matches_df = bucketed.count_join_matches(spark, left, right, ["detail"])
    regular_key_plan, hot_key_plan = get_physical_plan(matches_df).split(
        "SortMergeJoin"
    )[1:]
    assert (
        "Exchange" not in regular_key_plan
        and regular_key_plan.count("Bucketed: true") == 2
    )
    assert "Bucketed: true" not in hot_key_plan
    assert_rows_equal(matches_df, [(50, "x", 2), (50, "y", 1), (1, "x", 1)])


def test_hot_key_file_count_stays_bounded_with_many_buckets(spark):
    bucketed_table = bucketed.BucketedTable(
        f"{create_scratch_database(spark, 'buckets')}.people", "program"
    )
    id_col = col("id")
    program = (
        when(id_col % 3 == 0, -1).when(id_col % 3 == 1, id_col % 20).otherwise(id_col)
    )
    bucketed.write_cobucketed_tables(
        {bucketed_table: spark.range(30_000).withColumn("program", program)}, 64
    )
    people_df = spark.table(bucketed_table.name)
    assert people_df.count() == 30_000 and len(people_df.inputFiles()) <= 2 * 64
    assert people_df.filter("program = -1").select(
        "_metadata.file_name"
    ).distinct().count() == math.ceil(64 / 3)


def test_archive_files_are_compressed_and_respect_row_limit(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "retail_lines")
    assert_rows_equal(
        retail.archive_lines(lines_df, str(tmp_path / "archive"), rows_per_file=400),
        lines_df,
    )
    footers = [pq.read_metadata(path) for path in list_data_files(tmp_path)]
    assert len(footers) > 1 and max(footer.num_rows for footer in footers) <= 400
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"GZIP"}
    with pytest.raises(ValueError, match="at least 1"):
        retail.archive_lines(lines_df, str(tmp_path / "unbounded"), rows_per_file=0)


def test_compaction_keeps_all_rows_in_fewer_files(spark, tmp_path):
    spark.range(100, numPartitions=10).write.parquet(str(tmp_path / "small"))
    compacted_df = compact_files(
        spark, str(tmp_path / "small"), str(tmp_path / "large"), files=2
    )
    assert_rows_equal(compacted_df, spark.range(100))
    assert len(list_data_files(tmp_path / "large")) <= 2


@pytest.mark.parametrize("as_if_large", [False, True])
def test_skewed_partition_is_written_by_multiple_tasks(
    spark, request, tmp_path, as_if_large
):
    if as_if_large:
        request.getfixturevalue("large_table_plans")
    key = when(col("id") % 2 == 0, "hot").otherwise((col("id") % 20).cast("string"))
    df = spark.range(100_000, numPartitions=8).withColumn("key", key)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        write_partitioned(df, str(tmp_path / "table"), ["key"])
    assert len(list_data_files(tmp_path / "table" / "key=hot")) > 1
    assert len(list_data_files(tmp_path / "table")) < 11 * 8


def test_reading_one_month_prunes_other_partitions(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "retail_lines")
    output_dir = str(tmp_path / "months")
    retail.write_monthly_partitions(lines_df, output_dir)
    assert spark.read.parquet(output_dir).count() == lines_df.count()
    for path in list_data_files(output_dir):
        if "2011-07" not in path.parent.name:
            # Corrupt the other partitions so the read fails if it opens any of their files.
            path.write_bytes(b"not parquet")
    july_df = lines_df.filter(
        "year(to_date(invoice_date)) = 2011 AND month(to_date(invoice_date)) = 7"
    )
    assert_rows_equal(
        retail.read_month_partition(spark, output_dir, "2011-07").drop("invoice_month"),
        july_df,
    )
