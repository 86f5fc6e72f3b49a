"""Tests for the streaming jobs, covering stops, restarts and file replays."""

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyframe.datasets.retail import get_top_customer_days
from tallyframe.datasets.scores import COLUMN_NAMES, compute_cell_moments
from tallyframe.datasets.tables import SCHEMAS
from tallyframe.operators.factors import cube_stats
from tallyframe.streaming import archive, retail, scores, sinks
from tests.helpers import (
    assert_rows_equal,
    list_data_files,
    collect_rows,
    settings,
    snapshot_file_stats,
)
from tests.shop import deliver, july_date, make_sale, write_sales

TOTALS_SCHEMA = "key int, total bigint"


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, landing, output):
    """Provide a function that runs a job on all available files and returns the terminated query."""

    def run_job(start_job, **options):
        query = start_job(spark, str(landing), str(output), **options)
        query.awaitTermination()
        return query

    return run_job


def delete_last_checkpoint_commit(output):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_archive_stores_each_line_exactly_once(spark, landing, output, run):
    first = [make_sale(1, day=1, cost=1)] * 2
    second = [make_sale(None, day=None, cost=None, delivered=2)]
    write_sales(landing, first)
    run(retail.start_archive)
    delete_last_checkpoint_commit(output)
    write_sales(landing, second)
    write_sales(landing, first)
    assert len(run(retail.start_archive).recentProgress) == 3
    file_stats = snapshot_file_stats(output)
    run(retail.start_archive)
    assert snapshot_file_stats(output) == file_stats
    assert_rows_equal(retail.read_archive(spark, str(output)), first + second + first)


def test_single_input_file_is_split_across_tasks(spark, landing, output, run):
    sales = [make_sale(customer_id, day=1, cost=1) for customer_id in range(200)]
    write_sales(landing, sales)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        run(retail.start_archive)
    assert len(list_data_files(output)) > 3
    assert_rows_equal(retail.read_archive(spark, str(output)), sales)


def test_stream_handles_multiline_fields_special_filenames_and_empty_files(
    spark, landing, output, run
):
    line = (1, "A-1", 'mug\r\n2,"red"\n', *make_sale(1, day=1, cost=1)[3:])
    write_sales(landing, [line]).rename(landing / "day [1] 50%.csv")
    (landing / "empty.csv").touch()
    run(retail.start_archive)
    assert_rows_equal(retail.read_archive(spark, str(output)), [line])


def test_stream_reuses_inferred_schema_and_rejects_mismatched_headers(
    spark, landing, output, run
):
    deliver(landing, ["id", "price", "day"], [(1, 2, july_date(1))])
    deliver(landing, ["Price", "ID", "day"], [(0.5, 3, None)])
    run(archive.start_archive_by_header)
    deliver(landing, ["day", "id", "price"], [(july_date(2), 4, 5)])
    deliver(landing, ["id", "cost", "day"], [(6, 7, july_date(3))])
    with pytest.raises(StreamingQueryException, match=r"3\.csv has the titles"):
        run(archive.start_archive_by_header)
    archive_df = archive.read_archive_by_header(spark, str(output))
    assert archive_df.dtypes == [("id", "bigint"), ("price", "double"), ("day", "date")]
    assert_rows_equal(
        archive_df, [(1, 2.0, july_date(1)), (3, 0.5, None), (4, 5.0, july_date(2))]
    )


def test_stream_ingests_file_with_old_modification_time(spark, landing, output, run):
    write_sales(landing, [make_sale(1, day=1, cost=1)])
    run(retail.start_archive)
    os.utime(write_sales(landing, [make_sale(2, day=1, cost=1)]), (1e9, 1e9))
    run(retail.start_archive)
    assert retail.read_archive(spark, str(output)).count() == 2


def test_live_view_can_be_ranked_while_stream_runs(spark, landing, output):
    def collect_top_customer_day():
        return collect_rows(
            get_top_customer_days(spark.table(retail.LIVE_SPEND_VIEW), 1)
        )

    query = retail.start_live_spend(spark, str(landing), str(output), keep_running=True)
    try:
        assert collect_top_customer_day() == []
        write_sales(
            landing, [make_sale(None, day=1, cost=2), make_sale(1, day=30, cost=3)]
        )
        query.processAllAvailable()
        first_snapshot_df = spark.table(retail.LIVE_SPEND_VIEW)
        assert collect_top_customer_day() == [(1, 1, july_date(30), 3.0)]
        write_sales(landing, [make_sale(None, day=1, hour=23, cost=2, delivered=31)])
        query.processAllAvailable()
        assert collect_top_customer_day() == [(1, None, july_date(1), 4.0)]
        assert_rows_equal(
            first_snapshot_df, [(None, july_date(1), 2.0), (1, july_date(30), 3.0)]
        )
    finally:
        query.stop()


def test_live_view_resumes_without_double_counting(spark, landing, output, run):
    write_sales(landing, [make_sale(1, day=1, cost=1)])
    run(retail.start_live_spend)
    delete_last_checkpoint_commit(output)
    write_sales(
        landing,
        [make_sale(1, day=1, cost=2), make_sale(1, day=None, cost=4, delivered=1)],
    )
    run(retail.start_live_spend)
    spark.catalog.dropTempView(retail.LIVE_SPEND_VIEW)
    run(retail.start_live_spend)
    assert_rows_equal(spark.table(retail.LIVE_SPEND_VIEW), [(1, july_date(1), 3.0)])


def test_batch_without_success_marker_is_not_listed(spark, table, output):
    for batch_id in (9, 10):
        sinks.write_batch(table("id int", [(batch_id,)]), str(output), batch_id)
    (output / "batch_id=10" / "_SUCCESS").unlink()
    assert sinks.list_completed_batch_dirs(spark, str(output)) == [
        f"{output}/batch_id=9"
    ]


def sum_per_key(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_aggregate_sink_counts_each_batch_once(spark, table, output, monkeypatch):
    monkeypatch.setattr(sinks, "_FAN_IN", 2)
    sink = sinks.AggregateSink(str(output), TOTALS_SCHEMA, sum_per_key)
    assert sink.read(spark).isEmpty()
    snapshots = []
    for batch_id in range(6):
        sink.write(table(TOTALS_SCHEMA, [(None, 10**batch_id)]), batch_id)
        snapshots.append(sink.read(spark))
    for num_batches, snapshot_df in enumerate(snapshots, 1):
        assert collect_rows(snapshot_df) == [(None, int("1" * num_batches))]
        assert (
            len({os.path.dirname(path) for path in snapshot_df.inputFiles()})
            == num_batches.bit_count()
        )


def test_aggregate_sink_hides_and_rewrites_only_incomplete_merges(
    spark, table, output, monkeypatch
):
    monkeypatch.setattr(sinks, "_FAN_IN", 2)
    sink = sinks.AggregateSink(str(output), TOTALS_SCHEMA, sum_per_key)
    totals_df = table(TOTALS_SCHEMA, [(1, 5)])
    for batch_id in range(2):
        sink.write(totals_df, batch_id)
    (output / "batch_id=1" / "_SUCCESS").unlink()
    assert collect_rows(sink.read(spark)) == [(1, 5)]
    sink.write(totals_df, 1)
    file_stats = snapshot_file_stats(output)
    sink.write(totals_df, 1)
    assert snapshot_file_stats(output) == file_stats and collect_rows(
        sink.read(spark)
    ) == [(1, 10)]


def test_live_view_reads_compacted_directories_after_many_batches(
    spark, landing, output, run
):
    for file_index in range(9):
        write_sales(
            landing,
            [make_sale(1, day=1, cost=2**file_index)] if file_index != 3 else [],
        )
    run(retail.start_live_spend)
    for spend_df in (
        spark.table(retail.LIVE_SPEND_VIEW),
        retail.read_live_spend(spark, str(output)),
    ):
        assert collect_rows(spend_df) == [(1, july_date(1), 511.0 - 8)]
        assert len({os.path.dirname(path) for path in spend_df.inputFiles()}) == 2


def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(
    spark, landing, output, run
):
    write_sales(
        landing,
        [
            make_sale(1, day=1, cost=1),
            make_sale(None, day=12, cost=None),
            make_sale(2, day=12, cost=8),
        ],
    )
    run(retail.start_spend_upsert)
    initial_files = set(retail.read_upserted_spend(spark, str(output)).inputFiles())
    file_stats = snapshot_file_stats(output)
    write_sales(landing, [make_sale(1, day=None, cost=1, delivered=13)])
    write_sales(
        landing,
        [make_sale(None, day=12, cost=2, delivered=20), make_sale(1, day=20, cost=4)],
    )
    run(retail.start_spend_upsert)
    delete_last_checkpoint_commit(output)
    run(retail.start_spend_upsert)
    assert_rows_equal(
        retail.read_upserted_spend(spark, str(output)),
        [
            (1, july_date(1), 1, 1.0, july_date(1)),
            (None, july_date(12), 2, 2.0, july_date(20)),
            (2, july_date(12), 1, 8.0, july_date(12)),
            (1, july_date(20), 1, 4.0, july_date(20)),
        ],
    )
    assert file_stats.items() <= snapshot_file_stats(output).items()
    replaced = initial_files - set(
        retail.read_upserted_spend(spark, str(output)).inputFiles()
    )
    assert (
        len(replaced)
        == len(sinks.list_superseded_partition_dirs(spark, str(output / "data")))
        == 1
        < len(initial_files)
    )


def test_late_record_rewrites_one_bucket_of_its_week_once(spark, landing, output, run):
    def count_written_rows():
        return sum(pq.read_metadata(path).num_rows for path in list_data_files(output))

    write_sales(
        landing, [make_sale(customer_id, day=1, cost=1) for customer_id in range(160)]
    )
    run(retail.start_spend_upsert, customer_buckets=8)
    assert count_written_rows() == 160
    first_snapshot_df = retail.read_upserted_spend(spark, str(output))
    write_sales(landing, [make_sale(7, day=1, cost=2, delivered=30)])
    with pytest.raises(
        StreamingQueryException, match="partitioned by week and 8 customer buckets"
    ):
        run(retail.start_spend_upsert, customer_buckets=3)
    run(retail.start_spend_upsert, customer_buckets=8)
    assert 160 < count_written_rows() <= 160 + 160 / 4
    assert_rows_equal(first_snapshot_df.agg(F.sum("total_cost")), [(160.0,)])
    assert_rows_equal(
        retail.read_upserted_spend(spark, str(output)).agg(F.sum("total_cost")),
        [(162.0,)],
    )


def test_upsert_accepts_sentinel_dates(spark, landing, output, run):
    timestamps = [datetime.datetime.min, datetime.datetime.max]
    for _ in range(2):
        write_sales(
            landing,
            [
                (1, "A-1", "mug", 1, ts, 1.0, 1, "Hubland", july_date(1))
                for ts in timestamps
            ],
        )
    run(retail.start_spend_upsert)
    spend_df = retail.read_upserted_spend(spark, str(output))
    assert_rows_equal(
        spend_df, [(1, ts.date(), 2, 2.0, july_date(1)) for ts in timestamps]
    )


def test_upsert_recovers_from_crash_that_loses_uncommitted_partition(
    spark, landing, output, run, monkeypatch
):
    def crash_before_manifest_write(*_):
        for path in snapshot_file_stats(output / "data" / "batch_id=1"):
            path.unlink()
        raise OSError(
            "made-up crash that loses the new files before their manifest is written"
        )

    write_sales(landing, [make_sale(1, day=1, cost=1), make_sale(2, day=1, cost=2)])
    run(retail.start_spend_upsert)
    write_sales(landing, [make_sale(1, day=1, cost=4)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "write_text", crash_before_manifest_write)
        run(retail.start_spend_upsert)
    assert_rows_equal(
        retail.read_upserted_spend(spark, str(output)).select("total_cost"),
        [(1.0,), (2.0,)],
    )
    run(retail.start_spend_upsert)
    spend_df = retail.read_upserted_spend(spark, str(output))
    assert_rows_equal(
        spend_df,
        [
            (1, july_date(1), 2, 5.0, july_date(1)),
            (2, july_date(1), 1, 2.0, july_date(1)),
        ],
    )


def test_day_closes_after_one_week_and_is_evicted_from_state(
    spark, landing, output, run
):
    write_sales(
        landing,
        [
            make_sale(None, day=1, cost=1),
            make_sale(1, day=2, cost=2),
            make_sale(1, day=8, cost=4),
        ],
    )
    run(retail.start_closed_days)
    assert retail.read_closed_days(spark, str(output)).isEmpty()

    rejected_sales = [
        make_sale(1, day=day, cost=64, delivered=9) for day in (1, None, 30)
    ]
    write_sales(landing, [make_sale(None, day=1, hour=23, cost=8, delivered=8)])
    write_sales(landing, [make_sale(1, day=9, cost=16), *rejected_sales])
    run(retail.start_closed_days)
    delete_last_checkpoint_commit(output)
    for _ in range(2):
        write_sales(landing, [])
    run(retail.start_closed_days)
    open_days_df = (
        spark.read.parquet(str(output / "running")).select("invoice_day").distinct()
    )
    assert_rows_equal(open_days_df, [(july_date(2),), (july_date(8),), (july_date(9),)])
    assert_rows_equal(
        retail.read_closed_days(spark, str(output)), [(None, july_date(1), 9.0)]
    )
    assert_rows_equal(retail.read_rejected_lines(spark, str(output)), rejected_sales)


def test_each_line_in_out_of_order_file_is_counted_or_rejected(
    spark, landing, output, run
):
    write_sales(landing, [make_sale(1, day=1, cost=1), make_sale(1, day=20, cost=2)])
    run(retail.start_closed_days)
    late_sales = [
        make_sale(1, day=1, cost=4, delivered=2),
        make_sale(2, day=12, cost=4),
    ]
    write_sales(landing, [*late_sales, make_sale(1, day=13, cost=16)])
    run(retail.start_closed_days)
    delete_last_checkpoint_commit(output)
    write_sales(landing, [make_sale(1, day=30, cost=8)])
    run(retail.start_closed_days)
    expected_closed_days = [
        (1, july_date(1), 1.0),
        (1, july_date(13), 16.0),
        (1, july_date(20), 2.0),
    ]
    assert_rows_equal(retail.read_closed_days(spark, str(output)), expected_closed_days)
    assert_rows_equal(retail.read_rejected_lines(spark, str(output)), late_sales)


def test_live_cube_does_not_reread_processed_files(spark, table, landing, output, run):
    def make_score_rows(*genders_and_scores):
        return [
            (gender, "a", "b", "c", None, score, "1", "1")
            for gender, score in genders_and_scores
        ]

    def assert_live_cube_matches(rows):
        expected_df = cube_stats(
            compute_cell_moments(table(SCHEMAS["student_scores"], rows))
        )
        assert_rows_equal(spark.table(scores.LIVE_CUBE_VIEW), expected_df)

    first = make_score_rows(("f", "10"), ("ALL", "absent"))
    second = make_score_rows(("f", "30"), ("ALL", "7"), (None, "9"))
    first_file = deliver(landing, list(COLUMN_NAMES), first)
    run(scores.start_live_cube)
    assert_live_cube_matches(first)
    first_file.write_text("")
    deliver(landing, list(COLUMN_NAMES), second)
    run(scores.start_live_cube)
    delete_last_checkpoint_commit(output)
    run(scores.start_live_cube)
    assert_live_cube_matches(first + second)
