"""Tests for the spend aggregation, audited load and backfill jobs."""

import datetime
import shutil

import pytest
from pyspark import TaskContext

from tallyframe.datasets.retail import LINE_SCHEMA
from tallyframe.datasets.tables import read_table
from tallyframe.jobs import retail
from tallyframe.plans.retail import approx_median_cost_cube
from tallyframe.sources.catalog import create_scratch_database
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    snapshot_file_stats,
)
from tests.odd_tables import write_tables
from tests.shop import SALE_HEADER, deliver, july_date, make_sale, write_sales


def test_window_duration_is_configurable(spark, tmp_path):
    write_sales(
        tmp_path, [make_sale(1, day=1, cost=1), make_sale(1, day=1, hour=13, cost=2)]
    )
    write_sales(tmp_path, [make_sale(1, day=1, hour=12, cost=4, delivered=9)])
    write_sales(tmp_path, [make_sale(1, day=None, cost=8, delivered=9)])
    midnight = datetime.datetime(2011, 7, 1)
    noon = datetime.datetime(2011, 7, 1, 12)
    assert_rows_equal(
        retail.total_spend(spark, str(tmp_path)), [(1, july_date(1), midnight, 7.0)]
    )
    half_day_spend_df = retail.total_spend(spark, str(tmp_path), window="12 hours")
    assert_rows_equal(
        half_day_spend_df,
        [(1, july_date(1), midnight, 1.0), (1, july_date(1), noon, 6.0)],
    )


def test_reordered_columns_are_read_by_name(spark, tmp_path):
    write_sales(tmp_path, [make_sale(7, day=1, cost=1)])
    deliver(tmp_path, SALE_HEADER.split(",")[::-1], [make_sale(7, day=1, cost=2)[::-1]])
    assert_rows_equal(
        retail.total_spend(spark, str(tmp_path)).drop("window_start"),
        [(7, july_date(1), 3.0)],
    )


def test_median_includes_overflowed_costs(spark, tmp_path):
    lines = [
        (1, "A-1", "mug", 2, datetime.datetime(2011, 7, 1), price, 1, "X", july_date(1))
        for price in (1e308, 1.0)
    ]
    cube_df = approx_median_cost_cube(
        spark, write_tables(tmp_path, {"retail_lines": lines})
    )
    assert_rows_equal(cube_df.select("n", "median_cost"), [(2, 2.0)] * 4)


def test_audit_does_not_double_count_retried_tasks(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure after all rows were counted")

    lines_df = table(
        LINE_SCHEMA,
        [make_sale(None, day=1, cost=1, delivered=2), make_sale(1, day=1, cost=None)]
        * 10,
    )
    table_name = f"{create_scratch_database(spark, 'audit')}.lines"
    audit_df = retail.load_with_audit(
        lines_df.mapInArrow(fail_first_attempt, LINE_SCHEMA), table_name
    )
    assert collect_rows(audit_df) == [(20, 10, 0, 10, 0, 10)]
    assert_rows_equal(spark.table(table_name), lines_df)


@pytest.fixture
def outage(table, tmp_path):
    """Build a spend table without the July 4 and 5 input files; return its path and a backfill callable."""
    loaded_rows = [
        make_sale(1, day=1, cost=1),
        make_sale(1, day=2, cost=2),
        make_sale(2, day=2, cost=4),
        make_sale(1, day=6, cost=8),
    ]
    loaded_rows.append(make_sale(1, day=5, cost=16, delivered=6))
    missed_rows = [
        make_sale(1, day=2, cost=32, delivered=4),
        make_sale(1, day=5, cost=64),
    ]
    spend_dir = str(tmp_path / "spend")
    retail.build_spend_table(table(LINE_SCHEMA, loaded_rows), spend_dir)
    lines_df = table(LINE_SCHEMA, loaded_rows + missed_rows)
    missed_range = {"first_missed": july_date(4), "last_missed": july_date(5)}
    return spend_dir, lambda: retail.backfill_spend_table(
        lines_df, spend_dir, **missed_range
    )


EXPECTED_ROWS_AFTER_CATCH_UP = [
    (1, july_date(1), 1.0, False),
    (1, july_date(2), 34.0, True),
    (2, july_date(2), 4.0, True),
    (1, july_date(5), 80.0, True),
    (1, july_date(6), 8.0, False),
]


def test_backfill_rewrites_only_affected_partitions(spark, outage):
    spend_dir, backfill = outage
    stats_before = snapshot_file_stats(spend_dir)
    backfill()
    assert_rows_equal(
        retail.read_spend_table(spark, spend_dir), EXPECTED_ROWS_AFTER_CATCH_UP
    )
    unchanged_partitions = {
        path.parent.name
        for path, _ in stats_before.items() & snapshot_file_stats(spend_dir).items()
    }
    assert unchanged_partitions == {"invoice_day=2011-07-01", "invoice_day=2011-07-06"}


def test_unaffected_monthly_partitions_are_pruned(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "retail_lines")
    output_dir = str(tmp_path / "months")
    retail.write_monthly_partitions(lines_df, output_dir)
    pruned_df = retail.get_lines_for_affected_days(
        spark.read.parquet(output_dir), july_date(4), july_date(5)
    )
    assert "dynamicpruning" in get_physical_plan(pruned_df) and not pruned_df.isEmpty()
    assert_rows_equal(
        pruned_df.drop("invoice_month"),
        retail.get_lines_for_affected_days(lines_df, july_date(4), july_date(5)),
    )


def test_backfill_can_be_rerun_after_partial_failure(spark, outage):
    spend_dir, backfill = outage
    backfill()
    shutil.rmtree(f"{spend_dir}/invoice_day=2011-07-02")
    backfill()
    assert_rows_equal(
        retail.read_spend_table(spark, spend_dir), EXPECTED_ROWS_AFTER_CATCH_UP
    )
