"""Tests for user-defined Python functions and group aggregators."""

import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, floor, greatest, lit, when

from tallyframe.datasets import rules
from tallyframe.datasets.retail import LINE_SCHEMA
from tallyframe.operators import custom
from tallyframe.plans.custom_rules import VISITS_AGGREGATOR, people_initials_custom
from tests.helpers import assert_rows_equal, settings, collect_sql_rows
from tests.odd_tables import BIG_ID


def test_scalar_udf_is_configurable_and_skips_nulls(spark, odd_dir):
    doubled = people_initials_custom(spark, odd_dir, rule=lambda name: name * 2)
    assert_rows_equal(
        doubled,
        collect_sql_rows(
            "SELECT person_id, person_name || person_name FROM people", odd_dir
        ),
    )


def test_registered_udf_is_callable_from_sql(spark):
    custom.register_scalar_udf(spark, "initials", rules.initials, "string")
    result = spark.sql(
        "SELECT initials(name) FROM VALUES (' Ada  b\tc'), (' '), (NULL) AS names(name)"
    )
    assert_rows_equal(result, [("Ab",), ("",), (None,)])


@pytest.mark.parametrize("in_python", [False, True])
def test_filter_and_map_preserves_nulls_and_bigint_precision(table, in_python):
    df = table("id bigint, amount int", [(BIG_ID, -1), (None, -2), (3, None), (4, 5)])
    predicate = (
        (lambda batch: pc.less(batch["amount"], 0)) if in_python else col("amount") < 0
    )

    def convert(batch):
        return {"owed": pc.negate(batch["amount"]), "id": batch["id"]}

    converted = custom.filter_and_map_records(
        df, predicate, convert, "id bigint, owed bigint"
    )
    assert_rows_equal(converted, [(BIG_ID, 1), (None, 2)])


def test_group_udf_receives_sorted_distinct_values(table):
    df = table("id int, value int", [(1, 3), (3, 1), (5, 3), (7, None), (2, None)])
    keys = {"is_odd": col("id") % 2 == 1}
    result = custom.summarise_groups(
        df, keys, col("value"), lambda values: (str(values),), "seen string"
    )
    assert_rows_equal(result, [(True, "[1, 3]"), (False, "[]")])


@pytest.mark.parametrize(
    ("days", "length", "start"),
    [([5], 1, 5), ([1, 2, 4, 5], 2, 1), ([1, 3, 4, 5, 9], 3, 3), ([1, 7, 8], 2, 7)],
)
def test_longest_streak(days, length, start):
    dates = [datetime.date(2011, 7, day) for day in days]
    assert rules.longest_streak(dates) == (
        len(days),
        length,
        datetime.date(2011, 7, start),
    )


def test_skewed_group_is_processed_in_bounded_batches_across_tasks(
    spark, large_table_plans
):
    def aggregate_batch(batch):
        return {
            "rows": [len(batch)],
            "task": [TaskContext.get().partitionId()],
            "width": [batch.num_columns],
        }

    def merge(partials):
        sizes = partials["rows"].to_pylist()
        tasks = set(partials["task"].to_pylist())
        is_bounded = max(sizes) <= 100 and set(partials["width"].to_pylist()) == {3}
        return {
            "rows": [sum(sizes)],
            "bounded": [is_bounded],
            "spread": [len(tasks) > 2],
        }

    schemas = (
        "rows bigint, bounded boolean, spread boolean",
        "rows bigint, task int, width int",
    )
    df = spark.range(6000, numPartitions=8).select(
        (col("id") % 30).alias("kind"), lit("x").alias("note")
    )
    keys = {"group": when(col("kind") < 2, col("kind"))}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        result = custom.apply_to_groups(
            df, keys, custom.GroupAggregator(aggregate_batch, merge, *schemas)
        )
        assert_rows_equal(
            result,
            [(None, 5600, True, True), (0, 200, True, False), (1, 200, True, False)],
        )


def test_visits_span_batches_and_split_on_gaps_over_30_minutes(
    spark, table, large_table_plans
):
    times = [
        datetime.datetime(2011, 7, 1, 22) + step * datetime.timedelta(minutes=30)
        for step in range(10)
    ]
    after_gap = times[-1] + datetime.timedelta(minutes=30, microseconds=1)
    sales = [
        *((time, 1.5) for time in times * 2),
        (times[3], float("nan")),
        (after_gap, None),
    ]
    lines = table(
        LINE_SCHEMA,
        [(1, "A-1", "mug", 2, time, price, 7, None, None) for time, price in sales],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        visits = custom.apply_to_groups(
            lines,
            {"buyer": col("customer_id")},
            VISITS_AGGREGATOR,
            [col("invoice_date")],
        )
        assert_rows_equal(
            visits,
            [(7, times[0], times[-1], 21, 60.0), (7, after_gap, after_gap, 1, None)],
        )


@pytest.mark.parametrize("open_rows", [0, 1, 3])
def test_skewed_group_merges_only_boundary_rows(spark, large_table_plans, open_rows):
    def sum_run_sizes(rows):
        counts = (
            pa.table(rows)
            .group_by("run", use_threads=False)
            .aggregate([("size", "sum")])
            .sort_by("run")
        )
        return {
            "run": counts["run"].to_pylist(),
            "size": counts["size_sum"].to_pylist(),
        }

    def merge(boundary_rows):
        assert len(boundary_rows) <= 2 * open_rows * 8
        return sum_run_sizes(boundary_rows)

    run_id = col("id") if open_rows == 0 else greatest(floor(col("id") / 3), lit(700))
    df = spark.range(9000, numPartitions=8).select(
        "id", run_id.alias("run"), lit(1).alias("size")
    )
    key = when(col("id") % 10 == 0, col("id") % 70)
    aggregator = custom.GroupAggregator(
        sum_run_sizes, merge, "run bigint, size bigint", open_rows=open_rows
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        result = custom.apply_to_groups(df, {"group": key}, aggregator, [col("id")])
        assert_rows_equal(result, df.groupBy(key, "run").count())
