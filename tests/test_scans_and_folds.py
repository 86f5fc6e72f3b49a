"""Tests for ordered per-group scans and whole-table folds with user-defined state."""

import operator
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, when

from tallyframe.datasets import rules
from tallyframe.operators.folds import Accumulator, fold_table
from tallyframe.operators.scans import ScanRule, ScanCombiner, scan_groups
from tallyframe.plans.custom_rules import STORE_CREDIT_RULE
from tests.helpers import assert_rows_equal, simulate_executor_loss, settings

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
COSTS = st.lists(st.integers(-20, 20).map(float), min_size=1, max_size=6)


@given(st.integers(0, 30), COSTS, COSTS)
def test_credit_combiner_matches_sequential_settlement(credit, earlier, later):
    first, second, combined = (
        pa.record_batch({"line_cost": costs})
        for costs in (earlier, later, earlier + later)
    )
    spending = rules.chain_spending(rules.spending_of(first), rules.spending_of(second))
    account = rules.CreditAccount(7, float(credit))
    assert (
        rules.after_spending(account, spending)
        == rules.settle_lines(account, combined)[1]
    )


@pytest.mark.parametrize(
    "rule",
    [STORE_CREDIT_RULE, STORE_CREDIT_RULE._replace(shortcut=None)],
    ids=["cut", "whole"],
)
def test_credit_scan_matches_reference_loop(spark, table, large_table_plans, rule):
    choice = random.Random(5).choice
    lines = [
        (choice([None, 1, choice(range(80))]), time, float(choice(range(-10, 11))))
        for time in range(1500)
    ]
    lines = sorted(lines + lines[700:701] * 400, key=lambda line: line[1])
    expected, accounts = [], {}
    for customer, time, cost in lines:
        count, credit = accounts.get(customer, (0, 0.0))
        accounts[customer] = count + 1, max(credit - cost, 0.0)
        expected.append(
            (customer, time, cost, *accounts[customer], max(cost - credit, 0.0))
        )
    df = table(
        "customer int, time int, line_cost double",
        random.Random(1).sample(lines, len(lines)),
    )
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_rows_equal(
            scan_groups(df, {"customer": col("customer")}, [col("time")], rule),
            expected,
        )


def test_hot_key_is_scanned_in_bounded_batches_across_tasks(spark):
    def scan_batch(offset, batch):
        count = len(batch)
        partition_id = TaskContext.get().partitionId()
        assert count <= 50 and batch.schema.names == ["id", "zero"]
        return {
            "seen": range(offset, offset + count),
            "task": [partition_id] * count,
        }, offset + count

    rule = ScanRule(
        int,
        scan_batch,
        "seen bigint, task int",
        ScanCombiner(len, operator.add, operator.add),
    )
    signed_zero = when(col("id") % 2 == 0, 0.0).otherwise(-0.0)
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        scanned_pdf = scan_groups(
            spark.range(16_000), {"zero": signed_zero}, [col("id")], rule
        ).toPandas()
    assert len(scanned_pdf) == 16_000 and scanned_pdf["seen"].equals(scanned_pdf["id"])
    assert scanned_pdf["task"].value_counts().max() < 4000


def test_scan_rejects_row_count_mismatch_and_column_collision(spark):
    rule = ScanRule(int, lambda state, batch: ({"extra": [1]}, state), "extra int")
    with pytest.raises(Exception, match="gave 1 rows for 5 records"):
        scan_groups(spark.range(5), {"all": lit(1)}, [], rule).collect()
    with pytest.raises(ValueError, match="already have"):
        scan_groups(spark.range(5), {"extra": lit(1)}, [], rule)


def make_id_collecting_fold(fail_once=False):
    """Build an accumulator that collects IDs in order and records which task ran each merge."""

    def maybe_inject_failure():
        if (
            fail_once
            and TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("made-up failure")

    def add_batch(state, batch):
        state["ids"] += batch["id"].to_pylist()
        maybe_inject_failure()
        return state

    def merge(left, right):
        maybe_inject_failure()
        task_id = f"{TaskContext.get().stageId()}.{TaskContext.get().partitionId()}"
        return {
            "ids": left["ids"] + right["ids"],
            "merges": [*left["merges"], *right["merges"], task_id],
        }

    def finalize(state):
        return {name: [values] for name, values in state.items()}

    schema = "ids array<bigint>, merges array<string>"
    return Accumulator(
        lambda: {"ids": [], "merges": []}, add_batch, merge, finalize, schema
    )


@pytest.mark.parametrize(("max_merged", "depth"), [(2, 5), (3, 3), (20, 1)])
def test_fold_limits_states_merged_per_task(spark, max_merged, depth):
    [(ids, merges)] = fold_table(
        spark.range(90, numPartitions=20), make_id_collecting_fold(), max_merged
    ).collect()
    assert ids == list(range(90)) and len(merges) == 19
    assert max(map(merges.count, merges)) == max_merged - 1
    assert len({task_id.split(".")[0] for task_id in merges}) == depth


def test_fold_counts_rows_once_after_task_retry_and_executor_loss(spark):
    folded_df = fold_table(
        spark.range(30, numPartitions=6), make_id_collecting_fold(fail_once=True), 2
    )
    simulate_executor_loss(spark)
    assert folded_df.collect()[0].ids == list(range(30))


def test_fold_uses_initial_state_for_empty_partitions_and_tables(spark, table):
    sparse_df = spark.range(40, numPartitions=20).where("id IN (7, 39)")
    assert_rows_equal(
        fold_table(sparse_df, make_id_collecting_fold(), 2).select("ids"), [([7, 39],)]
    )
    for empty_df in (
        table("id bigint", []),
        spark.range(9, numPartitions=5).where("id % 10 = 9"),
    ):
        assert_rows_equal(
            fold_table(empty_df, make_id_collecting_fold(), 2).select("ids"), [([],)]
        )
    with pytest.raises(ValueError, match="at least two"):
        fold_table(spark.range(1), make_id_collecting_fold(), 1)
