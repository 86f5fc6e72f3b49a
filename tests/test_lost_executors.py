"""Test that results are unchanged when executor loss drops shuffle files and cached data mid-query.

Recomputed tasks must send every row to the same partition as the first attempt. Otherwise, combining
partitions read before and after the loss would drop or duplicate rows.
"""

from itertools import islice

import pytest

from tallyframe.plans import (
    custom_rules,
    flights,
    layout,
    models,
    people,
    retail,
    samples,
    scores,
)
from tests.helpers import assert_rows_equal, simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        people.people_programs_full,
        scores.score_rank_in_cell,
        retail.lines_with_customer_totals,
        retail.customer_invoice_sequence,
        retail.customer_median_line_cost,
        retail.customer_line_frames,
        retail.return_exchange_offers,
        custom_rules.customer_credit_custom,
        custom_rules.customer_visits_custom,
        models.retail_sparse_features,
        people.people_programs_on_condition,
        flights.routes_sorted,
        flights.route_hops_from_hub,
        layout.retail_even_shards,
        layout.retail_hot_customer_shards,
        samples.retail_exact_stratified_sample,
    ],
)
def test_executor_loss_mid_query_does_not_change_results(
    spark, odd_dir, large_table_plans, query
):
    expected = query(spark, odd_dir).collect()
    row_iterator = query(spark, odd_dir).toLocalIterator()
    first_half = list(islice(row_iterator, len(expected) // 2))
    simulate_executor_loss(spark)
    assert_rows_equal([*first_half, *row_iterator], expected)
