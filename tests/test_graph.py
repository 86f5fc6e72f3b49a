"""Tests for breadth-first search."""

import pytest

from tallyframe.operators import graph
from tests.helpers import assert_rows_equal

EDGE_SCHEMA = "source int, target int"


def test_long_path_is_fully_traversed(table):
    edges_df = table(
        EDGE_SCHEMA,
        [(node, node + 1) for node in range(30)] + [(30, 0), (40, 0), (5, 5)],
    )
    assert_rows_equal(
        graph.shortest_path_lengths(edges_df, table("node int", [(0,)])),
        [(node, node) for node in range(31)],
    )


@pytest.mark.usefixtures("large_table_plans")
def test_multi_source_search_uses_nearest_source_without_broadcast(table):
    edges_df = table(
        EDGE_SCHEMA, [(1, 2), (2, 3), (3, 4), (9, 4), (9, 4), (4, 5), (6, 1)]
    )
    distances_df = graph.shortest_path_lengths(
        edges_df, table("node int", [(1,), (9,), (9,)])
    )
    assert_rows_equal(distances_df, [(1, 0), (9, 0), (2, 1), (4, 1), (3, 2), (5, 2)])


def test_result_is_empty_without_source_nodes(table):
    assert graph.shortest_path_lengths(
        table(EDGE_SCHEMA, [(1, 2)]), table("node int", [])
    ).isEmpty()
