"""Tests for nearest neighbour search, compared with brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from tallyframe.llm.neighbours import cosine_bounds, find_nearest_neighbours, quantise
from tests.helpers import assert_rows_equal, collect_rows, settings, start_shuffle_meter

SCHEMA = "vec_id bigint, embedding array<float>"


def cosine_similarity(left, right):
    return math.fsum(a * b for a, b in zip(left, right, strict=True)) / (
        math.hypot(*left) * math.hypot(*right)
    )


@pytest.mark.parametrize("block_values", [200, 2**19])
def test_full_recall_with_duplicates_and_near_ties(table, with_clashes, block_values):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 16)) * rng.choice([1e-20, 1, 1e20], (300, 1))
    vectors[:100] = rng.normal(size=16) + 1e-3 * rng.normal(size=(100, 16))
    vectors[100:130] = vectors[100]
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    expected = []
    for query_id, query in rows[::10]:
        ranked = sorted(
            (-cosine_similarity(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    embeddings = with_clashes(table(SCHEMA, rows))
    assert_rows_equal(
        find_nearest_neighbours(
            embeddings.filter("vec_id % 10 = 0"), embeddings, 5, block_values
        ),
        expected,
    )


def test_ignores_invalid_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0, 4.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 3),
    ]
    embeddings = table(SCHEMA, rows)
    assert_rows_equal(
        find_nearest_neighbours(embeddings, embeddings, 5),
        [(1, 1, 2, -0.6), (2, 1, 1, -0.6)],
    )
    assert_rows_equal(find_nearest_neighbours(embeddings, table(SCHEMA, []), 5), [])
    assert_rows_equal(find_nearest_neighbours(table(SCHEMA, []), embeddings, 5), [])


@pytest.mark.parametrize("dimension", [1, 3, 64, 2000])
def test_cosine_bounds_are_tight_and_contain_exact_value(dimension):
    vectors = np.random.default_rng(dimension).standard_t(5, size=(80, dimension))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = cosine_bounds(quantise(vectors), quantise(vectors))
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()
    assert np.median(upper - lower) < 0.1


def test_candidates_are_not_reshuffled_per_query_block(spark):
    vector = array(
        *[(xxhash64("id", lit(axis)) / 2.0**63).cast("float") for axis in range(64)]
    )
    embeddings = spark.range(5000).select(
        col("id").alias("vec_id"), vector.alias("embedding")
    )
    queries = embeddings.filter("vec_id % 50 = 0")
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    get_shuffle_bytes = start_shuffle_meter(spark)
    with settings(spark, small_batch_conf):
        multi_block_rows = collect_rows(
            find_nearest_neighbours(queries, embeddings, 5, block_values=801)
        )
    assert get_shuffle_bytes() < 1.3 * 5000 * 64 * 4
    assert_rows_equal(find_nearest_neighbours(queries, embeddings, 5), multi_block_rows)
