"""Tests for the Jaccard join, its R-tree and connected components against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyframe.llm import count_tree
from tallyframe.llm.components import connected_components
from tallyframe.llm.count_tree import CountTree, summed_minima
from tallyframe.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from tallyframe.llm.tiles import TILE_KEYS, build_candidate_tiles
from tests.helpers import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    blank_words,
    apply_random_edits,
    lower_ascii,
    make_random_words,
)


def compute_shingles(text, width):
    words = blank_words(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(shingle_sets, threshold_percent):
    return [
        (left_id, right_id, len(left_set & right_set) / len(left_set | right_set))
        for (left_id, left_set), (right_id, right_set) in combinations(
            sorted(shingle_sets.items()), 2
        )
        if left_set
        and 100 * len(left_set & right_set)
        >= threshold_percent * len(left_set | right_set)
    ]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right, *_ in edges:
        min_label, max_label = sorted([labels[left], labels[right]])
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def make_near_duplicate_corpus():
    """Build rows with many near-threshold pairs, overlapping slices, a shared passage and edge cases."""
    texts = [
        apply_random_edits(make_random_words(group, 120), variant, variant % 9)
        for group in range(2)
        for variant in range(70)
    ]
    base_words = make_random_words(7, 400)
    texts += [base_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        make_random_words(8, 40) + make_random_words(100 + i, i % 12) for i in range(50)
    ]
    texts += [make_random_words(200 + i, 4 + i % 9, vocabulary=2) for i in range(60)]
    texts += [
        make_random_words(9, 70_000),
        apply_random_edits(make_random_words(9, 70_000), 1, 500),
        make_random_words(10, 70_000),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two THREE",
    ]
    return list(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize(
    ("width", "percent", "tile_documents"), [(4, 85, 8), (5, 80, 1024)]
)
def test_components_match_brute_force(corpus, width, percent, tile_documents):
    rows = make_near_duplicate_corpus()
    shingle_sets = {doc_id: compute_shingles(text, width) for doc_id, text in rows}
    labels = label_connected_components(shingle_sets, all_links(shingle_sets, percent))
    actual = jaccard_components(corpus(rows), width, percent / 100, tile_documents)
    assert_rows_equal(
        actual,
        [
            (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_join_returns_all_similar_pairs_of_distinct_shingle_sets(corpus):
    rows = make_near_duplicate_corpus()
    shingle_sets = {doc_id: compute_shingles(text, 4) for doc_id, text in rows}
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    result = jaccard_join(corpus(rows), 4, 0.85, tile_documents=16)
    assert_rows_equal(
        result.links,
        all_links({doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 85),
    )
    assert_rows_equal(
        result.members,
        [
            (doc_id, len(shingles), canonical_ids.get(shingles, doc_id))
            for doc_id, shingles in shingle_sets.items()
        ],
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(corpus):
    def make_text(n_words):
        return " ".join(f"w{i}" for i in range(n_words))

    rows = [
        (1, make_text(20)),
        (2, make_text(17)),
        (2, make_text(17)),
        (3, make_text(14)),
        (None, make_text(20)),
        (4, "a"),
        (4, "b"),
        (5, "b"),
    ]
    expected = [
        (1, 20, 1),
        (2, 17, 1),
        (2, 17, 1),
        (3, 14, 3),
        (None, 20, None),
        (4, 1, 4),
        (4, 1, 4),
        (5, 1, 4),
    ]
    assert_rows_equal(jaccard_components(corpus(rows), 1, 0.85), expected)


def test_deduplication_keeps_one_document_per_component_and_all_columns(corpus):
    docs = corpus(
        [(3, "a b"), (1, "A  b"), (1, "A  b"), (2, None), (4, None), (None, "a b")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "node"),
        [(1, "other"), (2, "other"), (4, "other"), (None, "other")],
    )


def test_empty_corpus_has_no_components(corpus):
    assert_rows_equal(jaccard_components(corpus([])), [])


@pytest.mark.parametrize("sizes", [(1, 1), (5, 200), (300, 70)])
def test_tree_join_returns_exactly_the_pairs_whose_upper_bound_meets_threshold(sizes):
    rng = np.random.default_rng(0)
    left, right = (rng.integers(0, 4, (size, 6)).astype(np.uint8) + 1 for size in sizes)
    labels = [rng.integers(0, 5, size) for size in sizes]
    trees = [
        CountTree(counts, counts.sum(axis=1), tree_labels)
        for counts, tree_labels in zip((left, right), labels, strict=True)
    ]
    min_sums, max_sums = (
        ufunc(left[:, None], right).sum(axis=2) for ufunc in (np.minimum, np.maximum)
    )
    expected = np.nonzero(
        (5 * min_sums >= 4 * max_sums) & (labels[0][:, None] != labels[1])
    )
    actual = trees[0].join(trees[1], Fraction(4, 5))
    assert sorted(zip(*actual, strict=True)) == sorted(zip(*expected, strict=True))


def test_summed_minima_prunes_internal_nodes_for_equal_size_sets(monkeypatch):
    rng, comparisons = np.random.default_rng(0), {}
    templates = rng.multinomial(390, np.full(256, 1 / 256), 16)
    counts = templates[rng.permutation(1024) % 16] + rng.multinomial(
        10, np.full(256, 1 / 256), 1024
    )

    def summed_minima_spy(left, left_indices, right, right_indices):
        comparisons[len(left)] = len(left_indices)
        return summed_minima(left, left_indices, right, right_indices)

    monkeypatch.setattr(count_tree, "summed_minima", summed_minima_spy)
    tree = CountTree(counts.astype(np.uint8), counts.sum(axis=1), np.arange(1024))
    assert len(tree.join(tree, Fraction(85, 100))[0]) == 16 * 64 * 63 // 2
    # Each unpruned pair of leaf bounding boxes expands to at least 28 pairs of sets.
    assert (
        comparisons[1024] / 28 < 0.5 * comparisons[128]
        and comparisons[1024] < 0.25 * 1024 * 1023 / 2
    )


@pytest.mark.parametrize("spread", [3, 200])
def test_summed_minima_matrix_product_and_pairwise_paths_match_reference(spread):
    rng = np.random.default_rng(0)
    left, right = (rng.integers(0, spread, (2, 80, 16)) + np.arange(16)).astype(
        np.uint8
    )
    left_indices, right_indices = np.divmod(np.arange(80 * 80), 80)
    assert (
        summed_minima(left, left_indices, right, right_indices)
        == np.minimum(left[left_indices], right[right_indices]).sum(1)
    ).all()


def test_skewed_cell_is_split_into_few_tiles_of_bounded_size(spark):
    # One connected component, as many sets just below the threshold to join it, and one that could join either.
    n_docs, tile_documents = 40_000, 100
    members = spark.range(n_docs).selectExpr(
        "0L AS cell",
        "id AS doc_id",
        "id AS text_hash",
        "400L AS n_shingles",
        "CASE WHEN id % 2 = 0 OR id = 1 THEN 400 ELSE 350 END - id % 7 AS rest",
        "id * (id % 2) AS label",
    )
    tiles = (
        build_candidate_tiles(members, tile_documents, Fraction(85, 100))
        .groupBy(*TILE_KEYS)
        .count()
        .collect()
    )
    assert n_docs / tile_documents / 2 <= len(tiles) <= 2 * n_docs / tile_documents
    assert max(tile["count"] for tile in tiles) < 3 * tile_documents


def test_connected_components_on_long_chain_and_star_graph(table):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, neighbor) for neighbor in range(100, 200)),
    ]
    labels = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        table("a bigint, b bigint", [*edges, *edges, (None, 1)])
    )
    assert_rows_equal(
        actual, [(node, label) for node, label in labels.items() if node != label]
    )
