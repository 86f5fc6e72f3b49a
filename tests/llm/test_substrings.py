"""Tests for recompression anchors and substring deduplication, compared with a brute-force index of all windows."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import occurrences, packets, substrings
from tallyframe.llm.recompression import recompress, compute_window_anchors
from tallyframe.llm.substrings import deduplicate_substrings, remove_duplicate_spans
from tallyframe.llm.words import combine_hashes
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    blank_words,
    apply_random_edits,
    make_random_words,
)


def hash_symbols(symbols, seed=0):
    return combine_hashes(np.array(symbols, np.uint64), seed + 1)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 5), min_size=1, max_size=9), st.integers(1, 9)
        ),
        max_size=9,
    ),
    st.sampled_from([1, 2, 3, 7, 13, 20, 50]),
    st.integers(0, 1000),
)
def test_anchor_depends_only_on_window_contents(repeats, window, seed):
    words = hash_symbols(
        [symbol for pattern, count in repeats for symbol in pattern * count], seed
    )
    expected = [
        compute_window_anchors(words[i : i + window], window)[0]
        for i in range(len(words) - window + 1)
    ]
    assert compute_window_anchors(words, window).tolist() == expected


def test_recompression_shrinks_text_and_windows_share_anchors():
    words = hash_symbols(np.random.default_rng(0).integers(0, 1000, 20_000))
    pair_counts = [len(pairs.names) for pairs in recompress(words, 3)]
    assert pair_counts == sorted(pair_counts, reverse=True) and pair_counts[0] > 4_000
    assert len(set(compute_window_anchors(words, 13))) < 0.3 * len(words)
    assert len(set(compute_window_anchors(words, 50))) < 0.08 * len(words)


def brute_force_substring_dedup(rows, window):
    first_doc_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = blank_words(text), set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed.update(range(i, i + window))
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


@pytest.mark.parametrize("window", [1, 13, 50])
def test_removed_words_match_brute_force(corpus, window):
    passage = make_random_words(0, 80)
    texts = [
        make_random_words(length, 30)
        + passage[:length]
        + make_random_words(-length - 100, 9)
        for length in range(5, 80)
    ]
    texts += [apply_random_edits(make_random_words(1000, 300), i, i) for i in range(20)]
    texts += [make_random_words(2000 + i, 400, vocabulary=2) for i in range(10)]
    texts += [["a"] * length + ["b", "c"] * length for length in range(4, 60, 4)]
    texts += [
        make_random_words(3000, 200_000) + passage + make_random_words(3001, 100) * 2
    ]
    texts = [
        *map(" ".join, texts),
        "\n\t".join(passage),
        " ".join(passage).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    deduplicated_df = remove_duplicate_spans(corpus(rows), window).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    actual = [
        (doc_id, blank_words(text), *counts)
        for doc_id, text, *counts in collect_rows(deduplicated_df)
    ]
    assert sorted(actual) == list(brute_force_substring_dedup(rows, window))


def test_preserves_whitespace_and_handles_null_and_duplicate_ids(corpus):
    originals = [(1, "a b c"), (1, "a b c d")]
    duplicates = [(2, " é\n\na b\tc  y "), (2, "z a b c\n")] * 2
    docs = corpus(
        [*originals, *duplicates, (None, "a b c"), (3, None), (4, "b c d"), (5, " ")]
    )
    trimmed = [(2, " é\n\ny "), (2, "z ")] * 2
    result = deduplicate_substrings(docs, 3)
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("doc_id", "text"),
        [*originals, *trimmed, (None, "a b c"), (3, None), (5, " ")],
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert_rows_equal(remove_duplicate_spans(corpus([])), [])


def test_resolving_buckets_in_chunks_preserves_ranges(monkeypatch):
    rng, size = np.random.default_rng(0), 600
    doc_ids, starts = np.divmod(rng.permutation(size), 20)
    anchors = rng.integers(0, 200, size).astype(np.uint64)
    span_texts = pa.array([b"word%d" % anchor for anchor in anchors])
    spans = packets.Spans(
        anchors,
        doc_ids,
        np.zeros(size, np.int32),
        2 * starts,
        np.ones(size, int),
        span_texts,
    )
    monkeypatch.setattr(packets, "_PIECE_BYTES", 2000)

    def simulate_shuffle(parts, bucket_fn):
        packed = pa.Table.from_batches(
            [
                packets.pack_spans(part, bucket_fn(part).astype(np.int64))
                for part in parts
            ]
        )
        return iter(packed.sort_by("bucket").to_batches(3))

    parts = map(spans.take, np.split(np.tile(np.arange(size), 2), 40))
    resolver = partial(substrings._resolve_window_duplicates, 1)
    duplicates = occurrences.resolve_buckets(
        resolver, simulate_shuffle(parts, lambda part: np.maximum(part.names, 150))
    )
    ranges = occurrences.ranges_per_document(
        simulate_shuffle(duplicates, lambda part: np.minimum(part.doc_ids, 9))
    )
    expected = [
        (doc_id, 2 * start)
        for anchor, doc_id, start in zip(anchors, doc_ids, starts, strict=True)
        if doc_id > doc_ids[anchors == anchor].min()
    ]
    rows = pa.Table.from_batches(ranges).to_pylist()
    assert sorted(
        (row["doc_id"], start) for row in rows for start in row["starts"]
    ) == sorted(expected)
    assert len(rows) == len({row["doc_id"] for row in rows})


def test_multi_hop_shuffle_with_hot_anchors_matches_brute_force(
    corpus, large_table_plans, monkeypatch
):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(substrings, "_TEXT_BYTES_PER_BUCKET", 10_000)
    monkeypatch.setattr(substrings, "_HOT_OCCURRENCES", 20)
    texts = [
        make_random_words(i % 90, 20)
        + make_random_words(1000, 11)
        + make_random_words(i % 70, 20)
        for i in range(300)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    result = remove_duplicate_spans(corpus(rows).repartition(7, "doc_id"), 13).select(
        "doc_id", "n_removed"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, n_removed)
            for doc_id, *_, n_removed in brute_force_substring_dedup(rows, 13)
        ],
    )


@pytest.mark.parametrize("buckets", [1, 512, 120_000, 25_000_000])
def test_route_fan_out_is_bounded_for_any_bucket_count(buckets):
    route = packets.Route.to(buckets, len)
    assert (
        route.fan_out <= packets.MAX_FAN_OUT
        and buckets <= route.fan_out**route.hops
        and route.hops <= 3
    )
