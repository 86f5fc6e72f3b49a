"""Tests that hash collisions never cause false matches, using a colliding word pair and 3-bit hashes."""

from fractions import Fraction
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm import shingles, substrings, tokens, words
from tallyframe.llm.jaccard import jaccard_components
from tallyframe.llm.packing import pack_documents
from tests.helpers import assert_rows_equal
from tests.llm.test_jaccard import compute_shingles as plain_shingles
from tests.llm.test_substrings import brute_force_substring_dedup
from tests.llm.texts import EDGE_CASE_TEXTS, apply_random_edits, make_random_words

# Two words constructed to have the same 64-bit hash.
ONE = "jntxbqdvfyauuraa"
OTHER = "iqzglyvxaahaaavo"

TEXTS = [
    " ".join(apply_random_edits(make_random_words(seed % 5, 60, 40), seed, 6))
    for seed in range(30)
] + EDGE_CASE_TEXTS[1:]


@pytest.fixture
def weak_hashes(monkeypatch):
    original_hash = words.hash_bytes
    for module in (words, tokens):
        monkeypatch.setattr(
            module, "hash_bytes", lambda *args: original_hash(*args) & np.uint64(7)
        )


def test_operators_distinguish_words_with_colliding_hashes(corpus, token_ids):
    assert (
        len(
            set(
                words.split_words(
                    pa.array([ONE, OTHER]), words.BLANK_SEPARATED, lower=False
                ).hashes
            )
        )
        == 1
    )
    texts = [f"{ONE} " * 13, f"{OTHER} " * 13, f"{OTHER} " * 14, f"{ONE} {OTHER} " * 7]
    docs = corpus(list(enumerate(texts, 1)))
    assert_rows_equal(
        jaccard_components(docs, 4, 0.85), [(1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 2, 4)]
    )
    removed_counts_df = substrings.remove_duplicate_spans(docs, 13).select(
        "doc_id", "n_removed"
    )
    assert_rows_equal(removed_counts_df, [(1, 0), (2, 0), (3, 14), (4, 0)])
    packed_df = pack_documents(
        corpus([(1, ONE), (2, OTHER)]).coalesce(1),
        tokens.default_tokenizer_path(),
        end_id=1,
    )
    ids_by_doc = {
        row.doc_id: np.frombuffer(row.ids, tokens.ID_TYPE).tolist()
        for row in packed_df.collect()
    }
    assert ids_by_doc == {1: [*token_ids(ONE), 1], 2: [*token_ids(OTHER), 1]}


@given(st.lists(st.sampled_from([0, 1, 1, 1, 2**24]), max_size=60), st.integers(1, 14))
def test_window_codes_are_equal_iff_windows_are_equal(codes, width):
    windows = [
        tuple(codes[start : start + width]) for start in range(len(codes) - width + 1)
    ]
    actual = words.window_codes(np.array(codes, np.intp), width).tolist()
    assert (
        len(set(zip(windows, actual, strict=True)))
        == len(set(windows))
        == len(set(actual))
    )


def test_token_cache_handles_hash_collisions(weak_hashes, token_ids):
    with open(tokens.default_tokenizer_path(), encoding="utf-8") as file:
        encoder = tokens.TextEncoder(file.read())
    for text in TEXTS * 2:
        assert encoder.encode(pa.array([text]), end_id=2)[0].tolist() == [
            *token_ids(text),
            2,
        ]


def test_shingle_set_sizes_and_overlaps_are_unaffected_by_hash_collisions(weak_hashes):
    docs = pa.record_batch(
        {"doc_id": range(len(TEXTS)), "text_hash": range(len(TEXTS)), "text": TEXTS}
    )
    profiles = shingles._profile_batch(
        2, Fraction(4, 5), SimpleNamespace(value=np.zeros(2, np.uint8)), docs
    )
    codes, bounds = shingles.shingle_sets(docs, 2)
    actual = [set(codes[start:stop]) for start, stop in pairwise(bounds)]
    expected = [plain_shingles(text, 2) for text in TEXTS]
    overlaps = [[len(left & right) for right in expected] for left in expected]
    counts = shingles.decode_count_matrix(profiles["counts"])
    assert profiles["n_shingles"].to_pylist() == list(map(len, expected))
    assert [[len(left & right) for right in actual] for left in actual] == overlaps
    assert (np.minimum(counts[:, None], counts).sum(axis=2) >= overlaps).all()


def test_duplicate_window_detection_handles_hash_collisions(weak_hashes):
    rows = [
        {
            "doc_id": doc_id,
            "variant": 0,
            "text": text,
            "starts": [0],
            "stops": [len(text.split()) - 2],
        }
        for doc_id, text in enumerate(TEXTS[:30])
    ]
    no_hot_keys = SimpleNamespace(value=np.empty(0, np.uint64))
    (left_candidates, left_duplicates), (right_candidates, right_duplicates) = (
        substrings._scan_windows(
            3, no_hot_keys, pa.RecordBatch.from_pylist(rows[offset::2])
        )
        for offset in (0, 1)
    )
    _, cross_batch_duplicates = substrings._resolve_window_duplicates(
        3, left_candidates.followed_by(right_candidates)
    )
    windows = zip(
        *left_duplicates.followed_by(right_duplicates).followed_by(
            cross_batch_duplicates
        ),
        strict=True,
    )
    covered_positions = {
        (doc_id, start + step)
        for _, doc_id, _, start, *_ in windows
        for step in range(3)
    }
    expected = [
        n_removed
        for *_, n_removed in brute_force_substring_dedup(enumerate(TEXTS[:30]), 3)
    ]
    assert np.bincount([doc_id for doc_id, _ in covered_positions]).tolist() == expected
