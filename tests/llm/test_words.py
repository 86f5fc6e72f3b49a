"""Tests for word splitting and hashing, size-bounded chunking of task input, and the Bloom filter."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tallyframe.llm import words as splitting
from tallyframe.llm.bloom import split_by_bloom_filter
from tallyframe.llm.tasks import CHUNK_BYTES, iter_chunks
from tests.helpers import collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, alphanumeric_words, blank_words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("aAbZ09 \n\t.é\x00東", max_size=90), max_size=6
)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.booleans())
def test_hashes_are_equal_iff_words_are_equal(texts, alphanumeric):
    texts = [*texts, *EDGE_CASE_TEXTS]
    pattern = splitting.ALPHANUMERIC if alphanumeric else splitting.BLANK_SEPARATED
    expected = [
        (alphanumeric_words if alphanumeric else blank_words)(text) for text in texts
    ]
    words = splitting.split_words(
        pa.array(["sliced off", *texts])[1:], pattern, lower=alphanumeric
    )
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, words.hashes, strict=True)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_span_hashes_are_position_independent():
    words = splitting.split_words(
        pa.array(["a b c b a b c"]), splitting.BLANK_SEPARATED, lower=False
    )
    hashes = splitting.SpanHasher(words.hashes)(np.arange(5), np.arange(5) + 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 4


def test_word_column_expressions_match_python_reference(corpus):
    texts = [*EDGE_CASE_TEXTS, "".join(map(chr, range(300))), "\u212a İ ΑΣ.Α"]
    text_col = col("text")
    result = corpus(list(enumerate(texts))).select(
        "doc_id",
        splitting.alphanumeric_words(text_col),
        splitting.count_alphanumeric_words(text_col),
    )
    expected = [
        (doc_id, words, len(words))
        for doc_id, words in enumerate(map(alphanumeric_words, texts))
    ]
    assert sorted(collect_rows(result)) == expected


def test_chunking_preserves_rows_and_bounds_chunk_size():
    texts = [None, "y" * 3 * CHUNK_BYTES, *["x" * 10_000] * 400]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})])
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len(text) for _, text in pairwise(chunk)) <= CHUNK_BYTES for chunk in chunks
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key, df = xxhash64("id"), spark.range(50_000)
    matched_df, unmatched_df = split_by_bloom_filter(
        df, key, df.filter("id < 5000").select(key)
    )
    assert 5_000 <= matched_df.count() < 5_050
    assert (
        unmatched_df.count() == 50_000 - matched_df.count()
        and unmatched_df.filter("id < 5000").isEmpty()
    )
