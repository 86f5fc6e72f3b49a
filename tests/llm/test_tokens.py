"""Tests for tokenization, Simple-8b token files, and sequence packing in Hilbert curve order."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm import packing, simple8b, tokens
from tallyframe.llm.arrays import lengths_to_bounds
from tallyframe.llm.hilbert import compute_hilbert_keys
from tallyframe.llm.packing import assemble_sequences, pack_documents
from tallyframe.llm.token_files import read_span, read_token_files, write_token_files
from tallyframe.llm.tokens import ID_TYPE, TextEncoder, default_tokenizer_path
from tests.helpers import assert_rows_equal, list_data_files, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_words

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "The",
    "é",
    "東",
    "'s",
    "'",
    "1",
    "!",
    "<",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=14
).map("".join)


def make_mixed_corpus():
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(make_random_words(seed, seed * 7)) for seed in range(60)),
        " ".join(make_random_words(0, 40_000)),
    ]
    rows = list(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    return [*rows, rows[20], (None, "no id")]


def decode_token_ids(buffer):
    return np.frombuffer(buffer, ID_TYPE).tolist()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(
        default_tokenizer_path().replace("byte_bpe_50k.json", request.param)
    )
    return tokenizer, TextEncoder(tokenizer.to_str())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY | st.text(max_size=30), max_size=5))
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, bounds = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in itertools.pairwise(bounds)
    ] == expected


def test_max_token_id_matches_tokenizer_vocabulary(encoders):
    tokenizer, _ = encoders
    assert tokens.max_token_id(tokenizer.to_str()) == max(
        tokenizer.get_vocab().values()
    )


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    tokenizer, encoder = encoders
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 20)
    for seed in range(5):
        text = " ".join(make_random_words(seed, 40, vocabulary=60))
        ids, _ = encoder.encode(pa.array([text]), end_id=2)
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]


ID_BLOCK_STRATEGY = st.lists(
    st.integers(0, 32).flatmap(
        lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=300)
    )
    | st.lists(
        st.integers(simple8b.ESCAPE_THRESHOLD - 2, simple8b.ESCAPE_THRESHOLD + 2)
    ),
    max_size=5,
)


@settings(deadline=None)
@given(ID_BLOCK_STRATEGY)
def test_simple8b_blocks_decode_in_bulk_and_individually(blocks):
    ids = np.array([*itertools.chain(*blocks)], ID_TYPE)
    bounds = lengths_to_bounds([len(block) for block in blocks])
    words, word_bounds = simple8b.encode(ids, bounds)
    decoded, decoded_bounds = simple8b.decode(words, word_bounds)
    assert (
        decoded.tolist() == ids.tolist() and decoded_bounds.tolist() == bounds.tolist()
    )
    for block, (start, stop) in zip(
        blocks, itertools.pairwise(word_bounds), strict=True
    ):
        assert simple8b.decode(words[start:stop], np.zeros(1, int))[0].tolist() == block


def test_simple8b_words_match_documented_bit_layout():
    codes = np.array([0] * 360 + [1] * 60 + [5, 2**14, 0, 3] + [2**31], np.uint32)
    words, bounds = simple8b.pack(codes, np.array([0, len(codes)]))
    assert words.tolist() == [
        0,
        1 << 60,
        2 << 60 | 2**60 - 1,
        12 << 60 | 3 << 45 | 2**29 | 5,
        15 << 60 | 2**31,
    ]
    assert (
        bounds.tolist() == [0, 5]
        and simple8b.unpack(words)[0].tolist() == codes.tolist()
    )
    escaped, _ = simple8b.encode(np.array([7, 50_000, 9], ID_TYPE), np.array([0, 3]))
    assert (
        simple8b.unpack(escaped)[0].tolist()
        == [
            8,
            0,
            50_001 - simple8b.ESCAPE_THRESHOLD,
            10,
        ]
        and len(escaped) == 1
    )


@pytest.mark.usefixtures("large_table_plans")
def test_token_files_round_trip_in_doc_id_order(spark, corpus, token_ids, tmp_path):
    rows = make_mixed_corpus()
    path = str(tmp_path / "tokens")
    write_token_files(corpus(rows), path, default_tokenizer_path(), end_id=2)
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*token_ids(text), 2]
        expected.append((start, doc_id, len(ids), ids))
        start += len(ids)
    actual = collect_rows(read_token_files(spark, path))
    assert (
        sorted(
            (start, doc_id, count, decode_token_ids(ids))
            for doc_id, start, count, ids in actual
        )
        == expected
    )
    stored_records = [
        record
        for file in list_data_files(path)
        for record in pq.read_table(file).to_pylist()
    ]
    for record, (_, doc_id, _, ids) in zip(stored_records, expected, strict=True):
        assert record["doc_id"] == doc_id
        assert (
            read_span(record["words"], record["block_offsets"], 300, 777).tolist()
            == ids[300:777]
        )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.usefixtures("large_table_plans")
def test_packing_includes_every_token_once_without_gaps(corpus, token_ids):
    rows = make_mixed_corpus()
    packed = pack_documents(
        corpus(rows), default_tokenizer_path(), end_id=1, sequence_length=128
    )
    pieces = sorted(
        packed.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    documents, position = [], 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 128)
        assert 0 < piece.length <= 128 - piece.offset
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][2]))
        documents[-1][2].extend(decode_token_ids(piece.ids))
        position += piece.length
    assert_rows_equal(
        documents,
        [(doc_id, len(ids := [*token_ids(text), 1]), ids) for doc_id, text in rows],
    )
    sequences = sorted(
        assemble_sequences(packed, pad_id=7, sequence_length=128).collect()
    )
    padding = 0 if (position % 128).bit_count() <= 1 else -position % 128
    stream = [token for _, _, ids in documents for token in ids]
    assert [
        token for sequence in sequences for token in decode_token_ids(sequence.ids)
    ] == stream + [7] * padding


def test_packing_clusters_documents_by_topic(corpus):
    topics = [
        "ship sail wind harbour sea anchor",
        "oven flour bake sugar dough yeast",
        "goal team match score ball",
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 3].split(), k=200)))
        for doc_id in range(150)
    ]
    first_pieces = pack_documents(
        corpus(rows), default_tokenizer_path(), end_id=1
    ).filter("start = 0")
    topic_order = [
        piece.doc_id % 3
        for piece in first_pieces.orderBy("sequence_id", "offset").collect()
    ]
    assert (
        sum(
            previous != current for previous, current in itertools.pairwise(topic_order)
        )
        <= 10
    )


@pytest.mark.usefixtures("large_table_plans")
def test_packing_orders_by_hilbert_key_then_doc_id(corpus, token_ids):
    def sort_key(row):
        ids = np.array([*token_ids(row[1]), 1])
        return (
            packing._compute_curve_keys(ids, lengths_to_bounds([len(ids)]), 4)[0],
            row[0] is not None,
            row[0],
        )

    first_pieces = pack_documents(
        corpus(make_mixed_corpus()), default_tokenizer_path(), end_id=1
    ).filter("start = 0")
    doc_order = [
        piece.doc_id
        for piece in first_pieces.orderBy("sequence_id", "offset").collect()
    ]
    assert doc_order == [
        doc_id for doc_id, _ in sorted(make_mixed_corpus(), key=sort_key)
    ]


def test_empty_corpus_produces_no_tokens(spark, corpus, tmp_path):
    write_token_files(
        corpus([]), str(tmp_path / "tokens"), default_tokenizer_path(), end_id=2
    )
    assert_rows_equal(read_token_files(spark, str(tmp_path / "tokens")), [])
    assert_rows_equal(
        pack_documents(corpus([]), default_tokenizer_path(), end_id=1), []
    )
