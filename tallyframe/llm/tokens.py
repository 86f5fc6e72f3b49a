"""Tokenize batches of texts using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyframe.llm.arrays import lengths_to_bounds, from_binary, ranges, to_binary
from tallyframe.llm.words import hash_bytes
from tallyframe.llm.workers import cached_per_stage

# Data type of the token ids in the binary columns that operators return.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_PIECES = 2_000_000
_REMEMBERED_IDS = 10_000_000
_REMEMBERED_BYTES = 30_000_000
_PIECES_PER_CALL = 500
_CUT_BEFORE, _CUT_BETWEEN = 1, 2
# Every whitespace character starts with one of these bytes in UTF-8.
_BLANK_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer file at ``path`` for ``get_encoder``, so executors need no local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def max_token_id(vocabulary: str) -> int:
    """Return the largest token id from the JSON config, which uses less memory than loading the tokenizer."""
    config = json.loads(vocabulary)
    model_vocab = config["model"]["vocab"]
    ids = (
        model_vocab.values()
        if isinstance(model_vocab, dict)
        else range(len(model_vocab))
    )
    return max([max(ids), *(token["id"] for token in config.get("added_tokens") or [])])


def get_encoder(vocabulary: str) -> "TextEncoder":
    """Return this worker process's encoder, which keeps its cache until the stage ends."""
    return cached_per_stage(TextEncoder, vocabulary)


class TextEncoder:
    """Caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer always starts a new token at a space before a non-whitespace character, and at
    punctuation after a letter. Texts are split at those points, and the ids of each piece are stored in a
    bounded cache to avoid re-encoding it. Pieces are looked up by hash and verified by comparing bytes. For
    any other tokenizer, each text is a single piece.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_safe_split_table(json.loads(vocabulary))
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts, each followed by ``end_id``, and their bounds. Nulls count as empty."""
        data, text_bounds = from_binary(texts.fill_null(""), np.uint8)
        padded = data.tobytes() + bytes(8)
        split_flags = self._cuts.take(
            np.ndarray(len(data) + 1, ">u2", padded, strides=(1,))
        )
        is_split = split_flags & _CUT_BEFORE > 0
        is_split[1:] |= split_flags[:-1] & _CUT_BETWEEN > 0
        # Ignore byte pairs that cross the boundary between two texts.
        is_split[text_bounds - 1] = False
        is_split[text_bounds] = True
        split_points = np.flatnonzero(is_split)
        pieces = to_binary(data, split_points).dictionary_encode()
        cache_indices = self._numbers_of(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        bounds = lengths_to_bounds(lengths)[np.searchsorted(split_points, text_bounds)]
        ids = np.insert(self._ids[ranges(starts, lengths)], bounds[1:], end_id)
        return ids, bounds + np.arange(len(bounds))

    def _forget(self) -> None:
        # Sorted hashes of the cached pieces, each with its row index into both ragged arrays.
        self._hashes = np.empty(0, np.uint32)
        self._numbers = np.empty(0, np.int32)
        self._ids, self._bounds = np.empty(0, ID_TYPE), np.zeros(1, np.int32)
        self._bytes, self._byte_bounds = np.empty(0, np.uint8), np.zeros(1, np.int32)

    def _numbers_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding any cache misses. The pieces must be distinct."""
        cache_sizes = len(self._hashes), len(self._ids), len(self._bytes)
        if np.greater(
            cache_sizes, (_REMEMBERED_PIECES, _REMEMBERED_IDS, _REMEMBERED_BYTES)
        ).any():
            self._forget()
        data, bounds = from_binary(pieces, np.uint8)
        hashes = hash_bytes(data.tobytes() + bytes(8), bounds[:-1], bounds[1:]).astype(
            np.uint32
        )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_cached = positions < len(self._hashes)
        is_cached[is_cached] = self._are_spelled(
            self._numbers[positions[is_cached]], pieces.take(order[is_cached])
        )
        misses = order[~is_cached]
        cache_indices = np.empty(len(pieces), np.intp)
        cache_indices[order[is_cached]] = self._numbers[positions[is_cached]]
        cache_indices[misses] = np.arange(len(misses)) + len(self._hashes)
        self._learn(pieces.take(misses))
        self._hashes = np.insert(self._hashes, positions[~is_cached], hashes[misses])
        self._numbers = np.insert(
            self._numbers, positions[~is_cached], cache_indices[misses]
        )
        return cache_indices

    def _are_spelled(self, numbers: np.ndarray, pieces: pa.Array) -> np.ndarray:
        buffers = [None, pa.py_buffer(self._byte_bounds), pa.py_buffer(self._bytes)]
        cached_pieces = pa.Array.from_buffers(
            pa.binary(), len(self._byte_bounds) - 1, buffers
        )
        return pc.equal(cached_pieces.take(numbers), pieces).to_numpy(
            zero_copy_only=False
        )

    def _learn(self, pieces: pa.Array) -> None:
        data, bounds = from_binary(pieces, np.uint8)
        _extend_in_place(self._byte_bounds, len(self._bytes) + bounds[1:])
        _extend_in_place(self._bytes, data)
        raw_bytes = data.tobytes()
        texts = [
            raw_bytes[start:stop].decode(errors="replace")
            for start, stop in pairwise(bounds.tolist())
        ]
        for batch_start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[batch_start : batch_start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            _extend_in_place(self._bounds, len(self._ids) + np.cumsum(lengths))
            _extend_in_place(self._ids, encoding.ids)


def _extend_in_place(values: np.ndarray, new_values: np.ndarray | list[int]) -> None:
    """Append to ``values`` in place to avoid copying the whole cache."""
    old_size = len(values)
    values.resize(old_size + len(new_values), refcheck=False)
    values[old_size:] = new_values


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of whether a text can be split before or between each pair of adjacent bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    added_token_bytes = [token["content"].encode() for token in added_tokens]
    split_table = np.zeros((256, 256), np.uint8)
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(b" " in content or b"\n" in content for content in added_token_bytes)
    ):
        return split_table
    safe_lead_bytes = np.setdiff1d(
        np.arange(256), _BLANK_LEADS + [content[0] for content in added_token_bytes]
    )
    split_table[ord(" "), safe_lead_bytes] = _CUT_BEFORE
    split_table[ord("\n"), safe_lead_bytes] = _CUT_BEFORE | _CUT_BETWEEN
    split_table[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = _CUT_BETWEEN
    for content in added_token_bytes:
        for byte_pair in pairwise(content):
            split_table[byte_pair] = 0
    return split_table
