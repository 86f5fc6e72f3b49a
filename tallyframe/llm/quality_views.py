"""Feature extraction for the quality classifier's two views: content and metadata."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from tallyframe.llm.arrays import from_binary, get_list_bounds, bounds_to_row_indices
from tallyframe.llm.logistic import add_intercept
from tallyframe.llm.words import BLANK_SEPARATED, combine_hashes, split_words

PAGE_COLUMNS = ["text", "lang", "source", "n_chars"]

WORD_HASH_BUCKETS = 256

_SHORT_LINE_BYTES = 30
_COMPRESSED_BLOCK_BYTES = 2048
_CATEGORY_HASH_BUCKETS = 32
_NUM_RAMPS = 16
# Maps each two-byte word prefix or suffix to its hash bucket.
_AFFIX_BUCKET_TABLE = (
    combine_hashes(np.arange(2**16, dtype=np.uint64), 1) % np.uint64(WORD_HASH_BUCKETS)
).astype(np.intp)
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    string.whitespace,
)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ],
    np.int64,
)


def extract_feature_views(
    text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array
) -> list[np.ndarray]:
    """Return the content and metadata feature matrices for a batch, each with one row per document."""
    return [
        extract_content_features(text),
        extract_metadata_features(text, lang, source, n_chars),
    ]


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Extract hashed word, prefix and suffix frequencies, plus repetition and character class features.

    The first ``WORD_HASH_BUCKETS`` columns are the square roots of the relative frequencies of hashed words.
    """
    words = split_words(texts, BLANK_SEPARATED, lower=False)
    row_indices = bounds_to_row_indices(words.bounds)
    byte_pairs = np.ndarray(len(words.data) - 1, "<u2", words.data, strides=(1,))
    bucket_indices = [
        words.hashes.view(np.int64) & (WORD_HASH_BUCKETS - 1),
        _AFFIX_BUCKET_TABLE[byte_pairs[words.starts]],
        _AFFIX_BUCKET_TABLE[byte_pairs[words.stops - 2]],
    ]
    row_offsets = row_indices * WORD_HASH_BUCKETS
    total_buckets = len(texts) * WORD_HASH_BUCKETS
    counts = [
        np.bincount(row_offsets + buckets, minlength=total_buckets).reshape(
            -1, WORD_HASH_BUCKETS
        )
        for buckets in bucket_indices
    ]
    is_repeated_word = (words.hashes[1:] == words.hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    counts.append(np.bincount(row_indices[1:][is_repeated_word], minlength=len(texts)))
    frequencies = np.divide(
        np.column_stack(counts), np.maximum(words.counts, 1)[:, None], dtype=np.float32
    )

    data, bounds = from_binary(texts.fill_null(""), np.uint8)
    pages = [data[start:stop] for start, stop in pairwise(bounds)]
    page_sizes = np.maximum(np.diff(bounds), 1)
    histograms = np.array(
        [np.bincount(page, minlength=256) for page in pages], np.int64
    ).reshape(-1, 256)
    numeric_features = [
        *np.sqrt((histograms @ _BYTE_CLASSES).T / page_sizes),
        _compute_compressed_sizes(pages) / page_sizes,
    ]
    # Scale so that each numeric feature carries the same weight as one group of frequency features.
    return add_intercept(
        np.sqrt(frequencies),
        _ramp_encode(numeric_features) / np.float32(np.sqrt(_NUM_RAMPS)),
    )


def extract_metadata_features(
    texts: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array
) -> np.ndarray:
    """Extract source, language, declared size and layout features. Layout depends only on line break positions."""
    lines = pc.split_pattern(texts.fill_null("").cast(pa.binary()), b"\n")
    bounds = get_list_bounds(lines)
    line_lengths = pc.binary_length(lines.flatten()).to_numpy()
    line_counts = np.diff(bounds)

    def mean_per_doc(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(bounds_to_row_indices(bounds), values, len(texts)) / line_counts
        )

    numeric_features = [
        np.log1p(np.maximum(n_chars.fill_null(0).to_numpy(), 0)) / 14,
        np.log(line_counts) / 10,
        np.log1p(mean_per_doc(line_lengths)) / 10,
        mean_per_doc(
            np.abs(line_lengths - mean_per_doc(line_lengths).repeat(line_counts))
        )
        / (mean_per_doc(line_lengths) + 1),
        mean_per_doc(line_lengths < _SHORT_LINE_BYTES),
    ]
    return add_intercept(
        _ramp_encode(numeric_features), _hashed_one_hot(lang), _hashed_one_hot(source)
    )


def _compute_compressed_sizes(pages: list[np.ndarray]) -> np.ndarray:
    """Sum compressed sizes per block, so that long pages do not look repetitive just from reusing vocabulary."""
    compressor = zstandard.ZstdCompressor(level=-1)
    sizes = np.zeros(len(pages))
    for i, page in enumerate(pages):
        for start in range(0, len(page), _COMPRESSED_BLOCK_BYTES):
            sizes[i] += len(
                compressor.compress(page[start : start + _COMPRESSED_BLOCK_BYTES])
            )
    return sizes


def _ramp_encode(numeric_features: list[np.ndarray]) -> np.ndarray:
    """Encode values roughly in [0, 1] as piecewise linear ramps, so a linear model can fit non-monotonic curves."""
    ramps = [
        np.clip(values[:, None] * _NUM_RAMPS - np.arange(_NUM_RAMPS), 0, 1)
        for values in numeric_features
    ]
    return np.column_stack(ramps).astype(np.float32)


def _hashed_one_hot(categories: pa.Array) -> np.ndarray:
    buckets = [
        xxhash.xxh32_intdigest(category or b"") % _CATEGORY_HASH_BUCKETS
        for category in categories.cast(pa.binary()).to_pylist()
    ]
    return np.eye(_CATEGORY_HASH_BUCKETS, dtype=np.float32)[buckets]
