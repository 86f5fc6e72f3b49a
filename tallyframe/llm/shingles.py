"""Document shingle sets and the compact profiles that represent them in a similarity join."""

import hashlib
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyframe.llm.arrays import (
    lengths_to_bounds,
    distinct_per_row,
    from_binary,
    ranges,
    to_binary,
    to_lists,
)
from tallyframe.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    map_chunks,
    map_groups,
    store,
)
from tallyframe.llm.words import (
    BLANK_SEPARATED,
    SpanHasher,
    Words,
    split_words,
    window_codes,
    word_codes,
)
from tallyframe.operators.sizing import estimated_bytes

COUNT_GROUPS = 256

# A shingle is packed into one integer: a 5-bit frequency class, a 6-bit inverted length, and a hash. Sorting
# puts rare shingles first, and among those the longest, which are the least likely to match by coincidence.
_HASH_BITS = 53
_CLASS_SHIFT = 59
_MAX_FREQUENCY_CLASS = 63

# The sketch size scales with the corpus, but is capped because every task builds its own copy.
_BYTES_PER_SKETCH_BUCKET = 512
_SKETCH_BITS = range(16, 24)
_SKETCH_SLICES = 1024

_PROFILE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, counts binary, rarest array<bigint>"


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle hashes in order, and their bounds. Hashes are consistent across tasks.

    A shingle is ``width`` consecutive words, or the whole text if it has fewer words.
    """
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = ranges(words.bounds[:-1], counts)
    stops = starts + np.repeat(widths, counts)
    byte_offsets = lengths_to_bounds(words.stops - words.starts)
    inverted_lengths = np.maximum(
        _MAX_FREQUENCY_CLASS - (byte_offsets[stops] - byte_offsets[starts]), 0
    ).astype(np.uint64)
    shingles = (inverted_lengths << _HASH_BITS) | (
        SpanHasher(words.hashes)(starts, stops) >> (64 - _HASH_BITS)
    )
    return shingles, lengths_to_bounds(counts)


def shingle_codes(
    word_strings: pa.Array, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same shingles as ``shingle_hashes``, encoded as collision-free integer codes, and their bounds."""
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_codes = np.insert(
        word_codes(word_strings) + 1, np.repeat(np.cumsum(word_counts), padding), 0
    )
    counts = np.maximum(word_counts + padding - width + 1, 0)
    starts = ranges(lengths_to_bounds(word_counts + padding)[:-1], counts)
    return window_codes(padded_codes, width)[starts], lengths_to_bounds(counts)


def shingle_sets(docs: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``shingle_codes`` of each ``text`` after ASCII lowercasing, and their bounds."""
    chunks = [
        (words.spellings(), words.counts)
        for words in map(_split_document_words, iter_chunks([docs]))
    ]
    word_strings, word_counts = zip(*chunks, strict=True)
    return distinct_per_row(
        *shingle_codes(
            pa.concat_arrays(word_strings), np.concatenate(word_counts), width
        )
    )


def profile_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build a shingle set profile of each row's ``text``, keyed by ``doc_id`` and ``text_hash``.

    A profile consists of ``n_shingles``, the SHA-256 ``digest`` of the words, the count vector ``counts`` (see
    ``decode_count_matrix``) and ``rarest``. The latter is used for prefix filtering: it holds enough of the
    rarest shingles that any two sets with a similarity of at least ``threshold`` share one.
    """
    classes = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_classes(texts, width)
    )
    profiles = map_chunks(
        texts, partial(_profile_batch, width, threshold, classes), _PROFILE_SCHEMA
    )
    return store(profiles, "set_profiles")


def decode_count_matrix(counts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode count vectors into the rows of a matrix. Each is stored in the smallest unsigned dtype that fits."""
    return np.stack(
        [
            np.frombuffer(row, f"u{len(row) // COUNT_GROUPS}")
            for row in counts.to_pylist()
        ]
    )


def _split_document_words(docs: pa.RecordBatch) -> Words:
    return split_words(docs["text"], BLANK_SEPARATED, lower=True)


def _sketch_bucket_indices(shingles: np.ndarray, cells: int) -> np.ndarray:
    return shingles.view(np.int64) & (cells - 1)


def _estimate_frequency_classes(texts: DataFrame, width: int) -> np.ndarray:
    """Count all shingles in a sketch and classify each bucket by how far its count exceeds the noise floor.

    The classes only determine the shingle order. Any order produces the same similarity links.
    """
    bits = (estimated_bytes(texts) // _BYTES_PER_SKETCH_BUCKET).bit_length()
    n_buckets = 2 ** min(max(bits, _SKETCH_BITS[0]), _SKETCH_BITS[-1])
    schema = "slice int, counts binary"
    partial_counts = map_batches(
        texts.select("text"), partial(_count_sketch_buckets, width, n_buckets), schema
    )
    merged_counts = map_groups(
        partial_counts, ["slice"], _sum_sketch_slices, schema
    ).toArrow()
    counts = np.zeros((_SKETCH_SLICES, n_buckets // _SKETCH_SLICES), np.int64)
    slices, _ = from_binary(merged_counts["counts"], np.int64)
    counts[merged_counts["slice"].to_numpy()] = slices.reshape(-1, counts.shape[1])
    median_count = np.median(counts)
    excess = (counts.ravel() - median_count) / (4 * np.sqrt(median_count) + 4)
    return np.ceil(np.log2(np.clip(excess, 1, 2**31))).astype(np.uint8)


def _count_sketch_buckets(width: int, cells: int, batches: Batches) -> Batches:
    counts = np.zeros(cells, np.uint32)
    for chunk in iter_chunks(batches):
        shingles, _ = distinct_per_row(
            *shingle_hashes(_split_document_words(chunk), width)
        )
        np.add.at(counts, _sketch_bucket_indices(shingles, cells), np.uint32(1))
    bounds = np.linspace(0, cells, _SKETCH_SLICES + 1, dtype=np.int64)
    if counts.any():
        yield pa.record_batch(
            {
                "slice": np.arange(_SKETCH_SLICES, dtype=np.int32),
                "counts": to_binary(counts, bounds),
            }
        )


def _sum_sketch_slices(batches: Batches) -> Batches:
    total = 0
    for batch in batches:
        counts, _ = from_binary(batch["counts"], np.uint32)
        total += counts.reshape(len(batch), -1).sum(axis=0, dtype=np.int64)
    yield pa.record_batch(
        {"slice": batch["slice"].take([0]), "counts": [total.tobytes()]}
    )


def _profile_batch(
    width: int, threshold: Fraction, classes: Broadcast, docs: pa.RecordBatch
) -> pa.RecordBatch:
    words = _split_document_words(docs)
    word_strings = words.spellings()
    normalized_texts = pc.binary_join(
        to_lists(word_strings, words.bounds), b" "
    ).to_pylist()
    codes, bounds = shingle_codes(word_strings, words.counts, width)
    hash_by_code = np.empty(codes.max(initial=0) + 1, np.uint64)
    hash_by_code[codes] = shingle_hashes(words, width)[0]
    # Deduplicate by code so that hash collisions stay distinct: sizes are exact and count vectors bound overlaps.
    codes, bounds = distinct_per_row(codes, bounds)
    shingles, count_vectors = hash_by_code[codes], []
    groups = shingles.view(np.int64) & (COUNT_GROUPS - 1)
    frequency_classes = classes.value[
        _sketch_bucket_indices(shingles, len(classes.value))
    ]
    ranked_shingles = shingles | (frequency_classes.astype(np.uint64) << _CLASS_SHIFT)
    for start, stop in pairwise(bounds.tolist()):
        vector = np.bincount(groups[start:stop], minlength=COUNT_GROUPS)
        count_vectors.append(vector.astype(np.min_scalar_type(vector.max())).tobytes())
        ranked_shingles[start:stop].sort()
    sizes = np.diff(bounds)
    max_mismatches = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.minimum(max_mismatches + 1, sizes)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "text_hash": docs["text_hash"],
            "n_shingles": sizes,
            "digest": [hashlib.sha256(text).digest() for text in normalized_texts],
            "counts": count_vectors,
            "rarest": to_lists(
                ranked_shingles[ranges(bounds[:-1], prefix_lengths)].view(np.int64),
                lengths_to_bounds(prefix_lengths),
            ),
        }
    )
