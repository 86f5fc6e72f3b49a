"""Pack documents into training sequences so that similar documents share a sequence.

Each document's token counts are feature-hashed and randomly projected to a few dimensions. Documents are
sorted along a Hilbert curve through that space, and the resulting token stream is split into full sequences.
"""

from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    spark_partition_id,
    unhex,
    when,
    zeroifnull,
)

from tallyframe.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    bounds_to_row_indices,
    ranges,
    to_binary,
)
from tallyframe.llm.hilbert import compute_hilbert_keys
from tallyframe.llm.offsets import compute_shard_offsets
from tallyframe.llm.tasks import map_chunks, store
from tallyframe.llm.tokens import (
    ID_TYPE,
    broadcast_vocabulary,
    get_encoder,
    max_token_id,
)
from tallyframe.llm.words import combine_hashes, mix64

_NUM_HASHED_FEATURES = 1024
_KEY_BITS = 60
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into pieces at sequence boundaries.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``,
    ``sequence_id`` (0-based), ``offset`` within the sequence, and ``ids`` as little-endian unsigned 32-bit
    integers. Every token belongs to exactly one piece, and only the last sequence can be short.

    A null or empty text produces only ``end_id``, and a long one spans several sequences. Ties on the curve
    are broken by ``doc_id``, nulls first. Duplicate rows are each packed, and empty input gives an empty
    result. Other columns are ignored.
    """
    if sequence_length < 1 or not 1 < dimensions <= _KEY_BITS:
        raise ValueError(
            f"a sequence needs at least one token, and the curve 2 to {_KEY_BITS} dimensions"
        )
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    stored_type = np.min_scalar_type(max(end_id, max_token_id(vocabulary.value)))
    encoded = map_chunks(
        docs.select(col("doc_id").cast("bigint"), "text"),
        partial(_tokenize_with_curve_keys, vocabulary, end_id, dimensions, stored_type),
        "doc_id bigint, curve_key bigint, n_tokens bigint, ids binary",
    )
    encoded = store(
        encoded.withColumn("row", monotonically_increasing_id()), "encoded_documents"
    )
    with_offsets = encoded.select("row", "doc_id", "ids").join(
        _compute_stream_offsets(encoded), "row"
    )
    return map_chunks(
        with_offsets,
        partial(_split_into_pieces, sequence_length, stored_type),
        _PIECE_SCHEMA,
        by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Aggregate pieces into ``sequence_id``, ``n_tokens``, ``piece_offsets`` (for attention masks) and ``ids``.

    A short sequence is padded to ``sequence_length`` unless its own length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("piece_offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int"))
    )
    return sequences.withColumn("ids", concat("ids", padding))


def _compute_stream_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each row's token offset in curve order. Only keys and lengths are sorted, never token ids."""
    sort_cols = ["curve_key", "doc_id", "row"]
    range_partitioned = encoded.select(*sort_cols, "n_tokens").repartitionByRange(
        *sort_cols
    )
    sharded = store(
        range_partitioned.withColumn("shard", spark_partition_id()), "curve_order"
    )
    preceding_rows = (
        Window.partitionBy("shard")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    position = col("shard_start") + zeroifnull(F.sum("n_tokens").over(preceding_rows))
    return sharded.join(compute_shard_offsets(sharded), "shard").select(
        "row", position.alias("position")
    )


@cache
def _build_random_projection(dimensions: int) -> np.ndarray:
    """Build a deterministic matrix of random signs, one per hashed feature and dimension."""
    indices = np.arange(_NUM_HASHED_FEATURES * dimensions, dtype=np.uint64).reshape(
        -1, dimensions
    )
    return np.where(combine_hashes(indices, 1) & 1, 1.0, -1.0)


def _compute_curve_keys(
    ids: np.ndarray, bounds: np.ndarray, dimensions: int
) -> np.ndarray:
    features = (mix64(ids.astype(np.uint64)) & (_NUM_HASHED_FEATURES - 1)).view(
        np.int64
    )
    counts = [
        np.bincount(features[start:stop], minlength=_NUM_HASHED_FEATURES)
        for start, stop in pairwise(bounds)
    ]
    vectors = np.sqrt(counts)
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # Projections of unit vectors are roughly standard normal; this maps them to roughly uniform on [0, 1].
    coords = 0.5 + 0.5 * np.tanh(
        0.85 * np.einsum("df,fa->da", vectors, _build_random_projection(dimensions))
    )
    bits = _KEY_BITS // dimensions
    return compute_hilbert_keys(np.minimum(coords * 2**bits, 2**bits - 1), bits)


def _tokenize_with_curve_keys(
    vocabulary: Broadcast,
    end_id: int,
    dimensions: int,
    stored_type: np.dtype,
    docs: pa.RecordBatch,
) -> pa.RecordBatch:
    ids, bounds = get_encoder(vocabulary.value).encode(docs["text"], end_id)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "curve_key": _compute_curve_keys(ids, bounds, dimensions),
            "n_tokens": np.diff(bounds),
            "ids": to_binary(ids.astype(stored_type), bounds),
        }
    )


def _split_into_pieces(
    sequence_length: int, stored_type: np.dtype, docs: pa.RecordBatch
) -> pa.RecordBatch:
    ids, bounds = from_binary(docs["ids"], stored_type)
    doc_offsets = docs["position"].to_numpy()
    lengths = np.diff(bounds)
    first_seq_ids = doc_offsets // sequence_length
    piece_counts = (doc_offsets + lengths - 1) // sequence_length - first_seq_ids + 1
    doc_indices = bounds_to_row_indices(lengths_to_bounds(piece_counts))
    seq_ids = ranges(first_seq_ids, piece_counts)
    position = np.maximum(seq_ids * sequence_length, doc_offsets[doc_indices])
    start = position - doc_offsets[doc_indices]
    piece_bounds = np.append(bounds[doc_indices] + start, len(ids))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": start,
            "length": np.diff(piece_bounds),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": seq_ids,
            "offset": position % sequence_length,
            "ids": to_binary(ids.astype(ID_TYPE), piece_bounds),
        }
    )
