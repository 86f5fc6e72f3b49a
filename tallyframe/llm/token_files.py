"""Read and write a corpus as a single stream of Simple-8b encoded token ids, split into ordered shards.

Each shard is a Parquet file, so Spark's commit protocol handles task failures and any file system is
supported. A shard has one record per document:

- ``doc_id``, ``shard``, ``position`` (the document's token offset within its shard) and ``n_tokens``;
- ``words``: the ids as little-endian 64-bit words (see ``simple8b``), in blocks of ``TOKENS_PER_BLOCK`` ids;
- ``block_offsets``: the word offset of each block, for random access into long documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallyframe.llm import simple8b
from tallyframe.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    bounds_to_row_indices,
    to_binary,
    to_lists,
)
from tallyframe.llm.offsets import compute_shard_offsets
from tallyframe.llm.tasks import Batches, iter_chunks, map_batches, map_chunks
from tallyframe.llm.tokens import broadcast_vocabulary, get_encoder

TOKENS_PER_BLOCK = 256
RECORD_SCHEMA = "doc_id bigint, shard int, position bigint, n_tokens bigint, words binary, block_offsets array<int>"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write to a new directory in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows with the same id are all
    written, ordered by text hash. Each text is one record, regardless of length. Other columns are ignored.
    """
    sort_keys = ["doc_id", "text_hash"]
    sorted_df = (
        docs.select(
            col("doc_id").cast("bigint"), "text", xxhash64("text").alias("text_hash")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode_fn = partial(
        _encode_shard, broadcast_vocabulary(docs.sparkSession, tokenizer_path), end_id
    )
    map_batches(sorted_df, encode_fn, RECORD_SCHEMA).write.parquet(
        path, compression="zstd"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode the token files in the directory ``path``.

    Returns one row per document with ``doc_id``, ``start`` (its token offset in the whole stream), ``n_tokens``,
    and ``ids`` as little-endian unsigned 32-bit integers. An empty corpus returns no rows.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    decoded_df = map_chunks(
        records.drop("block_offsets"),
        _decode_records,
        "doc_id bigint, shard int, position bigint, n_tokens bigint, ids binary",
        by="words",
    )
    return decoded_df.join(compute_shard_offsets(records), "shard").select(
        "doc_id",
        (col("shard_start") + col("position")).alias("start"),
        "n_tokens",
        "ids",
    )


def read_span(
    words: bytes, block_offsets: list[int], start: int, stop: int
) -> np.ndarray:
    """Return the token ids in ``[start, stop)`` of a stored document, decoding only the blocks needed."""
    encoded = np.frombuffer(words, simple8b.WORD_TYPE)
    offsets = [*block_offsets, len(encoded)]
    start_block, stop_block = (
        min(block, len(block_offsets))
        for block in (start // TOKENS_PER_BLOCK, -(-stop // TOKENS_PER_BLOCK))
    )
    ids, _ = simple8b.decode(
        encoded[offsets[start_block] : offsets[stop_block]], np.zeros(1, np.int64)
    )
    return ids[
        start - start_block * TOKENS_PER_BLOCK : stop - start_block * TOKENS_PER_BLOCK
    ]


def _encode_shard(vocabulary: Broadcast, end_id: int, batches: Batches) -> Batches:
    shard_id = TaskContext.get().partitionId()
    position = 0
    for chunk in iter_chunks(batches):
        ids, bounds = get_encoder(vocabulary.value).encode(chunk["text"], end_id)
        block_bounds = lengths_to_bounds(-(-np.diff(bounds) // TOKENS_PER_BLOCK))
        doc_indices = bounds_to_row_indices(block_bounds)
        block_starts = (
            bounds[doc_indices]
            + (np.arange(block_bounds[-1]) - block_bounds[doc_indices])
            * TOKENS_PER_BLOCK
        )
        words, word_bounds = simple8b.encode(ids, np.append(block_starts, len(ids)))
        block_offsets = word_bounds[:-1] - word_bounds[block_bounds[doc_indices]]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shard": np.full(len(chunk), shard_id, np.int32),
                "position": position + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "words": to_binary(words, word_bounds[block_bounds]),
                "block_offsets": to_lists(block_offsets.astype(np.int32), block_bounds),
            }
        )
        position += len(ids)


def _decode_records(records: pa.RecordBatch) -> pa.RecordBatch:
    ids, bounds = simple8b.decode(*from_binary(records["words"], simple8b.WORD_TYPE))
    if not np.array_equal(np.diff(bounds), records["n_tokens"].to_numpy()):
        raise ValueError(
            "a token file is damaged: a document does not decode to its stated length"
        )
    return records.drop_columns("words").append_column("ids", to_binary(ids, bounds))
