"""Exact substring deduplication: remove passages that already occur in an earlier document.

Recompression assigns an anchor to every word window, and adjacent windows share anchors. The first pass
shuffles only the anchors and finds those shared by multiple documents. The second pass groups the words by
shared anchor and compares them window by window. Identical windows have identical anchors, so there are no
false negatives; and since the words themselves are compared, anchor collisions cause no false positives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, octet_length, struct, xxhash64

from tallyframe.llm.arrays import (
    lengths_to_bounds,
    factorize,
    from_binary,
    get_list_bounds,
    bounds_to_row_indices,
    ranges,
    find_run_bounds,
    to_binary,
    to_lists,
)
from tallyframe.llm.bloom import split_by_bloom_filter
from tallyframe.llm.occurrences import find_matching_ranges, occurs_in_earlier_doc
from tallyframe.llm.packets import Spans
from tallyframe.llm.recompression import compute_window_anchors
from tallyframe.llm.tasks import map_chunks, store, make_text_udf
from tallyframe.llm.words import (
    BLANK_SEPARATED,
    SpanHasher,
    split_words,
    window_codes,
    word_codes,
)
from tallyframe.operators import skew
from tallyframe.operators.sizing import get_shuffle_partitions
from tallyframe.storage import generate_unique_name

WINDOW_WORDS = 50

_TEXT_BYTES_PER_BUCKET = 2**22
_BUCKETS_PER_TASK = 2
# Anchors that occur more often than this are hot keys: their surrounding words might not fit in one task.
_HOT_OCCURRENCES = 20_000
_MAX_HOT_ANCHORS = 2**20


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find the word ranges covered by a window that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``variant`` (``hash(text)``) and the ``starts`` and ``stops`` of the ranges, as
    zero-based offsets in whitespace-separated words. Documents without duplicate spans are omitted.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        col("doc_id").cast("bigint"), F.hash("text").alias("variant"), "text"
    ).dropna()
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = (
        text_bytes // _TEXT_BYTES_PER_BUCKET
        + _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    )
    shared_anchors = find_matching_ranges(
        texts, partial(_scan_anchors, window), _resolve_anchor_duplicates, num_buckets
    )
    candidates, _ = _join_ranges(
        texts, store(shared_anchors, "shared_anchors"), "found"
    )
    candidates = candidates.filter(isnotnull("found")).select("text", "found.*")
    scan_fn = partial(_scan_windows, window, _broadcast_hot_anchors(texts, window))
    return store(
        find_matching_ranges(
            candidates,
            scan_fn,
            partial(_resolve_window_duplicates, window),
            num_buckets,
        ),
        "repeats",
    )


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the ranges from ``find_duplicate_spans`` from ``text``, and add ``n_words`` and ``n_removed``.

    Words are compared exactly, and windows are matched against the original input. Each word is removed with
    its trailing whitespace; the rest of the text is unchanged. Duplicates within one document, or between rows
    with the same id, are kept. A null text stays null and has zero words. Rows with a null id are unchanged
    and cause no removals elsewhere. All rows and columns are preserved, except that existing ``n_words`` and
    ``n_removed`` columns are overwritten. Each text is searched in full by a single task, regardless of its
    length. An empty corpus produces an empty result.
    """
    result_col = generate_unique_name("outcome")
    result_df = _with_dedup_result(docs, window, result_col)
    output_columns = {
        name: result_df[result_col][name] for name in ("text", "n_words", "n_removed")
    }
    return result_df.withColumns(output_columns).drop(result_col)


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Like ``remove_duplicate_spans``, but keep only the input columns and drop rows that lose all words."""
    result_col = generate_unique_name("outcome")
    result_df = _with_dedup_result(docs, window, result_col)
    n_words = result_df[result_col]["n_words"]
    n_removed = result_df[result_col]["n_removed"]
    filtered_df = result_df.filter((n_removed == 0) | (n_removed < n_words))
    return filtered_df.withColumn("text", result_df[result_col]["text"]).drop(
        result_col
    )


def _with_dedup_result(docs: DataFrame, window: int, name: str) -> DataFrame:
    candidate_df, unmatched_df = _join_ranges(
        docs, find_duplicate_spans(docs, window), name
    )
    remove_ranges_udf = make_text_udf(
        docs.sparkSession,
        _remove_word_ranges,
        "text string, n_words bigint, n_removed bigint",
    )
    result = remove_ranges_udf(col("text"), col(name)["starts"], col(name)["stops"])
    return candidate_df.unionByName(unmatched_df, allowMissingColumns=True).withColumn(
        name, result
    )


def _join_ranges(
    docs: DataFrame, stored_ranges: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate documents, left-joined to their ranges as the struct ``name``, and all others.

    Only the candidates, which pass a Bloom filter, are shuffled. The ranges are never broadcast, because their
    size on disk is a poor estimate of their size in memory.
    """
    bloom_key = xxhash64(col("doc_id").cast("bigint"))
    candidate_df, unmatched_df = split_by_bloom_filter(
        docs, bloom_key, stored_ranges.select(bloom_key)
    )
    ranges_df = stored_ranges.select(struct("*").alias(name)).hint("merge")
    join_condition = (col("doc_id") == col(name)["doc_id"]) & (
        F.hash("text") == col(name)["variant"]
    )
    return candidate_df.join(ranges_df, join_condition, "left"), unmatched_df


def _build_spans(
    docs: pa.RecordBatch,
    names: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Spans:
    doc_keys = (docs[key].to_numpy()[rows] for key in ("doc_id", "variant"))
    return Spans.without_words(names, *doc_keys, starts, lengths)


def _anchor_spans(window: int, docs: pa.RecordBatch) -> Spans:
    """Return each anchor with the range of word offsets at which its windows start."""
    words = split_words(docs["text"], BLANK_SEPARATED, lower=False)
    window_starts, window_counts = words.windows(window)
    anchors = compute_window_anchors(words.hashes, window)[window_starts]
    rows = bounds_to_row_indices(lengths_to_bounds(window_counts))
    run_bounds = find_run_bounds(anchors, rows)
    run_starts = run_bounds[:-1]
    return _build_spans(
        docs,
        anchors[run_starts],
        rows[run_starts],
        window_starts[run_starts] - words.bounds[rows[run_starts]],
        np.diff(run_bounds),
    )


def _scan_anchors(window: int, docs: pa.RecordBatch) -> tuple[Spans, Spans]:
    return _resolve_anchor_duplicates(_anchor_spans(window, docs))


def _resolve_anchor_duplicates(spans: Spans) -> tuple[Spans, Spans]:
    """Return the spans from each anchor's earliest document, and all spans whose anchor is in several documents."""
    codes, unique_anchors = factorize(spans.names)
    is_duplicate = occurs_in_earlier_doc(codes, spans.doc_ids)
    is_shared = (
        np.bincount(codes[is_duplicate], minlength=len(unique_anchors))[codes] > 0
    )
    return spans.take(np.flatnonzero(~is_duplicate)), spans.take(
        np.flatnonzero(is_shared)
    )


def _broadcast_hot_anchors(texts: DataFrame, window: int) -> Broadcast:
    """Broadcast the most frequent anchors in a sample. They affect only partitioning, not which windows match."""

    def extract_anchors(docs: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"anchor": _anchor_spans(window, docs).names.view(np.int64)}
        )

    sampled_anchors = map_chunks(
        texts.sample(skew.PROBE_FRACTION, seed=0), extract_anchors, "anchor bigint"
    )
    hot_counts = (
        sampled_anchors.groupBy("anchor")
        .count()
        .filter(col("count") > _HOT_OCCURRENCES * skew.PROBE_FRACTION)
    )
    top_anchors = (
        hot_counts.orderBy(desc("count")).limit(_MAX_HOT_ANCHORS).toArrow()["anchor"]
    )
    return texts.sparkSession.sparkContext.broadcast(
        np.sort(top_anchors.to_numpy().view(np.uint64))
    )


def _scan_windows(
    window: int, hot_anchors: Broadcast, docs: pa.RecordBatch
) -> tuple[Spans, Spans]:
    """Split the windows starting in the candidate ranges into unresolved runs and duplicates within this batch.

    Each run is keyed by its anchor and includes its words. To avoid skew, windows with a hot anchor are keyed
    by their own hash instead.
    """
    words = split_words(docs["text"], BLANK_SEPARATED, lower=False)
    starts, stops = (docs[name].flatten().to_numpy() for name in ("starts", "stops"))
    range_rows = bounds_to_row_indices(get_list_bounds(docs["starts"]))
    window_counts = stops - starts
    # From here on, only the words covered by these windows are needed, concatenated range by range.
    range_lengths = window_counts + window - 1
    word_indices = ranges(words.bounds[range_rows] + starts, range_lengths)
    hashes = words.hashes[word_indices]
    word_bytes = words.spellings().take(word_indices)
    rows = range_rows.repeat(window_counts)
    starts = ranges(starts, window_counts)
    window_starts = ranges(lengths_to_bounds(range_lengths)[:-1], window_counts)
    keys = compute_window_anchors(hashes, window)[window_starts]
    hot_keys = hot_anchors.value
    hot_indices = np.flatnonzero(
        np.searchsorted(hot_keys, keys) < np.searchsorted(hot_keys, keys, "right")
    )
    keys[hot_indices] = SpanHasher(hashes)(
        window_starts[hot_indices], window_starts[hot_indices] + window
    )
    windows = _build_spans(docs, keys, rows, starts, np.full(len(rows), window))

    is_duplicate = occurs_in_earlier_doc(
        window_codes(word_codes(word_bytes), window)[window_starts], windows.doc_ids
    )
    unresolved = np.flatnonzero(~is_duplicate)
    run_bounds = find_run_bounds(
        keys[unresolved],
        rows[unresolved],
        starts[unresolved] - np.arange(len(unresolved)),
    )
    run_starts = unresolved[run_bounds[:-1]]
    lengths = np.diff(run_bounds) + window - 1
    run_words = to_lists(
        word_bytes.take(ranges(window_starts[run_starts], lengths)),
        lengths_to_bounds(lengths),
    )
    runs = windows.take(run_starts)._replace(
        lengths=lengths, wordings=pc.binary_join(run_words, b" ")
    )
    return runs, windows.take(np.flatnonzero(is_duplicate))


def _resolve_window_duplicates(window: int, runs: Spans) -> tuple[Spans, Spans]:
    """Return the runs that contain the first occurrence of any window, and the duplicate windows."""
    words = pc.split_pattern(runs.wordings, b" ")
    window_counts = runs.lengths - window + 1
    codes = window_codes(word_codes(words.flatten()), window)[
        ranges(get_list_bounds(words)[:-1], window_counts)
    ]
    run_indices = bounds_to_row_indices(lengths_to_bounds(window_counts))
    is_duplicate = occurs_in_earlier_doc(codes, runs.doc_ids[run_indices])
    span_keys = (
        values[run_indices[is_duplicate]]
        for values in (runs.names, runs.doc_ids, runs.variants)
    )
    duplicates = Spans.without_words(
        *span_keys,
        ranges(runs.starts, window_counts)[is_duplicate],
        np.full(is_duplicate.sum(), window),
    )
    return (
        runs.take(np.flatnonzero(np.bincount(run_indices[~is_duplicate]))),
        duplicates,
    )


def _remove_word_ranges(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    words = split_words(texts, BLANK_SEPARATED, lower=False)
    data, text_bounds = from_binary(texts.fill_null(""), np.uint8)
    rows = bounds_to_row_indices(get_list_bounds(starts))
    start_words, stop_words = (
        words.bounds[rows] + offsets.flatten().to_numpy() for offsets in (starts, stops)
    )
    # In ``words``, each text is preceded by one extra byte that is not in ``data``.
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[start_words] - rows - 1
    byte_stops = np.minimum(word_starts[stop_words] - rows - 1, text_bounds[rows + 1])
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(), prepend=0, append=len(data)
    )
    retained_data = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    n_removed_bytes = np.bincount(rows, byte_stops - byte_starts, len(texts)).astype(
        np.int64
    )
    n_removed_words = np.bincount(rows, stop_words - start_words, len(texts)).astype(
        np.int64
    )
    cleaned_texts = to_binary(
        retained_data, text_bounds - lengths_to_bounds(n_removed_bytes)
    ).view(pa.string())
    cleaned_texts = pc.if_else(texts.is_valid(), cleaned_texts, None)
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.counts, n_removed_words], ["text", "n_words", "n_removed"]
    )
