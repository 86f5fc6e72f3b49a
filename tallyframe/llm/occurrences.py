"""Group spans by key (``Spans.names``) and aggregate the matches per document.

A span is *pending* while another span with the same key could still change its result. Spans are resolved
map-side where possible, and buckets are reduced incrementally, so a hot key, such as a passage shared by a
third of the corpus, costs a task no extra memory.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.arrays import factorize, find_run_bounds, to_lists
from tallyframe.llm.packets import PACKET_SCHEMA, Route, Spans, pack_spans, unpack_spans
from tallyframe.llm.tasks import Batches, iter_chunks, map_batches

# Both return (pending spans, matched spans).
SpanScanner = Callable[[pa.RecordBatch], tuple[Spans, Spans]]
SpanResolver = Callable[[Spans], tuple[Spans, Spans]]

_RANGE_SCHEMA = "doc_id bigint, variant int, starts array<int>, stops array<int>"
# 2^64 divided by the golden ratio; the high bits of its multiples spread regularly spaced ids evenly.
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_matching_ranges(
    docs: DataFrame, scanner: SpanScanner, resolver: SpanResolver, num_buckets: int
) -> DataFrame:
    """Return ``doc_id``, ``variant``, and the ``starts`` and ``stops`` of each document's merged matches.

    ``scanner`` receives chunks of ``docs``. ``resolver`` receives pending spans, and eventually sees all
    pending spans with the same key together.
    """
    by_name = Route.to(num_buckets, _get_span_names)
    by_document = Route.to(num_buckets, _hash_document_keys)

    def scan_partition(batches: Batches) -> Batches:
        for pending, matched in map(scanner, iter_chunks(batches)):
            matched = merge_adjacent(matched)
            yield by_name.send(pending)
            yield pack_spans(
                matched,
                np.repeat(
                    ~_hash_document_keys(matched)[:1].astype(np.int64),
                    len(matched.names),
                ),
            )

    def resolve_partition(batches: Batches) -> Batches:
        return map(by_document.send, resolve_buckets(resolver, batches))

    resolved = map_batches(
        by_name.deliver(map_batches(docs, scan_partition, PACKET_SCHEMA)),
        resolve_partition,
        PACKET_SCHEMA,
    )
    return map_batches(
        by_document.deliver(resolved), ranges_per_document, _RANGE_SCHEMA
    )


def occurs_in_earlier_doc(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return whether each code, a small non-negative integer, also occurs with a smaller document id."""
    min_doc_ids = np.full(codes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def resolve_buckets(resolver: SpanResolver, packets: Batches) -> Iterator[Spans]:
    """Yield matched spans from packets sorted by bucket. Only one bucket's pending spans are carried over."""
    pending = None
    for bucket, is_continuation, spans in _iter_bucket_runs(packets):
        if bucket >= 0:
            pending, spans = resolver(
                _deduplicate_spans(pending).followed_by(spans)
                if is_continuation
                else spans
            )
        yield merge_adjacent(spans)


def ranges_per_document(packets: Batches) -> Batches:
    """Yield each document's merged ranges from packets sorted by bucket."""
    merged = None
    for _, is_continuation, spans in _iter_bucket_runs(packets):
        if is_continuation:
            spans = merged.followed_by(spans)
        elif merged:
            yield _to_range_batch(merged)
        merged = merge_adjacent(spans.take(np.argsort(_position_sort_keys(spans))))
    if merged:
        yield _to_range_batch(merged)


def merge_adjacent(spans: Spans) -> Spans:
    """Merge consecutive, in-order spans of a document that overlap or touch. Keys and text are dropped."""
    is_boundary = np.zeros(len(spans.starts) + 1, bool)
    is_boundary[find_run_bounds(spans.doc_ids, spans.variants)] = True
    is_boundary[1:-1] |= spans.starts[1:] < spans.starts[:-1]
    starts = (np.cumsum(is_boundary[:-1]) << 32) + spans.starts
    max_stops = np.maximum.accumulate(starts + spans.lengths)
    is_boundary[1:-1] = starts[1:] > max_stops[:-1]
    bounds = np.flatnonzero(is_boundary)
    first_indices = bounds[:-1]
    lengths = (max_stops[bounds[1:] - 1] - starts[bounds[:-1]]).astype(np.int32)
    location_fields = (
        values[first_indices]
        for values in (spans.doc_ids, spans.variants, spans.starts)
    )
    return Spans.without_words(
        np.zeros(len(first_indices), np.uint64), *location_fields, lengths
    )


def _iter_bucket_runs(packets: Batches) -> Iterator[tuple[int, bool, Spans]]:
    """Yield runs of spans, each with its first bucket and whether that bucket continues the previous run.

    Small buckets are combined into one run. A bucket that may continue in the next chunk gets its own run, as
    do the pass-through spans (negative buckets).
    """
    last_bucket = None
    for buckets, spans in unpack_spans(packets):
        split_points = {0, *np.searchsorted(buckets, [0, buckets[-1]]), len(buckets)}
        for start, stop in pairwise(sorted(split_points)):
            yield buckets[start], buckets[start] == last_bucket, spans.take(
                np.arange(start, stop)
            )
            last_bucket = buckets[stop - 1]


def _to_range_batch(merged: Spans) -> pa.RecordBatch:
    bounds = find_run_bounds(merged.doc_ids, merged.variants)
    return pa.record_batch(
        {
            "doc_id": merged.doc_ids[bounds[:-1]],
            "variant": merged.variants[bounds[:-1]],
            "starts": to_lists(merged.starts, bounds),
            "stops": to_lists(merged.starts + merged.lengths, bounds),
        }
    )


def _deduplicate_spans(spans: Spans) -> Spans:
    """Drop duplicate spans produced by duplicate corpus rows."""
    dedup_keys = (factorize(_position_sort_keys(spans))[0] << 32) | spans.lengths
    return spans.take(np.unique(dedup_keys, return_index=True)[1])


def _position_sort_keys(spans: Spans) -> np.ndarray:
    """Return sort keys that group spans by document and order them by start position."""
    doc_codes, _ = factorize(
        (factorize(spans.doc_ids)[0] << 32) | spans.variants.view(np.uint32)
    )
    return (doc_codes << 32) | spans.starts


def _get_span_names(spans: Spans) -> np.ndarray:
    return spans.names


def _hash_document_keys(spans: Spans) -> np.ndarray:
    return (spans.doc_ids ^ spans.variants).view(
        np.uint64
    ) * _FIBONACCI_HASH_MULTIPLIER >> 16
