"""Recompression (Jeż, 2015) of word sequences, used to compute anchors for sliding windows of words.

Each round replaces every maximal run of a symbol with a new symbol, partitions the alphabet into left and right
sets, and merges each adjacent left-right pair into a new symbol. Symbol ids and the partitioning are derived
from content hashes, so they are consistent across all tasks of a job without a shared dictionary.

Identical passages are parsed identically except near their boundaries. To track this, every symbol records its
*extent*: the span of words that determined it. The same symbol is produced wherever those words occur.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyframe.llm.arrays import find_run_bounds
from tallyframe.llm.words import SpanHasher, combine_hashes

# An anchor hash covers at least this many words, if the window allows, so that coincidental matches are rare.
_SELECTIVE_WORDS = 10
_LEVEL_BITS = 4


class SymbolSequence(NamedTuple):
    """A sequence of symbol ids with the start (inclusive) and stop (exclusive) word offsets of their extents."""

    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def recompress(word_hashes: np.ndarray, rounds: int) -> Iterator[SymbolSequence]:
    """Yield the pair symbols created in each round."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    # Symbols at either end depend on context outside the sequence, represented by two out-of-range sentinels.
    end_sentinel = np.int32(len(word_hashes) + 1)
    symbols = SymbolSequence(word_hashes, positions, positions + 1)
    for round_index in range(rounds):
        symbols, pairs = _replace_pairs(
            _replace_runs(symbols, end_sentinel), end_sentinel, round_index
        )
        yield pairs


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return an anchor hash for each sliding window of ``window`` words, determined only by those words.

    The anchor is a highest-level symbol whose extent lies inside the window, hashed together with the words of
    that extent. Single words are level 0, so an anchor always exists. Identical windows have identical anchors,
    and adjacent windows usually share an anchor.
    """
    n_words = len(word_hashes)
    span_hasher = SpanHasher(word_hashes)
    if n_words < window:
        return np.empty(0, np.uint64)
    min_width = min(max(window // 2, 1), _SELECTIVE_WORDS)
    max_width = min(max(window * 2 // 3, 1), 2 * _SELECTIVE_WORDS)
    # Best anchor for each extent width and start offset. The level is stored in the high bits.
    best_anchors = np.zeros(
        (max_width - min_width + 1, n_words - min_width + 1), np.uint64
    )
    positions = np.arange(best_anchors.shape[1])
    best_anchors[0] = span_hasher(positions, positions + min_width) >> _LEVEL_BITS
    for level, pairs in enumerate(
        recompress(word_hashes, max_width.bit_length() - 1), 1
    ):
        padding = np.maximum(min_width - (pairs.stops - pairs.starts), 0)
        starts = pairs.starts - padding // 2
        stops = pairs.stops + (padding + 1) // 2
        valid_indices = np.flatnonzero(
            (starts >= 0) & (stops <= n_words) & (stops - starts <= max_width)
        )
        starts = starts[valid_indices].astype(np.intp)
        stops = stops[valid_indices].astype(np.intp)
        anchor_hashes = (
            combine_hashes(pairs.names[valid_indices], span_hasher(starts, stops))
            >> _LEVEL_BITS
        )
        flat_indices = (stops - starts - min_width) * best_anchors.shape[1] + starts
        np.maximum.at(
            best_anchors.ravel(),
            flat_indices,
            anchor_hashes | np.uint64(level << (64 - _LEVEL_BITS)),
        )
    anchors = best_anchors[0]
    covered_width = max_width
    for wider_anchors in best_anchors[1:]:
        anchors = np.maximum(
            np.maximum(anchors[:-1], anchors[1:]), wider_anchors[: len(anchors) - 1]
        )
    while covered_width < window:
        step = min(covered_width - max_width + 1, window - covered_width)
        anchors = np.maximum(anchors[:-step], anchors[step:])
        covered_width = covered_width + step
    return anchors


def _pad_extents_with_sentinels(
    symbols: SymbolSequence, end_sentinel: np.int32
) -> tuple[np.ndarray, np.ndarray]:
    """Return the extent starts with a sentinel prepended and the extent stops with a sentinel appended."""
    return np.append(np.int32(-1), symbols.starts), np.append(
        symbols.stops, end_sentinel
    )


def _replace_runs(symbols: SymbolSequence, end_sentinel: np.int32) -> SymbolSequence:
    """Collapse each run into one symbol. Its extent includes both neighbours, which show that the run is maximal."""
    starts, stops = _pad_extents_with_sentinels(symbols, end_sentinel)
    bounds = find_run_bounds(symbols.names)
    symbol_ids = symbols.names[bounds[:-1]]
    run_lengths = np.diff(bounds)
    run_indices = np.flatnonzero(run_lengths > 1)
    symbol_ids[run_indices] = combine_hashes(
        symbol_ids[run_indices], run_lengths[run_indices]
    )
    return SymbolSequence(symbol_ids, starts[bounds[:-1]], stops[bounds[1:]])


def _replace_pairs(
    symbols: SymbolSequence, end_sentinel: np.int32, round_index: int
) -> tuple[SymbolSequence, SymbolSequence]:
    """Merge adjacent left-right pairs, returning the next sequence and the new pair symbols.

    A left symbol's result depends on the next symbol, and a right symbol's on the previous one.
    """
    starts, stops = _pad_extents_with_sentinels(symbols, end_sentinel)
    is_left = (symbols.names & np.uint64(1 << round_index)) != 0
    is_pair_end = np.zeros(len(is_left) + 1, bool)
    is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
    pair_starts = np.flatnonzero(is_pair_end[1:])
    output_indices = np.flatnonzero(~is_pair_end[:-1])
    symbol_ids = symbols.names.copy()
    symbol_ids[pair_starts] = combine_hashes(
        symbol_ids[pair_starts], symbol_ids[pair_starts + 1]
    )
    extent_indices = output_indices + is_left[output_indices]
    return (
        SymbolSequence(
            symbol_ids[output_indices], starts[extent_indices], stops[extent_indices]
        ),
        SymbolSequence(
            symbol_ids[pair_starts], starts[pair_starts + 1], stops[pair_starts + 1]
        ),
    )
