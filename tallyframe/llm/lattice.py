"""Segmentation lattices that sum over all tokenizations of a word with the forward algorithm.

The vocabulary pieces that end at a byte are the longest match and its suffixes. A lattice therefore stores
only one piece id per byte, regardless of the number of segmentations. All words in a batch are processed
together, one byte per step.

Long words are split into blocks that are processed in parallel. Paths enter a block only through the few
nodes of its *border*, so one pass from each of these nodes yields the block's transfer matrix. Chaining the
matrices gives the exact values at all borders, without dropping any segmentation.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyframe.llm.arrays import lengths_to_bounds, from_binary, bounds_to_row_indices

BLOCK_BYTES = 512


def read_vocabulary_pieces(path: str) -> list[bytes]:
    """Read the pieces from a ``tiktoken`` rank file, where each line has a Base64 piece and its rank."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


class Vocabulary:
    """Byte-string pieces with integer ids. All single bytes are included, so any word can be tokenized."""

    def __init__(self, pieces: Iterable[bytes]):
        sorted_pieces = sorted(
            {*pieces, *(bytes([byte]) for byte in range(256))} - {b""}
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(sorted_pieces)}
        suffix_ids = [
            [piece_ids[suffix] for suffix in _suffixes(piece) if suffix in piece_ids]
            for piece in sorted_pieces
        ]
        self.pieces = pa.array(sorted_pieces)
        self.lengths = np.array([len(piece) for piece in sorted_pieces])
        self.suffix_counts = np.array([len(ids) for ids in suffix_ids])
        self.suffix_starts = lengths_to_bounds(self.suffix_counts)
        self.suffixes = np.array([piece_id for ids in suffix_ids for piece_id in ids])

        # Build a trie of the reversed pieces. Nodes are numbered breadth-first, so a node's children are
        # contiguous: a bitmap of four uint64s marks which exist, and a popcount locates the child for a byte.
        paths = sorted(
            {
                b"",
                *(
                    suffix[::-1]
                    for piece in sorted_pieces
                    for suffix in _suffixes(piece)
                ),
            }
        )
        paths.sort(key=len)
        node_ids = {path: node_id for node_id, path in enumerate(paths)}
        edges = np.array(
            [node_ids[path[:-1]] * 256 + path[-1] for path in paths[1:]], np.uint64
        )
        self._child_bits = np.zeros(4 * len(paths), np.uint64)
        np.bitwise_or.at(self._child_bits, edges >> 6, np.uint64(1) << (edges & 63))
        self._last_child = np.cumsum(np.bitwise_count(self._child_bits), dtype=np.int32)
        self._piece_at = np.array(
            [piece_ids.get(path[::-1], -1) for path in paths], np.int32
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def longest_endings(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte of ``data``, up to ``max_lengths`` bytes."""
        longest_ids = np.empty(len(data), np.int32)
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        depth = 0
        while len(ends):
            byte = data[ends - depth]
            slot = 4 * nodes + (byte >> 6)
            bits = self._child_bits[slot] >> (byte & 63)
            matched = np.flatnonzero(bits & 1)
            ends = ends[matched]
            nodes = (
                self._last_child[slot[matched]] - np.bitwise_count(bits[matched]) + 1
            )
            piece_ids = self._piece_at[nodes]
            longest_ids[ends[piece_ids >= 0]] = piece_ids[piece_ids >= 0]
            depth += 1
            can_extend = max_lengths[ends] > depth
            ends, nodes = ends[can_extend], nodes[can_extend]
        return longest_ids


class _LatticeStep(NamedTuple):
    """The incoming edges of one node per block. Each node has ``counts`` edges, starting at ``firsts``."""

    nodes: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray


class _Blocks(NamedTuple):
    """Byte ranges sorted by ascending length. ``starts`` holds the node before each range."""

    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, lengths: np.ndarray) -> "_Blocks":
        by_length = np.argsort(lengths, kind="stable")
        return cls(starts[by_length], lengths[by_length])


class Lattice:
    """The segmentation lattice for a batch of ``words``, with a node before, between and after their bytes."""

    def __init__(
        self, vocabulary: Vocabulary, words: pa.Array, block_bytes: int = BLOCK_BYTES
    ):
        data, bounds = from_binary(words, np.uint8)
        word_indices = bounds_to_row_indices(bounds)
        byte_indices = np.arange(len(data))
        preceding_nodes = byte_indices + word_indices
        offsets = byte_indices - bounds[word_indices]
        longest_ids = vocabulary.longest_endings(data, offsets + 1)
        self._vocabulary = vocabulary
        self._finals = bounds[1:] + np.arange(len(words))
        self._longest = np.zeros(len(data) + len(words), np.int32)
        self._longest[preceding_nodes + 1] = longest_ids

        # A block must finish reading its border nodes before the preceding block overwrites them.
        block_size = max(block_bytes, 2 * vocabulary.lengths.max())
        first_bytes = np.flatnonzero(offsets % block_size == 0)
        in_later_block = offsets >= block_size
        starts = preceding_nodes[first_bytes]
        has_previous = in_later_block[first_bytes]
        lengths = np.minimum(
            self._finals[word_indices[first_bytes]] - starts, block_size
        )
        has_next = np.roll(has_previous, -1)
        self._blocks = _Blocks.of(starts, lengths)
        self._before_borders = _Blocks.of(starts[has_next], lengths[has_next])
        self._after_borders = _Blocks.of(starts[has_previous], lengths[has_previous])
        border_width = (
            vocabulary.lengths[longest_ids[in_later_block]]
            - offsets[in_later_block] % block_size
        ).max(initial=1)
        self._borders = starts[has_previous, None] - np.arange(border_width)
        self._border_words = word_indices[first_bytes[has_previous]]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, per column of piece log probabilities."""
        return self._forward(log_probs)[self._finals]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece under one model, with ``weights`` as word frequencies."""
        log_alpha = self._forward(log_probs)

        def run_backward_pass(
            blocks: _Blocks, border_visits: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            visits = np.zeros(len(log_alpha))
            counts = np.zeros(len(log_probs))
            visits[self._finals], visits[self._borders] = weights, border_visits
            for step in self._steps(blocks, backward=True):
                targets = step.nodes.repeat(step.counts)
                path_log_probs = log_alpha[step.sources] + log_probs[step.pieces]
                flow = visits[targets] * np.exp(path_log_probs - log_alpha[targets])
                visits[step.nodes] = 0
                visits[step.sources] += flow
                np.add.at(counts, step.pieces, flow)
            return visits[self._borders], counts

        # Mask each word's first border: no block in these passes ends there, so a unit input is never cleared.
        unit_vectors = np.eye(self._borders.shape[1])
        has_previous_border = (np.diff(self._border_words, prepend=-1) == 0)[:, None]
        transfers = [
            run_backward_pass(self._after_borders, has_previous_border * unit)[0][::-1]
            for unit in unit_vectors
        ]
        return run_backward_pass(
            self._blocks,
            _propagate_across_blocks(
                transfers, self._border_words[::-1], np.add, np.multiply
            )[::-1],
        )[1]

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((len(self._longest), *log_probs.shape[1:]))
        transfers = []

        def run_forward_pass(blocks: _Blocks) -> None:
            for step in self._steps(blocks):
                path_log_probs = log_alpha.take(step.sources, axis=0) + log_probs.take(
                    step.pieces, axis=0
                )
                log_alpha[step.nodes] = np.logaddexp.reduceat(
                    path_log_probs, step.firsts
                )

        for entry_nodes in self._borders.T:
            log_alpha[self._borders] = -np.inf
            log_alpha[entry_nodes] = 0
            run_forward_pass(self._before_borders)
            transfers.append(log_alpha[self._borders])
        log_alpha[self._borders] = _propagate_across_blocks(
            transfers, self._border_words, np.logaddexp, np.add
        )
        run_forward_pass(self._blocks)
        return log_alpha

    def _steps(self, blocks: _Blocks, backward: bool = False) -> Iterator[_LatticeStep]:
        vocabulary = self._vocabulary
        offsets = range(1, blocks.lengths.max(initial=0) + 1)
        for offset in reversed(offsets) if backward else offsets:
            nodes = blocks.starts[blocks.lengths.searchsorted(offset) :] + offset
            longest_ids = self._longest[nodes]
            edge_counts = vocabulary.suffix_counts[longest_ids]
            edge_starts = edge_counts.cumsum() - edge_counts
            shifts = (vocabulary.suffix_starts[longest_ids] - edge_starts).repeat(
                edge_counts
            )
            piece_ids = vocabulary.suffixes[shifts + np.arange(len(shifts))]
            yield _LatticeStep(
                nodes,
                edge_starts,
                edge_counts,
                nodes.repeat(edge_counts) - vocabulary.lengths[piece_ids],
                piece_ids,
            )


def _propagate_across_blocks(
    transfers: Sequence[np.ndarray],
    words: np.ndarray,
    add: np.ufunc,
    multiply: np.ufunc,
) -> np.ndarray:
    """Compute the values at all borders by chaining the blocks' transfer matrices.

    ``transfers[i]`` holds each border's values for a unit input at node ``i`` of the previous border. A
    word's first border has no predecessor, so each of its entries already holds the final values.
    """
    transfer_matrices = np.stack(transfers, axis=1)
    values = transfer_matrices[:, 0].copy()
    for border in np.flatnonzero(words[1:] == words[:-1]):
        values[border + 1] = add.reduce(
            multiply(transfer_matrices[border + 1], values[border][:, None])
        )
    return values


def _suffixes(piece: bytes) -> list[bytes]:
    return [piece[start:] for start in range(len(piece))]
