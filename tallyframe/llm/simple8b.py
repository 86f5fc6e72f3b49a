"""Simple-8b encoding (Anh and Moffat, 2010) of token ids, vectorized across blocks.

The top four bits of each 64-bit word are a selector for how many equal-width codes the other 60 bits hold, with
the first code in the lowest bits. Words never span blocks, so decoding can start at any block.

An id below ``ESCAPE_THRESHOLD`` is encoded as ``id + 1``. Any other id takes two codes: the escape code 0, then
``id - ESCAPE_THRESHOLD + 1``. This keeps a rare large id from increasing the bit width of its neighbours.
"""

import numpy as np

from tallyframe.llm.arrays import lengths_to_bounds
from tallyframe.llm.tokens import ID_TYPE

WORD_TYPE = np.dtype("<u8")
ESCAPE_THRESHOLD = 2**15 - 1

# Codes per word and bits per code, indexed by selector.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_PAYLOAD_BITS = 60
# Maps the number of codes remaining in a block to the first selector that packs at most that many.
_SELECTOR_BY_MAX_COUNT = np.searchsorted(-_COUNTS, -np.arange(_COUNTS[0] + 1))


def encode(ids: np.ndarray, block_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode blocks of unsigned 32-bit ids, returning the packed words and the block bounds as word offsets."""
    escape_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    codes = ids.astype(ID_TYPE)
    codes[escape_indices] -= ESCAPE_THRESHOLD
    return pack(
        np.insert(codes + 1, escape_indices, 0),
        block_bounds + np.searchsorted(escape_indices, block_bounds),
    )


def decode(words: np.ndarray, word_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``words``, returning the ids and ``word_bounds`` converted to offsets into those ids."""
    codes, code_bounds = unpack(words)
    escape_indices = np.flatnonzero(codes == 0)
    ids = codes - 1
    ids[escape_indices + 1] += ESCAPE_THRESHOLD
    bounds = code_bounds[word_bounds]
    return np.delete(ids, escape_indices), bounds - np.searchsorted(
        escape_indices, bounds
    )


def pack(codes: np.ndarray, block_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack as many codes as fit into each word. Each iteration advances every block by one word."""
    densest_selectors = _densest_selectors(codes)
    chosen_selectors = np.full(len(codes), -1, np.int8)
    positions = block_bounds[:-1]
    stops = block_bounds[1:]
    while (is_active := positions < stops).any():
        positions = positions[is_active]
        stops = stops[is_active]
        selectors = np.maximum(
            densest_selectors[positions],
            _SELECTOR_BY_MAX_COUNT[np.minimum(stops - positions, _COUNTS[0])],
        )
        chosen_selectors[positions] = selectors
        positions = positions + _COUNTS[selectors]
    word_starts = np.flatnonzero(chosen_selectors >= 0)
    words = chosen_selectors[word_starts].astype(WORD_TYPE) << _PAYLOAD_BITS
    for word_indices, slots, shifts, _ in _iter_selector_layouts(
        chosen_selectors[word_starts]
    ):
        words[word_indices] |= np.bitwise_or.reduce(
            codes[word_starts[word_indices] + slots] << shifts
        )
    return words, np.searchsorted(word_starts, block_bounds)


def unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``words``, returning the codes and each word's bounds as offsets into those codes."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.int8)
    bounds = lengths_to_bounds(_COUNTS[selectors])
    codes = np.zeros(bounds[-1], ID_TYPE)
    for word_indices, slots, shifts, mask in _iter_selector_layouts(selectors):
        codes[bounds[word_indices] + slots] = (words[word_indices] >> shifts) & mask
    return codes, bounds


def _iter_selector_layouts(selectors: np.ndarray):
    """Yield the word indices, slot indices, bit shifts and bit mask for each selector in use."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        slots = np.arange(_COUNTS[selector])[:, None]
        bits = int(_BITS[selector])
        yield np.flatnonzero(selectors == selector), slots, (slots * bits).astype(
            WORD_TYPE
        ), 2**bits - 1


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most codes into a word starting there."""
    selectors = np.full(len(codes), len(_COUNTS) - 1, np.int8)
    window_max, window_size = codes, 1
    for count, bits in zip(
        _COUNTS[-2::-1].tolist(), _BITS[-2::-1].tolist(), strict=True
    ):
        step = count - window_size
        window_max = np.maximum(window_max[:-step], window_max[step:])
        window_size = count
        fits = window_max < 2**bits
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
