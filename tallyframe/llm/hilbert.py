"""Hilbert curve indexing using the transposition method of Skilling (2004)."""

import numpy as np


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``points``, whose coordinates have ``bits`` bits each."""
    if points.shape[1] * bits > 63:
        raise ValueError("a key has at most 63 bits")
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = 2**level - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it by XORing each with the previous output bit.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
