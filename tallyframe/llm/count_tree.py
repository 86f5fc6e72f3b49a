"""R-tree over count vectors, used to prune candidate pairs in set similarity joins.

The elements of each set are hashed into a fixed number of buckets, and the bucket counts form its count
vector. The overlap of two sets is at most the sum of the element-wise minima of their vectors. The same bound
holds for the upper corners of two bounding boxes (Zhang et al., 2017).
"""

from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

Numbers = TypeVar("Numbers", np.ndarray, Column)

_FAN_OUT = 8
_PAIRS_PER_STEP = 4096
# Approximate per-coordinate speedup of matrix multiplication over pairwise comparison.
_PRODUCT_SPEEDUP = 10


class Boxes(NamedTuple):
    """Bounding boxes for one level of the tree. At the leaf level, each box is a single set."""

    counts: np.ndarray
    smallest_size: np.ndarray
    # Additional upper bound on the overlap, supplied by the caller for each set.
    largest_overlap: np.ndarray
    # Sets with the same label are not paired.
    lowest_label: np.ndarray
    highest_label: np.ndarray

    def enclosing(self) -> "Boxes":
        """Build the parent level by merging groups of up to ``_FAN_OUT`` consecutive boxes."""
        group_starts = np.arange(0, len(self.counts), _FAN_OUT)
        reducers = np.maximum, np.minimum, np.maximum, np.minimum, np.maximum
        return Boxes(
            *(
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self, strict=True)
            )
        )


def meets_jaccard_threshold(
    overlap: Numbers, summed_sizes: Numbers, threshold: Fraction
) -> Numbers:
    """Check whether an overlap gives a Jaccard similarity of at least ``threshold``, using integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (
        summed_sizes - overlap
    )


def summed_minima(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Sum the element-wise minima of ``left[i]`` and ``right[j]`` for each index pair in ``left_idx``, ``right_idx``.

    Sets generated from the same template differ in only a few counts, so bounding boxes prune few of their
    pairs. In that case, the per-coordinate minimum over all rows is factored out as a baseline. Each remaining
    minimum is the number of unit steps above the baseline that both rows reach, so a few matrix products
    compute the sums for all pairs at once.
    """
    if len(left_idx) > _PAIRS_PER_STEP:
        baseline = np.minimum(left.min(axis=0), right.min(axis=0))
        max_residuals = np.minimum(left.max(axis=0), right.max(axis=0)) - baseline
        if len(left) * len(right) * int(max_residuals.sum()) < _PRODUCT_SPEEDUP * len(
            left_idx
        ) * len(baseline):
            residual_sums = np.zeros((len(left), len(right)), np.float32)
            for step in range(max_residuals.max()):
                active_dims = np.flatnonzero(max_residuals > step)
                left_mask, right_mask = (
                    side[:, active_dims] > baseline[active_dims] + step
                    for side in (left, right)
                )
                residual_sums += (
                    left_mask.astype(np.float32) @ right_mask.astype(np.float32).T
                )
            return residual_sums[left_idx, right_idx].astype(np.int64) + int(
                baseline.sum()
            )
    sums = np.empty(len(left_idx), np.int64)
    for start in range(0, len(left_idx), _PAIRS_PER_STEP):
        batch = slice(start, start + _PAIRS_PER_STEP)
        sums[batch] = np.minimum(left[left_idx[batch]], right[right_idx[batch]]).sum(
            axis=1, dtype=np.uint32
        )
    return sums


class CountTree:
    """R-tree bulk-loaded top-down by recursively splitting sets along the dimension with the highest variance."""

    def __init__(
        self, counts: np.ndarray, max_overlaps: np.ndarray, labels: np.ndarray
    ):
        sizes = counts.sum(axis=1, dtype=np.int64)
        self._order = _bulk_load_order(counts, np.argsort(sizes))
        leaf_fields = counts, sizes, max_overlaps.astype(np.int64), labels, labels
        self._levels = [Boxes(*(values[self._order] for values in leaf_fields))]
        while len(self._levels[-1].counts) > _FAN_OUT:
            self._levels.append(self._levels[-1].enclosing())

    def join(
        self, other: "CountTree", threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of candidate pairs that may meet ``threshold``. A self-join returns each pair once."""
        depth = len(self._levels)
        other_depth = len(other._levels)
        left_idx = right_idx = np.zeros(1, np.intp)
        while depth or other_depth:
            if depth:
                depth -= 1
                left_idx, right_idx = _expand_children(
                    left_idx, right_idx, self._levels[depth]
                )
            if other_depth:
                other_depth -= 1
                right_idx, left_idx = _expand_children(
                    right_idx, left_idx, other._levels[other_depth]
                )
            if other is self:
                left_idx, right_idx = (
                    left_idx[left_idx <= right_idx],
                    right_idx[left_idx <= right_idx],
                )
            left_idx, right_idx = _prune_node_pairs(
                self._levels[depth],
                left_idx,
                other._levels[other_depth],
                right_idx,
                threshold,
            )
        return self._order[left_idx], other._order[right_idx]


def _bulk_load_order(counts: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` so that every box at every level is a contiguous range. Splits align with box boundaries."""
    if len(indices) <= _FAN_OUT:
        return indices
    points = counts[indices]
    indices = indices[
        np.argsort(
            points[:, points.var(axis=0, dtype=np.float32).argmax()], kind="stable"
        )
    ]
    split_index = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_bulk_load_order(counts, part) for part in np.split(indices, [split_index])]
    )


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, child_level: Boxes
) -> tuple[np.ndarray, np.ndarray]:
    children = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
    in_bounds = children < len(child_level.counts)
    return children[in_bounds], np.repeat(paired_nodes, _FAN_OUT)[in_bounds]


def _prune_node_pairs(
    left: Boxes,
    left_idx: np.ndarray,
    right: Boxes,
    right_idx: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of boxes that may contain a similar pair of sets, applying the cheap filters first."""
    summed_sizes = left.smallest_size[left_idx] + right.smallest_size[right_idx]
    is_candidate = meets_jaccard_threshold(
        np.minimum(left.largest_overlap[left_idx], right.largest_overlap[right_idx]),
        summed_sizes,
        threshold,
    )
    is_candidate &= (left.lowest_label[left_idx] < right.highest_label[right_idx]) | (
        right.lowest_label[right_idx] < left.highest_label[left_idx]
    )
    left_idx = left_idx[is_candidate]
    right_idx = right_idx[is_candidate]
    is_candidate = meets_jaccard_threshold(
        summed_minima(left.counts, left_idx, right.counts, right_idx),
        summed_sizes[is_candidate],
        threshold,
    )
    return left_idx[is_candidate], right_idx[is_candidate]
