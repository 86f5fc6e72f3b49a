"""Nearest neighbours by cosine similarity, as a block matrix join over vectors quantised to 8 bits.

Every vector is quantised once. Queries are broadcast in blocks of bounded size, and each task multiplies a
block with its local candidates, tile by tile, so the search does not shuffle candidates. The 8-bit products
have a proven error bound: a pair is pruned only if it cannot beat the query's current k-th best score. The
remaining pairs are rescored in double precision, which makes the result exact.
"""

import heapq
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, pmod, size, xxhash64

from tallyframe.llm.arrays import lengths_to_bounds, from_binary, to_binary, to_lists
from tallyframe.llm.tasks import Batches, map_batches, map_groups, store
from tallyframe.storage import join_path, generate_scratch_path

# Approximate number of vector components per query block, regardless of dimension.
BLOCK_VALUES = 2**22

_PRODUCTS_PER_STEP = 2**20
_ROUNDING_MARGIN = 1e-5
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Find each query's top ``k`` candidates by cosine similarity. Both inputs need ``vec_id``, ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``. A
    query is compared with all candidates of the same dimension except the one with its own id, and gets fewer
    rows, or none, if there are not enough. Rows are dropped if their id is null, or if their vector is null,
    empty, zero or contains a null or non-finite value. Duplicate ids are deduplicated by keeping the vector
    that sorts first. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    scratch_dir = generate_scratch_path(queries.sparkSession, "nearest")
    query_df, candidate_df = (
        store(_with_quantised_codes(_filter_valid_vectors(df)), "vectors")
        for df in (queries, candidates)
    )
    num_blocks = (query_df.agg(F.sum("dimension")).first()[0] or 0) // block_values + 1
    paths = [
        join_path(scratch_dir, f"block_{block_id}") for block_id in range(num_blocks)
    ]
    for block_id, path in enumerate(paths):
        rows = query_df.filter(
            pmod(xxhash64("vec_id"), lit(num_blocks)) == block_id
        ).toArrow()
        block = spark.sparkContext.broadcast(_group_by_dimension(rows))
        map_batches(
            candidate_df, partial(_search_partition, k, block), _NEIGHBOURS_SCHEMA
        ).write.parquet(path)
        block.destroy()
    top_k_per_task = spark.read.schema(_NEIGHBOURS_SCHEMA).parquet(*paths)
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    return map_groups(top_k_per_task, ["query_id"], partial(_merge_top_k, k), schema)


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``codes * step``, with the L2 quantisation ``error`` of each."""

    codes: np.ndarray
    step: np.ndarray
    error: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise each vector to unit length and quantise it to 8-bit integers."""
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.abs(normalised).max(axis=1, keepdims=True) / 127
    codes = np.rint(normalised / step).astype(np.int8)
    error = np.linalg.norm(normalised - codes * step, axis=1)
    return QuantisedVectors(
        codes, step[:, 0].astype(np.float32), error.astype(np.float32)
    )


def cosine_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's cosine similarity, by the Cauchy-Schwarz inequality."""
    # NumPy matrix multiplication is only fast for floats. The chosen type holds these integer sums exactly.
    exact_dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    estimate = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimate *= queries.step[:, None]
    estimate *= candidates.step
    error_bound = np.outer(1 + queries.error, 1 + candidates.error) - np.float32(
        1 - _ROUNDING_MARGIN
    )
    return estimate - error_bound, estimate + error_bound


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return (
        vectors.select(col("vec_id").cast("bigint"), "embedding")
        .filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimension", size("embedding"))
    )


def _with_quantised_codes(vectors: DataFrame) -> DataFrame:
    def add_codes(batches: Batches) -> Batches:
        for batch in batches:
            for dimension in batch["dimension"].unique():
                rows = batch.filter(pc.equal(batch["dimension"], dimension))
                codes, step, error = quantise(_to_scaled_matrix(rows))
                packed = to_binary(
                    codes.ravel(), np.arange(len(rows) + 1) * codes.shape[1]
                )
                names = [*rows.schema.names, *QuantisedVectors._fields]
                yield pa.record_batch([*rows.columns, packed, step, error], names)

    return map_batches(
        vectors,
        add_codes,
        f"{vectors.schema.toDDL()}, codes binary, step float, error float",
    )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack vectors of the same dimension into a matrix, scaling each by a power of two.

    The scaling preserves cosine similarity and keeps the squares from overflowing or underflowing.
    """
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


class _VectorBlock:
    """Vectors of the same dimension, held both as 8-bit codes and in double precision."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        codes = from_binary(rows["codes"], np.int8)[0].reshape(len(rows), -1)
        self.quantised = QuantisedVectors(
            codes, rows["step"].to_numpy(), rows["error"].to_numpy()
        )
        self.ids = rows["vec_id"].to_numpy()
        self.exact = _to_scaled_matrix(rows)
        self.norms = np.linalg.norm(self.exact, axis=1)


def _group_by_dimension(rows: pa.Table | pa.RecordBatch) -> dict[int, _VectorBlock]:
    dims = rows["dimension"]
    return {
        dim.as_py(): _VectorBlock(rows.filter(pc.equal(dims, dim)))
        for dim in dims.unique()
    }


class _TopKAccumulator:
    """Tracks the top ``k`` candidates per query within a task. Empty slots score negative infinity."""

    def __init__(self, queries: _VectorBlock, k: int):
        self._queries, self._k = queries, k
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self._scores = np.full((len(queries.ids), k), -np.inf)

    def meet(self, candidates: _VectorBlock) -> None:
        """Update every query's top ``k`` with a block of candidates."""
        queries = self._queries
        k = self._k
        tile_size = max(_PRODUCTS_PER_STEP // len(candidates.ids), 1)
        for start in range(0, len(queries.ids), tile_size):
            tile_slice = slice(start, start + tile_size)
            tile = QuantisedVectors(*(field[tile_slice] for field in queries.quantised))
            lower, upper = cosine_bounds(tile, candidates.quantised)
            is_self_match = queries.ids[tile_slice, None] == candidates.ids
            lower[is_self_match] = -np.inf
            threshold = self._scores[tile_slice, -1:]
            if np.isinf(threshold).any():
                threshold = np.partition(
                    np.hstack([self._scores[tile_slice], lower]), -k, axis=1
                )[:, [-k]]
            needs_rescoring = (upper >= threshold) & ~is_self_match
            for row in np.flatnonzero(needs_rescoring.any(axis=1)):
                self._recompute(
                    start + row, candidates, np.flatnonzero(needs_rescoring[row])
                )

    def found(self) -> pa.RecordBatch:
        """Return the neighbour ids and scores of each query that has at least one neighbour."""
        filled = np.isfinite(self._scores)
        bounds = lengths_to_bounds(filled.sum(axis=1))
        ids = to_lists(self._ids[filled], bounds)
        scores = to_lists(self._scores[filled], bounds)
        neighbours = pa.record_batch(
            {"query_id": self._queries.ids, "vec_ids": ids, "scores": scores}
        )
        return neighbours.filter(filled[:, 0])

    def _recompute(
        self, query_idx: int, candidates: _VectorBlock, indices: np.ndarray
    ) -> None:
        dot_products = (candidates.exact[indices] * self._queries.exact[query_idx]).sum(
            axis=1
        )
        cosines = dot_products / (
            candidates.norms[indices] * self._queries.norms[query_idx]
        )
        scores = np.append(self._scores[query_idx], cosines)
        ids = np.append(self._ids[query_idx], candidates.ids[indices])
        top_k = np.lexsort((ids, -scores))[: self._k]
        self._ids[query_idx], self._scores[query_idx] = ids[top_k], scores[top_k]


def _search_partition(k: int, block: Broadcast, batches: Batches) -> Batches:
    accumulators = {
        dimension: _TopKAccumulator(queries, k)
        for dimension, queries in block.value.items()
    }
    for batch in batches:
        for dimension, candidates in _group_by_dimension(batch).items():
            if dimension in accumulators:
                accumulators[dimension].meet(candidates)
    return (accumulator.found() for accumulator in accumulators.values())


def _merge_top_k(k: int, batches: Batches) -> Batches:
    """Merge one query's per-task results using a min-heap whose root is the worst of the current top ``k``."""
    heap = []
    for batch in batches:
        query_id = batch["query_id"][0]
        scores, ids = (
            batch[name].flatten().to_numpy().tolist() for name in ("scores", "vec_ids")
        )
        for score, vec_id in zip(scores, ids, strict=True):
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
    nearest = sorted(heap, reverse=True)
    yield pa.record_batch(
        {
            "query_id": pa.repeat(query_id, len(nearest)),
            "rank": np.arange(1, len(nearest) + 1, dtype=np.int32),
            "vec_id": np.array([-negated_id for _, negated_id in nearest], np.int64),
            "score": np.array([score for score, _ in nearest]),
        }
    )
