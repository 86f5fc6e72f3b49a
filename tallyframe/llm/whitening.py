"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance matrix is never materialized. Tasks multiply their centred vectors by a tall-and-skinny matrix,
Spark sums the partial products, and :mod:`tallyframe.llm.eigen` derives the components from the sums. Memory
therefore scales with dimension times number of components, not with the squared dimension or the row count.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, size

from tallyframe.functions.numbers import finite
from tallyframe.llm.arrays import from_binary, to_binary, to_lists
from tallyframe.llm.eigen import EPSILON, find_largest_eigenpairs
from tallyframe.llm.tasks import Batches, map_batches, store
from tallyframe.ml.persistence import load_model, save_model

DEFAULT_COMPONENTS = 32


class Mean(NamedTuple):
    """A mean stored as the sum of two doubles, so centring loses no precision even when the mean is large."""

    rounded: np.ndarray
    remainder: np.ndarray

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row of ``vectors``."""
        return vectors - self.rounded - self.remainder


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors.

    Attributes:
        components: Unit eigenvectors of the covariance as columns, each with its largest entry positive.
        variances: The corresponding eigenvalues, in descending order.
        total_variance: The trace of the covariance matrix.
    """

    count: int
    mean: Mean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by :meth:`save`."""
        return load_model(spark, path, [cls, Mean])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so new vectors can later be projected into the same space."""
        save_model(spark, self, path)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, embeddings_df: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``embedding`` and ``whitened`` for every valid vector of the fitted dimension."""
        (dimension, num_components), mean = self.components.shape, self.mean
        projection = self.components / np.sqrt(self.variances)

        def whiten(batches: Batches) -> Batches:
            for batch in batches:
                whitened = (
                    mean.centre(_to_matrix(batch["embedding"], dimension)) @ projection
                )
                yield batch.append_column(
                    "whitened",
                    to_lists(
                        whitened.ravel(), _fixed_width_offsets(batch, num_components)
                    ),
                )

        valid_df = usable_vectors(embeddings_df, dimension)
        return map_batches(
            valid_df, whiten, f"{valid_df.schema.toDDL()}, whitened array<double>"
        )


class Covariance:
    """The population covariance (divisor ``count``) of equal-length vectors, as a matrix-free linear operator.

    The vectors are written once to shared storage as raw doubles, so each multiplication is one cheap scan.
    """

    def __init__(self, vectors_df: DataFrame, dimension: int, count: int):
        def serialize(batches: Batches) -> Batches:
            for batch in batches:
                values = _to_matrix(batch["embedding"], dimension).ravel()
                yield pa.record_batch(
                    {
                        "doubles": to_binary(
                            values, _fixed_width_offsets(batch, dimension)
                        )
                    }
                )

        self._stored = store(
            map_batches(vectors_df.select("embedding"), serialize, "doubles binary"),
            "vectors",
        )
        self._dimension, self._count = dimension, count
        rounded = self._average(lambda rows: rows.sum(axis=0))
        moments = self._average(
            lambda rows: np.stack([rows - rounded, (rows - rounded) ** 2]).sum(axis=1)
        )
        remainder, mean_squares = moments.reshape(2, dimension)
        self.mean = Mean(rounded, remainder)
        self.trace = float((mean_squares - remainder**2).sum())

    def multiply(self, block: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by ``block`` in a single pass over the vectors."""
        mean = self.mean

        def multiply_batch(rows: np.ndarray) -> np.ndarray:
            centred = mean.centre(rows)
            return centred.T @ (centred @ block)

        return self._average(multiply_batch).reshape(block.shape)

    def _average(self, batch_sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``batch_sum_fn`` over all batches, divided by the number of vectors."""
        dimension = self._dimension

        def sum_partition(batches: Batches) -> Batches:
            matrices = (
                from_binary(batch[0], np.float64)[0].reshape(-1, dimension)
                for batch in batches
            )
            partial_sums = np.ravel(sum(map(batch_sum_fn, matrices), 0.0))
            yield pa.record_batch(
                {"cell": np.arange(len(partial_sums)), "part": partial_sums}
            )

        partial_sums_df = map_batches(
            self._stored, sum_partition, "cell bigint, part double"
        )
        totals = (
            partial_sums_df.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
        )
        return totals.sort_by("cell")["total"].to_numpy() / self._count


def usable_vectors(embeddings_df: DataFrame, dimension: int | None = None) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for non-empty, finite vectors, optionally only of length ``dimension``."""
    length = size("embedding")
    is_finite = forall("embedding", lambda x: finite(x).isNotNull())
    valid_df = embeddings_df.select("vec_id", "embedding").filter(
        (length > 0) & is_finite
    )
    return valid_df if dimension is None else valid_df.filter(length == dimension)


def fit_whitening(
    embeddings_df: DataFrame, num_components: int = DEFAULT_COMPONENTS
) -> Whitening:
    """Compute up to ``num_components`` principal components of the full dataset, to double precision.

    Vectors that are null, empty or contain a null or non-finite entry are excluded. If lengths differ, only
    vectors of the most frequent length are used, with ties going to the longer. Duplicate rows and null ids
    are included, and other columns are ignored. Repeated eigenvalues get an arbitrary orthonormal basis of
    their eigenspace. Zero-variance directions cannot be scaled and are dropped, so empty or constant input
    yields no components.
    """
    if num_components < 1:
        raise ValueError("at least one component is needed")
    length_counts_df = (
        usable_vectors(embeddings_df).groupBy(size("embedding").alias("length")).count()
    )
    most_frequent = length_counts_df.orderBy(desc("count"), desc("length")).first()
    if most_frequent is None:
        return Whitening(
            0, Mean(np.empty(0), np.empty(0)), np.empty((0, 0)), np.empty(0), 0.0
        )
    dimension, count = most_frequent
    covariance = Covariance(usable_vectors(embeddings_df, dimension), dimension, count)
    eigvals, eigvecs, _ = find_largest_eigenpairs(
        covariance.multiply, dimension, num_components
    )
    nonzero = eigvals > dimension * EPSILON * eigvals[0]
    signs = np.sign(
        np.take_along_axis(
            eigvecs, np.abs(eigvecs).argmax(axis=0, keepdims=True), axis=0
        )
    )
    return Whitening(
        count,
        covariance.mean,
        (eigvecs * signs)[:, nonzero],
        eigvals[nonzero],
        covariance.trace,
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity; 0 for empty input."""
    vectors_df = whitened_df.select(col("whitened").alias("embedding"))
    dimension, count = vectors_df.agg(F.max(size("embedding")), F.count("*")).first()
    if not dimension:
        return 0.0
    identity = np.eye(dimension)
    return float(
        np.abs(
            Covariance(vectors_df, dimension, count).multiply(identity) - identity
        ).max()
    )


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return (
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dimension)
    )


def _fixed_width_offsets(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.arange(len(batch) + 1) * width
