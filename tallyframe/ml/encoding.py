"""Dense or sparse feature vectors from numeric columns and categorical columns of any cardinality.

The vectors match those of MLlib's ``StringIndexer``, ``OneHotEncoder`` and ``VectorAssembler``. MLlib keeps
all levels on the driver; this module keeps them in a table and also supports categories with under two levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from tallyframe.functions.columns import columns
from tallyframe.ml.dictionary import LevelDictionary, fit_dictionary
from tallyframe.ml.persistence import load_model, save_model
from tallyframe.ml.vectors import OneHot, dense_vector, sparse_vector


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted encoding: the numeric columns (null and NaN are treated as 0) and the categorical levels."""

    numbers: Sequence[str]
    dictionary: LevelDictionary

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoding":
        """Load an encoding written by :meth:`save`."""
        return load_model(spark, path, [cls, LevelDictionary])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding to a new directory."""
        save_model(spark, self, path)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``level_indexes`` and dense ``features``: the numeric values, then each category's one-hot vector.

        The last level is dropped. A null or unseen level gets a null index and makes ``features`` null.
        Every other level occupies a slot in every row, so prefer :meth:`transform_sparse` for
        high-cardinality columns.
        """
        indexed_df, level_counts = self._indexed(df)
        indicators = [
            OneHot(col(name), max(size - 1, 0)) for name, size in level_counts.items()
        ]
        features = dense_vector(columns(self.numbers), indicators)
        level_indexes = array(*level_counts).cast("array<int>")
        return indexed_df.withColumns(
            {"level_indexes": level_indexes, "features": features}
        ).drop(*level_counts)

    def transform_sparse(self, df: DataFrame) -> DataFrame:
        """Add ``level_indexes`` and sparse ``features`` in the format defined by :mod:`tallyframe.ml.vectors`.

        Every level has a slot. Null and unseen levels share the index after the last level, which has no slot.
        """
        indexed_df, level_counts = self._indexed(df)
        indicators = [
            OneHot(coalesce(name, lit(size)), size)
            for name, size in level_counts.items()
        ]
        features = sparse_vector(columns(self.numbers), indicators)
        level_indexes = array(*[index for index, _ in indicators]).cast("array<bigint>")
        return indexed_df.withColumns(
            {"level_indexes": level_indexes, "features": features}
        ).drop(*level_counts)

    def _indexed(self, df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Return ``df`` with an index column per category, and the level count for each index column."""
        counts = self.dictionary.level_counts
        index_cols = {category: f"_index_{i}" for i, category in enumerate(counts)}
        return self.dictionary.with_indexes(df, index_cols), {
            index_cols[name]: counts[name] for name in counts
        }


def fit_encoding(
    train_df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> FeatureEncoding:
    """Fit an encoding in one pass, indexing levels by descending frequency and breaking ties by code point."""
    return FeatureEncoding(
        list(numeric_cols), fit_dictionary(train_df, categorical_cols)
    )
