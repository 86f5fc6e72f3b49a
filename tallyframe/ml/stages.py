"""Built-in pipeline stages for :mod:`tallyframe.ml.chain`. Each estimator is followed by its fitted model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, isnotnull, lit, stddev_samp, when

from tallyframe.functions.columns import column, columns
from tallyframe.functions.numbers import finite
from tallyframe.ml.dictionary import LevelDictionary, fit_dictionary
from tallyframe.ml.vectors import OneHot, dense_vector, sparse_vector
from tallyframe.operators.joins import join_tables
from tallyframe.operators.sizing import SizedDataFrame, measure

# Column metadata key that stores an index column's number of levels.
LEVEL_COUNT = "level_count"


@dataclass(frozen=True)
class Derive:
    """Stateless transformer that adds or replaces columns using SQL expressions."""

    expressions: Mapping[str, str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add or replace the derived columns."""
        return df.withColumns(
            {name: expr(sql_expr) for name, sql_expr in self.expressions.items()}
        )


@dataclass(frozen=True)
class FillByGroupMean:
    """Impute a null, NaN or infinite ``value`` with the mean of the finite training values in its ``group``.

    Falls back to ``default`` if the group is null, unseen or has no finite training values.
    """

    value: str
    group: str
    output: str
    default: float = 0.0

    def fit(self, train_df: DataFrame) -> "GroupMeans":
        """Compute and store the mean of each group. The number of groups is unbounded."""
        values_df = train_df.select(
            column(self.group), finite(column(self.value))
        ).toDF("_group", "_value")
        means_df = (
            values_df.filter(isnotnull("_value"))
            .groupBy("_group")
            .agg(avg("_value").alias("_mean"))
        )
        return GroupMeans(self, *measure(means_df))


@dataclass(frozen=True)
class GroupMeans:
    """A fitted :class:`FillByGroupMean`: the table of group means and its measured size in bytes."""

    stage: FillByGroupMean
    means: DataFrame
    size: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Write the imputed values to the output column."""
        stage = self.stage
        means = SizedDataFrame(self.means, self.size)
        joined_df = join_tables(
            df, means, {stage.group: "_group"}, "left", right_is_unique=True
        )
        imputed = coalesce(finite(column(stage.value)), "_mean", lit(stage.default))
        return joined_df.withColumn(stage.output, imputed).drop("_group", "_mean")


@dataclass(frozen=True)
class Standardize:
    """Compute the z-score of a SQL ``expression`` using its training mean and sample standard deviation.

    Null, NaN and infinite values are ignored when fitting and map to null. All other values map to 0 if the
    training data has no variance.
    """

    expression: str
    output: str

    def fit(self, train_df: DataFrame) -> "Scaling":
        """Compute the mean and standard deviation in a single pass."""
        value = finite(expr(self.expression))
        # Rounding error from merging partial means can give a constant column a non-zero standard deviation.
        stddev = when(F.min(value) < F.max(value), stddev_samp(value))
        return Scaling(self, *train_df.agg(avg(value), stddev).first())


@dataclass(frozen=True)
class Scaling:
    """A fitted :class:`Standardize`."""

    stage: Standardize
    mean: float | None
    deviation: float | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Write the standardized values to the output column."""
        value = finite(expr(self.stage.expression))
        scaled = (
            (value - self.mean) / self.deviation
            if self.deviation
            else when(value.isNotNull(), 0.0)
        )
        return df.withColumn(self.stage.output, scaled)


@dataclass(frozen=True)
class IndexLevels:
    """Index the levels of categorical columns by descending frequency.

    ``outputs`` maps each input column to its output column. Null and unseen levels share the index after
    the last known level.
    """

    outputs: Mapping[str, str]

    def fit(self, train_df: DataFrame) -> "LevelIndexes":
        """Build the level dictionary for all categorical columns in a single pass."""
        return LevelIndexes(self, fit_dictionary(train_df, list(self.outputs)))


@dataclass(frozen=True)
class LevelIndexes:
    """A fitted :class:`IndexLevels`."""

    stage: IndexLevels
    dictionary: LevelDictionary

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the index columns, each with ``LEVEL_COUNT`` in its metadata."""
        indexed_df = self.dictionary.with_indexes(df, self.stage.outputs)
        level_counts = self.dictionary.level_counts
        output_counts = {
            name: level_counts[category]
            for category, name in self.stage.outputs.items()
        }
        index_cols = {
            name: coalesce(column(name), lit(count)).alias(
                name, metadata={LEVEL_COUNT: count}
            )
            for name, count in output_counts.items()
        }
        return indexed_df.select(
            *[index_cols.get(name, column(name)) for name in indexed_df.columns]
        )


@dataclass(frozen=True)
class Assemble:
    """Assemble a feature vector from ``numbers``, followed by the one-hot encoded ``indexes`` of earlier stages."""

    numbers: Sequence[str]
    indexes: Sequence[str] = ()
    output: str = "features"
    sparse: bool = False

    def fit(self, train_df: DataFrame) -> "Layout":
        """Read each index column's level count from the schema metadata, without scanning any data."""
        level_counts = [
            train_df.schema[name].metadata.get(LEVEL_COUNT) for name in self.indexes
        ]
        if None in level_counts:
            raise ValueError(
                f"{self.indexes[level_counts.index(None)]!r} was not made by an IndexLevels stage"
            )
        return Layout(self, level_counts)


@dataclass(frozen=True)
class Layout:
    """A fitted :class:`Assemble`."""

    stage: Assemble
    slots: Sequence[int]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column."""
        stage = self.stage
        build_vector = sparse_vector if self.stage.sparse else dense_vector
        categories = list(map(OneHot, columns(stage.indexes), self.slots))
        return df.withColumn(
            stage.output, build_vector(columns(stage.numbers), categories)
        )


CLASSES = (
    *(Derive, FillByGroupMean, GroupMeans, Standardize, Scaling),
    *(IndexLevels, LevelIndexes, LevelDictionary, Assemble, Layout),
)
