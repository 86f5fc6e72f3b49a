"""A user-defined pipeline of feature stages that is fitted, saved, loaded and applied as a unit.

Built-in stages from :mod:`tallyframe.ml.stages` can be mixed with MLlib stages. A custom stage only needs
``fit`` or ``transform``; to be saved, its transformer must meet the requirements in
:mod:`tallyframe.ml.persistence`.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.ml import feature as mllib
from pyspark.sql import DataFrame, SparkSession

from tallyframe.ml import stages as ready_made
from tallyframe.ml.persistence import load_model, save_model

_MLLIB_STAGES = [getattr(mllib, name) for name in mllib.__all__]


class Transformer(Protocol):
    """A stage that is stateless or already fitted."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Transform ``df`` into the input for the next stage."""


@runtime_checkable
class Estimator(Protocol):
    """A stage that must be fitted on training data first."""

    def fit(self, train_df: DataFrame) -> Transformer:
        """Return the fitted transformer, which must no longer depend on the training data."""


@dataclass(frozen=True)
class FeatureChain:
    """An ordered sequence of fitted stages. A chain is itself a transformer, so chains can be nested."""

    stages: Sequence[Transformer]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, custom_classes: Iterable[type] = ()
    ) -> "FeatureChain":
        """Load a saved chain. Pass any classes from outside this library and MLlib features as ``custom_classes``."""
        return load_model(
            spark, path, [cls, *_MLLIB_STAGES, *ready_made.CLASSES, *custom_classes]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all stages, including their fitted tables, to a single new directory."""
        save_model(spark, self, path)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply every stage to ``df`` in order."""
        for stage in self.stages:
            df = stage.transform(df)
        return df


def fit_chain(
    stages: Iterable[Estimator | Transformer], train_df: DataFrame
) -> FeatureChain:
    """Fit each stage on the training data as transformed by the preceding stages."""
    fitted_stages = []
    for stage in stages:
        if fitted_stages:
            train_df = fitted_stages[-1].transform(train_df)
        fitted_stages.append(
            stage.fit(train_df) if isinstance(stage, Estimator) else stage
        )
    return FeatureChain(fitted_stages)
