"""Cluster invoice lines by price, quantity and weekday, with a model that is fitted once and reused on new data."""

import datetime
from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallyframe.datasets.retail import TRAINING_CUTOFF
from tallyframe.ml.clusters import assign_clusters, fit_clusters
from tallyframe.ml.features import WeekdayEncoding, prepare_features
from tallyframe.operators.reshape import TRAIN
from tallyframe.storage import join_path

DEFAULT_CLUSTERS = 20
DEFAULT_SEED = 1

_ENCODING_FOLDER = "encoding"
_CENTRES_FOLDER = "centres"


@dataclass(frozen=True)
class LineClusters:
    """A fitted k-means model and the weekday encoding that defines its feature space."""

    encoding: WeekdayEncoding
    centres: KMeansModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineClusters":
        """Load a model written by :meth:`save`."""
        encoding = WeekdayEncoding.load(spark, join_path(path, _ENCODING_FOLDER))
        return cls(encoding, KMeansModel.load(join_path(path, _CENTRES_FOLDER)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.encoding.save(spark, join_path(path, _ENCODING_FOLDER))
        self.centres.save(join_path(path, _CENTRES_FOLDER))

    def assign(self, lines_df: DataFrame) -> DataFrame:
        """Add ``features``, and the ``cluster_id`` and ``centre`` of the nearest cluster.

        Lines with an infinite price, a null date or a weekday unseen in training are dropped.
        """
        encoded_df = self.encoding.transform(_drop_infinite_prices(lines_df))
        return assign_clusters(
            encoded_df.filter(isnotnull("day_of_week_index")), self.centres
        )


def fit_line_clusters(
    lines_df: DataFrame,
    cutoff: datetime.datetime = TRAINING_CUTOFF,
    num_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    **fit_kwargs: float,
) -> LineClusters | None:
    """Fit the encoding and k-means model on the lines before ``cutoff``. Return ``None`` if there are none.

    ``fit_kwargs`` (``good_enough``, ``max_steps`` and ``max_starts``) are passed to ``fit_clusters``.
    """
    prepared = prepare_features(_drop_infinite_prices(lines_df), cutoff)
    if prepared.train_size == 0:
        return None
    train_df = prepared.lines.filter(col("split_name") == TRAIN)
    return LineClusters(
        prepared.encoding, fit_clusters(train_df, num_clusters, seed, **fit_kwargs)
    )


def _drop_infinite_prices(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~F.abs("unit_price").eqNullSafe(float("inf")))
