"""K-means clustering for DataFrames with a ``features`` array column."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, count, get, lit, zip_with

from tallyframe.functions.columns import columns
from tallyframe.storage import checkpoint

logger = logging.getLogger(__name__)

# Training normally converges within a few dozen iterations; MLlib's default of 20 would often stop it early.
DEFAULT_MAX_STEPS = 300
DEFAULT_MAX_STARTS = 5


def fit_clusters(
    train_df: DataFrame,
    clusters: int,
    seed: int,
    good_enough: float = 0.05,
    max_steps: int = DEFAULT_MAX_STEPS,
    max_starts: int = DEFAULT_MAX_STARTS,
) -> KMeansModel:
    """Fit a k-means model with up to ``clusters`` centres. The model supports MLlib's ``save`` and ``load``.

    Identical vectors are deduplicated into one point weighted by their count. The objective is unchanged, and
    the input is scanned once regardless of the number of iterations. Up to ``max_starts`` initializations are
    tried until the fraction of unexplained variance is at most ``good_enough``, and the best model is returned.
    A warning is logged if that model still exceeds the threshold or reached ``max_steps`` iterations.
    """
    counts_df = checkpoint(
        train_df.groupBy("features").agg(count("*").cast("double").alias("weight"))
    )
    points_df = counts_df.withColumn("features", array_to_vector(col("features")))
    total_ss = max(_total_sum_of_squares(points_df), 0.0)
    cost_threshold = good_enough * total_ss
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    estimator = KMeans(k=clusters, weightCol="weight", maxIter=max_steps, solver="row")
    models = []
    for attempt in range(max_starts):
        models.append(estimator.setSeed(seed + attempt).fit(points_df))
        if models[-1].summary.trainingCost <= cost_threshold:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.trainingCost > cost_threshold and total_ss:
        unexplained_ratio = best_model.summary.trainingCost / total_ss
        logger.warning(
            "the best of %d starts leaves %.3g of the spread, above %.3g",
            max_starts,
            unexplained_ratio,
            good_enough,
        )
    if best_model.summary.numIter >= max_steps:
        logger.warning("the centres had not settled after %d steps", max_steps)
    return best_model


def _total_sum_of_squares(points_df: DataFrame) -> float:
    """Return the weighted sum of squared distances from the overall mean."""
    summary = Summarizer.metrics("mean", "normL2").summary(
        col("features"), col("weight")
    )
    (mean, norms), total_weight = points_df.agg(summary, F.sum("weight")).first()
    return norms.dot(norms) - total_weight * mean.dot(mean)


def assign_clusters(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Add the ``cluster_id`` and ``centre`` coordinates of the nearest cluster."""
    params = {model.featuresCol: "_vector", model.predictionCol: "cluster_id"}
    assigned_df = model.transform(
        df.withColumn("_vector", array_to_vector(col("features"))), params
    )
    centres = array(*[lit(centre) for centre in model.clusterCenters()])
    return assigned_df.drop("_vector").withColumn("centre", get(centres, "cluster_id"))


def cluster_costs(assigned_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` and ``cost`` (the sum of squared distances), grouped by ``keys`` and cluster."""
    squared_diffs = zip_with(
        "features", "centre", lambda value, centre: (value - centre) * (value - centre)
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    grouped = assigned_df.groupBy(*columns(keys), "cluster_id")
    return grouped.agg(
        count("*").alias("row_count"), F.sum(squared_distance).alias("cost")
    )
