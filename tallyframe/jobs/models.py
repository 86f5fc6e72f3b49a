"""Jobs that prepare features, fit models and save the results."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyframe.datasets.retail import (
    TRAINING_CUTOFF,
    filter_dated_lines,
    read_line_files,
)
from tallyframe.datasets.scores import (
    DEFAULT_TARGET,
    read_score_files,
    compute_cell_moments,
)
from tallyframe.literals import create_literal_df
from tallyframe.ml.additive import fit_additive_model
from tallyframe.ml.chain import FeatureChain, Estimator, Transformer, fit_chain
from tallyframe.ml.encoding import FeatureEncoding, fit_encoding
from tallyframe.ml.features import prepare_features
from tallyframe.ml.line_clusters import (
    DEFAULT_CLUSTERS,
    DEFAULT_SEED,
    LineClusters,
    fit_line_clusters,
)
from tallyframe.ml.stages import Assemble, FillByGroupMean, IndexLevels, Standardize
from tallyframe.operators import moments
from tallyframe.operators.factors import LEVEL_KEYS
from tallyframe.operators.reshape import TEST, TRAIN, split_by_time, split_name
from tallyframe.sources.csv_files import write_report
from tallyframe.storage import join_path, materialize, require_paths_absent

# Subdirectories created under a job's output path.
ENCODING_DIR = "encoding"
FEATURES_DIR = "features"
EFFECTS_DIR = "effects"
FITTED_DIR = "fitted"

SPARSE_CATEGORICAL_COLUMNS = ("stock_code", "customer_id", "invoice_no")
SPARSE_NUMERIC_COLUMNS = ("unit_price", "quantity")

PRICE_AND_COUNTRY_STAGES = (
    FillByGroupMean("unit_price", "stock_code", "filled_price"),
    Standardize("filled_price * coalesce(quantity, 0)", "scaled_cost"),
    IndexLevels({"country": "country_index"}),
    Assemble(["filled_price", "scaled_cost"], ["country_index"]),
)


def export_features(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    cutoff: datetime.datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Write invoice lines with their features, partitioned by train/test split, and save the fitted encoding.

    Returns the row count of each split. Use ``WeekdayEncoding.load`` to apply the encoding to new data.
    """
    require_paths_absent(spark, output)
    prepared = prepare_features(read_line_files(spark, source), cutoff)
    prepared.encoding.save(spark, join_path(output, ENCODING_DIR))
    prepared.lines.write.parquet(
        join_path(output, FEATURES_DIR), partitionBy="split_name"
    )
    split_sizes = [(TRAIN, prepared.train_size), (TEST, prepared.test_size)]
    return create_literal_df(spark, split_sizes, "split_name string, line_count bigint")


def split_by_cutoff(
    lines: DataFrame, cutoff: datetime.datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Drop undated invoice lines and add a ``split_name`` column marking the rest as train or test."""
    return filter_dated_lines(lines).withColumn(
        "split_name", split_name(col("invoice_date"), cutoff)
    )


def get_training_lines(
    lines: DataFrame, cutoff: datetime.datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the training split: invoice lines dated before the cutoff."""
    return split_by_time(lines, "invoice_date", cutoff)[0]


def export_sparse_features(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    categories: Sequence[str] = SPARSE_CATEGORICAL_COLUMNS,
    numbers: Sequence[str] = SPARSE_NUMERIC_COLUMNS,
    cutoff: datetime.datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Write invoice lines with sparse feature vectors, partitioned by train/test split, and save the encoding.

    Returns the cardinality of each categorical column. Use ``FeatureEncoding.load`` to load the encoding.
    """
    require_paths_absent(spark, output)
    lines = read_line_files(spark, source)
    encoding_path = join_path(output, ENCODING_DIR)
    fit_encoding(get_training_lines(lines, cutoff), categories, numbers).save(
        spark, encoding_path
    )
    encoding = FeatureEncoding.load(spark, encoding_path)
    encoded_df = encoding.transform_sparse(split_by_cutoff(lines, cutoff))
    encoded_df.write.parquet(join_path(output, FEATURES_DIR), partitionBy="split_name")
    return create_literal_df(
        spark,
        encoding.dictionary.level_counts.items(),
        "category string, levels bigint",
    )


def learn_feature_chain(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    stages: Sequence[Estimator | Transformer] = PRICE_AND_COUNTRY_STAGES,
    cutoff: datetime.datetime = TRAINING_CUTOFF,
) -> None:
    """Fit a feature pipeline on invoice lines dated before the cutoff and save it to a single directory."""
    require_paths_absent(spark, output)
    train_df = materialize(
        get_training_lines(read_line_files(spark, source), cutoff), "training"
    )
    fit_chain(stages, train_df).save(spark, output)


def apply_feature_chain(
    spark: SparkSession, source: str, output: str, *, model: str
) -> None:
    """Transform invoice lines with a saved feature pipeline and write the result as Parquet."""
    require_paths_absent(spark, output)
    FeatureChain.load(spark, model).transform(
        read_line_files(spark, source)
    ).write.parquet(output)


def learn_line_clusters(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    cutoff: datetime.datetime = TRAINING_CUTOFF,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Fit a clustering model on invoice lines dated before the cutoff and save it with its weekday encoding."""
    require_paths_absent(spark, output)
    lines = read_line_files(spark, source)
    model = fit_line_clusters(lines, cutoff, clusters, seed)
    if model is None:
        raise ValueError(f"no lines before {cutoff} to learn from: {source}")
    model.save(spark, output)


def assign_line_clusters(
    spark: SparkSession, source: str, output: str, *, model: str
) -> DataFrame:
    """Assign invoice lines to clusters using a saved model and write them with their features as Parquet.

    Returns the row count of each cluster. Rows that the model cannot assign are dropped.
    """
    require_paths_absent(spark, output)
    lines = read_line_files(spark, source)
    assigned_df = LineClusters.load(spark, model).assign(lines).drop("centre")
    assigned_df.write.parquet(output)
    saved_df = spark.read.schema(assigned_df.schema).parquet(output)
    return (
        saved_df.groupBy("cluster_id")
        .agg(count("*").alias("line_count"))
        .orderBy("cluster_id")
    )


def export_factor_model(
    spark: SparkSession, source: str, output: str, *, target: str = DEFAULT_TARGET
) -> None:
    """Fit the additive model to score files and write its effects and per-cell fitted values as CSV reports."""
    require_paths_absent(spark, output)
    cell_moments = compute_cell_moments(read_score_files(spark, source), target)
    fitted_df = fit_cell_effects(cell_moments, join_path(output, EFFECTS_DIR))
    write_report(
        fitted_df, join_path(output, FITTED_DIR), moments.get_key_columns(cell_moments)
    )


def fit_cell_effects(cell_moments: DataFrame, effects_path: str) -> DataFrame:
    """Fit the additive model to a moments table and write its intercept and effects to ``effects_path``.

    Returns every cell that has at least one score, with ``n``, ``observed_mean`` and ``fitted_score``.
    """
    non_empty_cells = materialize(cell_moments.filter(col(moments.COUNT) > 0), "cells")
    model = fit_additive_model(non_empty_cells)
    write_report(model.report(), effects_path, LEVEL_KEYS)
    observed_df = non_empty_cells.withColumns(
        {"n": col(moments.COUNT), "observed_mean": moments.mean()}
    )
    return model.predict(observed_df.drop(*moments.MOMENTS), "fitted_score")
