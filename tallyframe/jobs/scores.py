"""Jobs that generate CSV reports from CSV files of exam scores.

``target`` names the score to analyse. Unless documented otherwise, each job fails before writing anything if
its output already exists, and returns the written rows, read back from the output files.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.datasets import scores
from tallyframe.datasets.scores import DEFAULT_TARGET, SCORE_COL
from tallyframe.operators import factors
from tallyframe.operators.factors import GROUPING_ID, LEVEL_KEYS
from tallyframe.operators.moments import POPULATION_DDOF, merge_moments
from tallyframe.operators.profile import reconcile
from tallyframe.sources.csv_files import (
    read_exported_csv,
    write_report,
    write_partitioned_report,
)
from tallyframe.storage import checkpoint, join_path, materialize, require_paths_absent

logger = logging.getLogger(__name__)

# Subdirectories created under the output path by jobs with multiple outputs.
CUBE_DIR = "cube"
MEANS_DIR = "means"
PROFILE_DIR = "profile"
LEVELS_DIR = "levels"
CELL_STATS_DIR = "cell_stats"
STACKED_STATS_DIR = "level_stats_stacked"
LOOKUP_STATS_DIR = "level_stats_looked_up"


def export_factor_means(
    spark: SparkSession, source: str, output: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Write the mean score for each factor level, partitioned by factor with one file per partition."""
    require_paths_absent(spark, output)
    scores_df = scores.read_score_files(spark, source)
    return _publish_means(
        factors.level_stats(scores.compute_cell_moments(scores_df, target)), output
    )


def export_score_cube(
    spark: SparkSession, source: str, output: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Write the cube of count, mean and sample variance, with all subtotals, as one sorted file."""
    require_paths_absent(spark, output)
    scores_df = scores.read_score_files_by_position(spark, source)
    return _publish_cube(
        factors.cube_stats(scores.compute_cell_moments(scores_df, target)), output
    )


def export_cube_marginals(
    spark: SparkSession, source: str, output: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Save the cube, then write its marginal means, partitioned by factor with one file per partition."""
    cube_path = join_path(output, CUBE_DIR)
    means_path = join_path(output, MEANS_DIR)
    require_paths_absent(spark, cube_path, means_path)
    saved_cube = export_score_cube(spark, source, cube_path, target=target)
    return _publish_means(factors.cube_marginals(saved_cube), means_path)


def export_mean_of_cell_means(
    spark: SparkSession, source: str, output: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Save the cube, then write each level's unweighted mean of cell means using only the saved cube."""
    cube_path = join_path(output, CUBE_DIR)
    means_path = join_path(output, MEANS_DIR)
    require_paths_absent(spark, cube_path, means_path)
    scores_df = scores.read_score_files(spark, source)
    cube = factors.cube_stats(
        scores.compute_cell_moments(scores_df, target), label="all"
    )
    saved_cube = _publish_cube(cube, cube_path)
    return _publish_means(factors.mean_of_cell_means(saved_cube), means_path)


def export_cell_stats(
    spark: SparkSession, source: str, output: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Overwrite the output with one sorted file of mean, exact median and population variance per cell."""
    scores_df = scores.read_score_files(spark, source)
    return _publish_cell_stats(
        scores.compute_score_histogram(scores_df, target), output
    )


def export_level_stats(
    spark: SparkSession, source: str, output: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Overwrite the output with one file of mean and population variance per factor level."""
    scores_df = scores.read_score_files(spark, source)
    return publish_level_stats(
        factors.level_stats(scores.compute_cell_moments(scores_df, target)), output
    )


def write_score_report(
    spark: SparkSession, source: str, output: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Profile the scores, write cell and level statistics, and reconcile the level statistics against the cube.

    A rerun overwrites all outputs. Returns a single row comparing the two level statistics reports; its
    three counts are equal if the reports match.
    """
    # The scores are scanned three times. Materializing them as Parquet shrinks the data and parses the CSV once.
    scores_df = materialize(scores.read_score_files(spark, source), "sittings")
    factor_names = scores.get_factor_columns(scores_df)
    histogram = checkpoint(scores.compute_score_histogram(scores_df, target))

    _replace(
        scores.profile_scores(scores_df),
        join_path(output, PROFILE_DIR),
        ["column_name"],
    )
    levels = factors.factor_levels(histogram, factor_names)
    levels = _replace(levels, join_path(output, LEVELS_DIR), LEVEL_KEYS)

    _publish_cell_stats(histogram, join_path(output, CELL_STATS_DIR))
    cell_moments = merge_moments(histogram, factor_names)
    stacked_stats = publish_level_stats(
        factors.level_stats(cell_moments), join_path(output, STACKED_STATS_DIR)
    )
    cube_level_stats = factors.look_up_levels(
        levels, factors.cube_stats(cell_moments, POPULATION_DDOF)
    )
    lookup_stats = publish_level_stats(
        cube_level_stats, join_path(output, LOOKUP_STATS_DIR)
    )
    return reconcile(stacked_stats, lookup_stats, LEVEL_KEYS)


def publish_level_stats(stats: DataFrame, path: str) -> DataFrame:
    """Overwrite the report at ``path`` with the ``mean`` and ``variance`` of each factor level."""
    return _replace(stats.select(*LEVEL_KEYS, "mean", "variance"), path, LEVEL_KEYS)


def _publish_cell_stats(histogram: DataFrame, path: str) -> DataFrame:
    stats = factors.cell_stats(histogram, SCORE_COL, few_values=True)
    return _replace(stats, path, stats.drop("mean", "median", "variance").columns)


def _publish_cube(cube: DataFrame, path: str) -> DataFrame:
    write_report(cube, path, [*factors.cube_factors(cube), GROUPING_ID])
    return _read_report(cube, path)


def _publish_means(stats: DataFrame, path: str) -> DataFrame:
    means = stats.select(*LEVEL_KEYS, "mean")
    write_partitioned_report(means, path, "factor", ["level"])
    return _read_report(means, path).select(*means.columns)


def _replace(report: DataFrame, path: str, sort_columns: Sequence[str]) -> DataFrame:
    write_report(report, path, sort_columns, replace=True)
    return _read_report(report, path)


def _read_report(report: DataFrame, path: str) -> DataFrame:
    logger.info("wrote %s", path)
    return read_exported_csv(report.sparkSession, path, report.schema)
