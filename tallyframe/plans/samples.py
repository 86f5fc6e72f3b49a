"""Deterministic samples and splits. The same files and seed produce the same rows on any cluster."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.datasets.tables import read_table
from tallyframe.operators import sampling
from tallyframe.sources.columnar import ROW_ID

DEFAULT_SEED = 5


def route_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about 50% of the flight rows without replacement."""
    flights = read_table(spark, data_dir, "flight_routes", row_ids=True)
    return sampling.sample_rows(flights, ROW_ID, 0.5, seed).drop(ROW_ID)


def route_bootstrap_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a bootstrap sample of flight rows with replacement, about the same size as the table."""
    flights = read_table(spark, data_dir, "flight_routes", row_ids=True)
    return sampling.sample_with_replacement(flights, ROW_ID, 1.0, seed).drop(ROW_ID)


def route_random_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each flight row a ``split_no``: 0 for about 25% of rows and 1 for the rest.

    :func:`tallyframe.operators.sampling.random_split` returns the same splits as separate DataFrames.
    """
    flights = read_table(spark, data_dir, "flight_routes", row_ids=True)
    return sampling.assign_splits(flights, ROW_ID, [0.25, 0.75], seed).drop(ROW_ID)


def score_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about 50% of the exam records with test preparation and 20% of those without."""
    scores = read_table(spark, data_dir, "student_scores", row_ids=True)
    fractions = {"attended": 0.5, "no": 0.2}
    return sampling.sample_stratified(
        scores, ROW_ID, "test_preparation", fractions, seed
    ).drop(ROW_ID)


def retail_exact_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly 10% of each country's retail lines, rounded up."""
    lines = read_table(spark, data_dir, "retail_lines", row_ids=True)
    return sampling.sample_stratified_exact(lines, ROW_ID, ["country"], 0.1, seed).drop(
        ROW_ID
    )
