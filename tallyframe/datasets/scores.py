"""Student exam results with five categorical factors and three scores, all delivered as strings."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallyframe.datasets.tables import SCHEMAS
from tallyframe.functions.columns import column, columns
from tallyframe.functions.numbers import parse_integer
from tallyframe.operators.moments import cell_moments, value_histogram
from tallyframe.operators.profile import profile_columns
from tallyframe.sources.csv_files import read_csv

# Maps each CSV header name in a score file to its column name.
COLUMN_NAMES = {
    "gender": "gender",
    "race/ethnicity": "race_ethnicity",
    "parental level of education": "parental_education",
    "lunch": "lunch",
    "test preparation course": "test_preparation",
    "math score": "math_score",
    "reading score": "reading_score",
    "writing score": "writing_score",
}

DEFAULT_TARGET = "math_score"
SCORE_COL = "score"


def read_score_files(spark: SparkSession, path: str) -> DataFrame:
    """Read score files, mapping header names to column names. Unknown headers are left unchanged."""
    return read_csv(spark, path).withColumnsRenamed(COLUMN_NAMES)


def read_score_files_by_position(spark: SparkSession, path: str) -> DataFrame:
    """Read score files, applying the standard eight-column schema by position and ignoring header names."""
    return read_csv(spark, path, SCHEMAS["student_scores"])


def get_factor_columns(scores_df: DataFrame) -> list[str]:
    """Return the factor column names, which are those that do not contain ``score``."""
    return [name for name in scores_df.columns if SCORE_COL not in name]


def parse_score(col_name: str) -> Column:
    """Parse a score of one to three digits, optionally padded with spaces. Any other value becomes null."""
    return parse_integer(column(col_name), max_digits=3)


def select_factors_and_score(
    scores_df: DataFrame, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Select the factor columns and ``target`` (a column or header name), parsed as the integer ``score``."""
    factor_cols = get_factor_columns(scores_df)
    target_col = COLUMN_NAMES.get(target, target)
    if target_col in factor_cols or target_col not in scores_df.columns:
        raise ValueError(
            f"{target!r} is not one of the scores {scores_df.drop(*factor_cols).columns}"
        )
    return scores_df.select(
        *columns(factor_cols), parse_score(target_col).alias(SCORE_COL)
    )


def compute_cell_moments(
    scores_df: DataFrame, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Compute the moments of the target score for each cell (combination of factor levels)."""
    return cell_moments(
        select_factors_and_score(scores_df, target),
        get_factor_columns(scores_df),
        SCORE_COL,
    )


def compute_score_histogram(
    scores_df: DataFrame, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Count each score's occurrences per cell. Three digits allow at most 1,000 distinct scores per cell."""
    return value_histogram(
        select_factors_and_score(scores_df, target),
        get_factor_columns(scores_df),
        SCORE_COL,
    )


def profile_scores(scores_df: DataFrame) -> DataFrame:
    """Profile the table's shape and missing values, each factor's range and each score's summary statistics."""
    factor_cols = get_factor_columns(scores_df)
    measures = {
        name: parse_score(name) for name in scores_df.columns if name not in factor_cols
    }
    return profile_columns(scores_df, measures, factor_cols, missing_texts=["NaN"])
