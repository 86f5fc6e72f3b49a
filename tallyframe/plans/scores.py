"""Queries that analyze the math score by the five factors in ``student_scores``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, var_pop

from tallyframe.datasets import scores
from tallyframe.datasets.scores import SCORE_COL
from tallyframe.datasets.tables import read_table
from tallyframe.jobs.scores import publish_level_stats
from tallyframe.operators import factors
from tallyframe.operators.joins import with_group_aggregates
from tallyframe.operators.moments import POPULATION_DDOF
from tallyframe.operators.ranking import with_group_rank
from tallyframe.storage import checkpoint, generate_scratch_path

FACTORS = "gender, race_ethnicity, parental_education, lunch, test_preparation"

PARSED_SCORES_SUBQUERY = f"""(
    SELECT {FACTORS},
           CASE WHEN regexp_full_match(math_score, ' *[0-9]{{1,3}} *') THEN trim(math_score)::INT END AS score
    FROM student_scores
)"""

SCORES_BY_LEVEL_SUBQUERY = f"(FROM {PARSED_SCORES_SUBQUERY} UNPIVOT INCLUDE NULLS (level FOR factor IN ({FACTORS})))"


def _read_student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_scores")


def score_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean and sample variance for every factor combination, including all subtotals."""
    return factors.cube_stats(
        scores.compute_cell_moments(_read_student_scores(spark, data_dir))
    )


SCORE_CUBE_SQL = f"""
    SELECT if(grouping(s.gender) = 1, 'ALL', s.gender) AS gender,
           if(grouping(s.race_ethnicity) = 1, 'ALL', s.race_ethnicity) AS race_ethnicity,
           if(grouping(s.parental_education) = 1, 'ALL', s.parental_education) AS parental_education,
           if(grouping(s.lunch) = 1, 'ALL', s.lunch) AS lunch,
           if(grouping(s.test_preparation) = 1, 'ALL', s.test_preparation) AS test_preparation,
           grouping({FACTORS}) AS grouping_id,
           count(score) AS n, avg(score) AS mean, if(count(score) = 1, 0, var_samp(score)) AS variance
    FROM {PARSED_SCORES_SUBQUERY} AS s
    GROUP BY CUBE ({FACTORS}) HAVING count(*) > 0
"""


def score_cube_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cube rows with no factor rolled up, including levels literally named ``ALL``."""
    return factors.cube_cells(score_cube(spark, data_dir))


SCORE_CUBE_CELLS_SQL = f"FROM ({SCORE_CUBE_SQL}) WHERE grouping_id = 0"


def score_cube_lookup(
    spark: SparkSession, data_dir: str, levels: Mapping[str, str | None] | None = None
) -> DataFrame:
    """Return the cube row for the given factor levels, defaulting to female students.

    All other factors are rolled up. Uses population variance.
    """
    scores_df = _read_student_scores(spark, data_dir)
    selected_levels = {"gender": "female"} if levels is None else levels
    return factors.cube_row(
        scores.select_factors_and_score(scores_df),
        scores.get_factor_columns(scores_df),
        SCORE_COL,
        selected_levels,
        label="All",
    )


SCORE_CUBE_LOOKUP_SQL = f"""
    SELECT gender, 'All' AS race_ethnicity, 'All' AS parental_education, 'All' AS lunch,
           'All' AS test_preparation, 15::BIGINT AS grouping_id,
           count(score) AS n, avg(score) AS mean, var_pop(score) AS variance
    FROM {PARSED_SCORES_SUBQUERY} WHERE gender = 'female' GROUP BY gender
"""


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct levels of every factor. Null and the empty string are separate levels."""
    scores_df = _read_student_scores(spark, data_dir)
    return factors.factor_levels(scores_df, scores.get_factor_columns(scores_df))


FACTOR_LEVELS_SQL = f"SELECT DISTINCT factor, level FROM {SCORES_BY_LEVEL_SUBQUERY}"


def score_level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and population variance per factor level and write them as a CSV report."""
    stats_df = factors.level_stats(
        scores.compute_cell_moments(_read_student_scores(spark, data_dir))
    )
    return publish_level_stats(stats_df, generate_scratch_path(spark, "level_stats"))


SCORE_LEVEL_STATS_SQL = f"""
    SELECT factor, level, avg(score) AS mean, var_pop(score) AS variance FROM {SCORES_BY_LEVEL_SUBQUERY} GROUP BY ALL
"""


def score_level_stats_from_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same statistics as :func:`score_level_stats` by looking up each level in the full cube."""
    scores_df = _read_student_scores(spark, data_dir)
    moments_df = checkpoint(scores.compute_cell_moments(scores_df))
    levels_df = factors.factor_levels(moments_df, scores.get_factor_columns(scores_df))
    return factors.look_up_levels(
        levels_df, factors.cube_stats(moments_df, POPULATION_DDOF)
    ).drop("n")


SCORE_LEVEL_STATS_FROM_CUBE_SQL = SCORE_LEVEL_STATS_SQL


def score_cell_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, population variance and interpolated median per cell."""
    histogram_df = scores.compute_score_histogram(_read_student_scores(spark, data_dir))
    return factors.cell_stats(
        histogram_df, SCORE_COL, interpolate=True, few_values=True
    )


SCORE_CELL_MIDPOINTS_SQL = f"""
    SELECT {FACTORS}, avg(score) AS mean, median(score) AS median, var_pop(score) AS variance
    FROM {PARSED_SCORES_SUBQUERY} GROUP BY ALL
"""


def score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table: its shape, plus missing value counts and summary statistics per column."""
    return scores.profile_scores(_read_student_scores(spark, data_dir))


SCORE_PROFILE_SQL = """
    WITH entries AS (
        SELECT *, CASE WHEN regexp_full_match(entry, ' *[0-9]{1,3} *') THEN trim(entry)::DOUBLE END AS number
        FROM student_scores UNPIVOT INCLUDE NULLS (entry FOR column_name IN (COLUMNS(*)))
    ), names AS (
        SELECT column_name, column_name LIKE '%score%' AS is_score FROM (DESCRIBE student_scores)
    )
    SELECT column_name, count(entries.column_name) AS row_count, 8 AS column_count,
           count(entry) AS filled_count,
           count(entries.column_name) FILTER (entry IS NULL OR entry = 'NaN') AS missing_count,
           CASE WHEN is_score THEN count(number) END AS number_count,
           avg(number) FILTER (is_score) AS mean, stddev_samp(number) FILTER (is_score) AS stddev,
           min(number) FILTER (is_score) AS min_number, max(number) FILTER (is_score) AS max_number,
           min(entry) FILTER (NOT is_score) AS min_text, max(entry) FILTER (NOT is_score) AS max_text
    FROM names LEFT JOIN entries USING (column_name)
    GROUP BY column_name, is_score
"""


def score_rank_in_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-null scores in ascending order within each combination of the five factors."""
    scores_df = _read_student_scores(spark, data_dir)
    factor_cols = scores.get_factor_columns(scores_df)
    return with_group_rank(
        scores.select_factors_and_score(scores_df),
        factor_cols,
        SCORE_COL,
        "score_rank",
        few_values=True,
    )


SCORE_RANK_IN_CELL_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY {FACTORS} ORDER BY score) AS score_rank
    FROM {PARSED_SCORES_SUBQUERY} WHERE score IS NOT NULL
"""


def scores_with_cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score record with the row count, mean and population variance of its cell."""
    scores_df = _read_student_scores(spark, data_dir)
    return with_group_aggregates(
        scores.select_factors_and_score(scores_df),
        scores.get_factor_columns(scores_df),
        count("*").alias("cell_rows"),
        avg(SCORE_COL).alias("cell_mean"),
        var_pop(SCORE_COL).alias("cell_variance"),
    )


SCORES_WITH_CELL_STATS_SQL = f"""
    SELECT *, count(*) OVER cell AS cell_rows, avg(score) OVER cell AS cell_mean,
           var_pop(score) OVER cell AS cell_variance
    FROM {PARSED_SCORES_SUBQUERY} WINDOW cell AS (PARTITION BY {FACTORS})
"""
