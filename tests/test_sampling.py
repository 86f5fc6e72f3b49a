"""Tests that samples have the expected sizes and are independent of partitioning."""

import math
import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tallyframe.datasets.tables import read_table, get_table_path
from tallyframe.operators import sampling
from tallyframe.plans import samples
from tests.helpers import assert_rows_equal, collect_rows, collect_sql_rows


def assert_count_near_fraction(count, total, fraction):
    assert abs(count - fraction * total) <= 3 * math.sqrt(total)


def assert_sample_of_population(sample, population):
    assert not Counter(map(repr, sample)) - Counter(map(repr, population))


def test_route_sample_keeps_about_half_per_year_and_destination(spark, data_dir):
    flights = collect_sql_rows("FROM flight_routes", data_dir)
    sample = collect_rows(samples.route_sample(spark, data_dir))
    assert_sample_of_population(sample, flights)
    for col_index in (1, 2):
        sample_counts = Counter(row[col_index] for row in sample)
        for value, total in Counter(row[col_index] for row in flights).items():
            assert_count_near_fraction(sample_counts[value], total, 0.5)


def test_route_split_covers_all_rows(spark, data_dir):
    split_rows = collect_rows(samples.route_random_split(spark, data_dir))
    assert_rows_equal(
        [row[1:] for row in split_rows],
        collect_sql_rows("FROM flight_routes", data_dir),
    )
    assert {row[0] for row in split_rows} <= {0, 1}
    assert_count_near_fraction(
        sum(row[0] == 0 for row in split_rows), len(split_rows), 0.25
    )


def test_route_bootstrap_sample_approximates_population_size(spark, data_dir):
    flights = collect_sql_rows("FROM flight_routes", data_dir)
    sample = collect_rows(samples.route_bootstrap_sample(spark, data_dir))
    assert set(sample) <= set(flights)
    assert_count_near_fraction(len(sample), len(flights), 1)


def test_stratified_sample_applies_fraction_per_preparation_level(spark, data_dir):
    score_rows = collect_sql_rows("FROM student_scores", data_dir)
    sample = collect_rows(samples.score_stratified_sample(spark, data_dir))
    assert_sample_of_population(sample, score_rows)
    sample_counts = Counter(row[4] for row in sample)
    totals = Counter(row[4] for row in score_rows)
    assert set(sample_counts) <= {"attended", "no"}
    assert_count_near_fraction(sample_counts["attended"], totals["attended"], 0.5)
    assert_count_near_fraction(sample_counts["no"], totals["no"], 0.2)


def test_exact_stratified_sample_keeps_ten_percent_per_country(spark, data_dir):
    lines = collect_sql_rows("FROM retail_lines", data_dir)
    sample = collect_rows(samples.retail_exact_stratified_sample(spark, data_dir))
    assert_sample_of_population(sample, lines)
    expected_counts = {
        country: -(-total // 10)
        for country, total in Counter(row[7] for row in lines).items()
    }
    assert Counter(row[7] for row in sample) == expected_counts
    for day in {row[8] for row in lines}:
        cumulative_fraction = sum(row[8] <= day for row in lines) / len(lines)
        assert_count_near_fraction(
            sum(row[8] <= day for row in sample), len(sample), cumulative_fraction
        )


@pytest.mark.parametrize("fraction", [0, 0.07, 0.5, 1])
def test_exact_stratified_sample_selects_lowest_random_draws(spark, fraction):
    stratum_sizes = {0: 1, 1: 100, 2: 899}
    df = spark.range(1000).withColumn("stratum", expr("int(id >= 1) + int(id >= 101)"))
    sorted_rows = collect_rows(df.orderBy(sampling.draw("id", 9)))
    expected = []
    for stratum, size in stratum_sizes.items():
        expected += [row for row in sorted_rows if row[1] == stratum][
            : math.ceil(size * fraction - 1e-9)
        ]
    assert_rows_equal(
        sampling.sample_stratified_exact(df, "id", ["stratum"], fraction, 9), expected
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(num_partitions, seed):
        return set(
            collect_rows(
                sampling.sample_rows(
                    spark.range(500).repartition(num_partitions), "id", 0.5, seed
                )
            )
        )

    assert (
        collect_sample(1, seed=5)
        == collect_sample(7, seed=5)
        != collect_sample(7, seed=6)
    )


def test_sample_is_independent_of_input_directory(spark, sample_dir, tmp_path):
    shutil.copyfile(
        get_table_path(sample_dir, "flight_routes"),
        get_table_path(str(tmp_path), "flight_routes"),
    )
    assert_rows_equal(
        samples.route_sample(spark, str(tmp_path)),
        samples.route_sample(spark, sample_dir),
    )


def test_row_ids_are_unique_for_duplicates_across_files(spark, table, tmp_path):
    duplicates_df = table("department string, created_date date", [("same", None)] * 20)
    duplicates_df.repartition(4).write.parquet(
        get_table_path(str(tmp_path), "departments")
    )
    assert (
        read_table(spark, str(tmp_path), "departments", row_ids=True).distinct().count()
        == 20
    )


def test_splits_collected_separately_are_disjoint_and_complete(spark):
    splits = [
        collect_rows(split_df)
        for split_df in sampling.random_split(spark.range(4000), "id", [1, 0, 3], 5)
    ]
    assert sorted(splits[0] + splits[2]) == [(row_id,) for row_id in range(4000)]
    assert splits[1] == []
    assert_count_near_fraction(len(splits[0]), 4000, 0.25)


def test_sample_with_replacement_counts_follow_poisson_distribution(spark):
    occurrences = Counter(
        collect_rows(
            sampling.sample_with_replacement(spark.range(20_000), "id", 1.0, 5)
        )
    )
    histogram = Counter(occurrences.values())
    for count in (1, 2, 3):
        assert_count_near_fraction(
            histogram[count], 20_000, math.exp(-1) / math.factorial(count)
        )


def test_rejects_invalid_fraction_and_weights(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_rows(spark.range(1), "id", 1.5, 0)
    with pytest.raises(ValueError, match="weights"):
        sampling.random_split(spark.range(1), "id", [0, 0], 0)
