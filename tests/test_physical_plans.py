"""Test plan properties that matter at scale: single scans, column pruning, filter pushdown and shuffle counts."""

import os
import re

import pytest
from pyspark.sql.functions import xxhash64

from tallyframe.datasets.retail import unique_lines
from tallyframe.datasets.tables import read_table, get_table_path
from tallyframe.operators import ranking, skew
from tallyframe.operators.sizing import estimated_bytes, measure
from tallyframe.plans import (
    custom_rules,
    flights,
    models,
    people,
    retail,
    samples,
    scores,
)
from tests.helpers import get_physical_plan, settings

SCORE_COLUMNS = (
    "gender race_ethnicity parental_education lunch test_preparation math_score"
)


def extract_scanned_columns(plan):
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"FileScan parquet \S*\[(.*?)\]", plan)
    ]


@pytest.mark.parametrize(
    ("query", "names", "shuffles"),
    [
        (scores.score_cube, SCORE_COLUMNS, 2),
        (scores.score_cell_midpoints, SCORE_COLUMNS, 2),
        (scores.score_cube_lookup, "gender math_score", 1),
        (
            retail.spend_rollup,
            "quantity invoice_date unit_price customer_id country",
            2,
        ),
        (
            retail.customer_running_spend,
            "quantity invoice_date unit_price customer_id",
            2,
        ),
        (retail.description_word_counts, "description", 2),
        (
            models.retail_features,
            "invoice_no quantity invoice_date unit_price customer_id",
            0,
        ),
        (
            flights.routes_in_both_years,
            "report_year dest_country_name origin_country_name",
            1,
        ),
        (people.people_status_names, "person_id status_codes", 0),
        (custom_rules.customer_month_streaks_custom, "invoice_date customer_id", 1),
    ],
)
def test_single_scan_reads_only_required_columns(
    spark, sample_dir, query, names, shuffles
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert extract_scanned_columns(plan) == [names.split()]
    assert plan.count("Exchange") == shuffles


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (scores.score_cube_lookup, "EqualNullSafe(gender,female)"),
        (flights.rare_routes, "LessThan(flight_count,2)"),
        (flights.routes_in_both_years, "In(report_year"),
        (custom_rules.return_records_custom, "LessThan(quantity,0)"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, query, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            pushed
            in get_physical_plan(query(spark, sample_dir)).split("PushedFilters")[1]
        )


@pytest.mark.parametrize(
    "query",
    [samples.route_sample, samples.route_random_split, samples.score_stratified_sample],
)
def test_bernoulli_sampling_needs_no_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


def test_sql_and_dataframe_api_produce_same_plan(spark, sample_dir):
    dataframe_plan, sql_plan = (
        re.sub(r"#\d+|plan_id=\d+", "", get_physical_plan(query(spark, sample_dir)))
        for query in (
            flights.routes_per_destination,
            flights.routes_per_destination_by_view,
        )
    )
    assert dataframe_plan == sql_plan


@pytest.mark.parametrize(
    ("query", "table_name"),
    [
        (scores.scores_with_cell_stats, "student_scores"),
        (scores.score_rank_in_cell, "student_scores"),
        (retail.lines_with_customer_totals, "retail_lines"),
        (samples.retail_exact_stratified_sample, "retail_lines"),
        (flights.one_way_routes, "flight_routes"),
    ],
)
def test_aggregate_is_broadcast_to_avoid_shuffling_large_table(
    spark, sample_dir, tmp_path, query, table_name
):
    table_dir = tmp_path / f"{table_name}.parquet"
    table_dir.mkdir()
    for i in range(30):
        (table_dir / f"{i}.parquet").symlink_to(
            os.path.abspath(get_table_path(sample_dir, table_name))
        )
    broadcast_threshold = 2 * estimated_bytes(read_table(spark, sample_dir, table_name))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        plan = get_physical_plan(query(spark, str(tmp_path)))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_row_numbering_slices_only_hot_customers(spark, sample_dir, monkeypatch):
    assert "slices" not in get_physical_plan(
        retail.customer_invoice_sequence(spark, sample_dir)
    )
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(ranking, "MAX_PLAIN_GROUP", 400)
    slice_paths = [
        path
        for path in retail.customer_invoice_sequence(spark, sample_dir).inputFiles()
        if "slices" in path
    ]
    assert (
        spark.read.parquet(*slice_paths).select("customer_id").distinct().count() == 1
    )


def test_basket_skew_detection_counts_only_a_sample(spark, sample_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        skew, "measure", lambda df: plans.append(get_physical_plan(df)) or measure(df)
    )
    assert (
        get_physical_plan(retail.invoice_baskets(spark, sample_dir)).count("Exchange")
        == 1
    )
    [plan] = plans
    assert plan.count("Sample 0.0, 0.01") == plan.count("FileScan")


def test_conditional_join_runs_once(spark, odd_dir, large_table_plans):
    plan = get_physical_plan(people.people_programs_on_condition(spark, odd_dir))
    assert plan.count("SortMergeJoin") == 1 and "Union" in plan


def test_deduplication_shuffles_twice_only_for_hot_invoices(
    spark, odd_dir, large_table_plans
):
    lines_df = read_table(spark, odd_dir, "retail_lines")
    unskewed_df = lines_df.withColumn("invoice_no", xxhash64("*"))
    assert (
        get_physical_plan(unique_lines(unskewed_df)).count("Exchange hashpartitioning")
        == 1
    )
    assert (
        get_physical_plan(unique_lines(lines_df)).count("Exchange hashpartitioning")
        == 3
    )
