"""Tests for the command-line interface."""

import pytest

from tallyframe import cli
from tallyframe.jobs.retail import read_spend_table
from tallyframe.plans.scores import PARSED_SCORES_SUBQUERY
from tests.helpers import assert_rows_equal, list_data_files, collect_sql_rows
from tests.shop import july_date, make_sale, write_sales


@pytest.fixture
def run(spark):
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args([str(arg) for arg in args])
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "source" in capsys.readouterr().out


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["query", "in", "out", "--name", "absent"])
    assert "score_cube" in capsys.readouterr().err


def test_named_query_writes_result_to_parquet(spark, run, odd_dir, tmp_path):
    run("query", odd_dir, tmp_path / "totals", "--name", "flight_totals")
    assert spark.read.parquet(str(tmp_path / "totals")).first().max_flights == 2**40


def test_named_query_accepts_parameters(spark, run, odd_dir, tmp_path):
    lookup_args = [
        "query",
        odd_dir,
        tmp_path / "row",
        "--name",
        "score_cube_lookup",
        "--parameters",
    ]
    with pytest.raises(ValueError, match="levels"):
        run(*lookup_args, '{"gender": null}')
    run(*lookup_args, '{"levels": {"gender": null}}')
    reference_sql = f"SELECT gender, count(score) FROM {PARSED_SCORES_SUBQUERY} WHERE gender IS NULL GROUP BY gender"
    row = spark.read.parquet(str(tmp_path / "row")).first()
    assert [(row.gender, row.n)] == collect_sql_rows(reference_sql, odd_dir)


def test_custom_sql_reads_tables_by_name(spark, run, odd_dir, tmp_path):
    query = "SELECT department, count(*) AS n FROM professors NATURAL JOIN departments GROUP BY department"
    run("sql", odd_dir, tmp_path / "staff", "--text", query)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "staff")), collect_sql_rows(query, odd_dir)
    )


def test_ingests_raw_csv_and_ranks_destinations(run, tmp_path, capsys):
    (tmp_path / "2015.csv").write_text(
        "DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count\nA,B,1\nC,B,2\n"
    )
    run("ingest-csv", tmp_path / "2015.csv", tmp_path / "load")
    assert "ok|    2" in capsys.readouterr().out
    run("top-destinations", tmp_path / "2015.csv", tmp_path / "top", "--count", 1)
    assert list_data_files(tmp_path / "top")[0].read_text().splitlines()[1:] == [
        "1,C,2"
    ]


def test_builds_and_backfills_spend_table_from_streamed_files(spark, run, tmp_path):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"
    spend_dir = tmp_path / "spend"
    write_sales(landing_dir, [make_sale(1, day=1, cost=1), make_sale(1, day=2, cost=2)])
    run("stream-archive", landing_dir, archive_dir)
    run("build-spend-table", archive_dir / "data", spend_dir)
    write_sales(landing_dir, [make_sale(1, day=2, cost=4, delivered=3)])
    run("stream-archive", landing_dir, archive_dir)
    run(
        "backfill-spend-table",
        archive_dir / "data",
        spend_dir,
        "--first-missed",
        july_date(3),
        "--last-missed",
        july_date(3),
    )
    assert_rows_equal(
        read_spend_table(spark, str(spend_dir)),
        [(1, july_date(1), 1.0, False), (1, july_date(2), 6.0, True)],
    )


def test_writes_daily_files_to_archive_and_monthly_partitions(spark, run, tmp_path):
    sales = [
        make_sale(1, day=1, cost=1),
        make_sale(1, day=1, cost=2),
        make_sale(1, day=None, cost=4, delivered=1),
    ]
    write_sales(tmp_path / "sales", sales)
    run("archive", tmp_path / "sales", tmp_path / "archive", "--rows-per-file", 2)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "archive")), sales)
    assert len(list_data_files(tmp_path / "archive")) == 2
    run("monthly-folders", tmp_path / "sales", tmp_path / "months")
    run("build-spend-table", tmp_path / "months", tmp_path / "spend")
    assert_rows_equal(
        read_spend_table(spark, str(tmp_path / "spend")),
        [(1, july_date(1), 3.0, False)],
    )


def test_cluster_model_is_trained_once_and_applied_to_new_files(spark, run, tmp_path):
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "assigned"
    write_sales(
        tmp_path / "old",
        [make_sale(1, day=day, cost=cost) for day, cost in [(4, 1), (4, 2), (5, 100)]],
    )
    with pytest.raises(ValueError, match="no lines before"):
        run("learn-clusters", tmp_path / "old", model_dir)
    run(
        "learn-clusters",
        tmp_path / "old",
        model_dir,
        "--cutoff",
        july_date(9),
        "--clusters",
        2,
    )

    valid_sales = [
        make_sale(1, day=12, cost=3),
        make_sale(2, day=12, cost=None),
        make_sale(3, day=11, cost=90),
    ]
    unseen_weekday = make_sale(4, day=13, cost=1)
    null_date = make_sale(5, day=None, cost=1, delivered=13)
    write_sales(tmp_path / "new", [*valid_sales, unseen_weekday, null_date])
    run("assign-clusters", tmp_path / "new", output_dir, "--model", model_dir)
    low_price, null_price, high_price = (
        spark.read.parquet(str(output_dir)).orderBy("customer_id").collect()
    )
    assert low_price.cluster_id == null_price.cluster_id != high_price.cluster_id
    assert (low_price.features, high_price.features) == (
        [3.0, 1.0, 0.0],
        [90.0, 1.0, 1.0],
    )


def test_reports_inferred_schema_of_raw_json(run, tmp_path):
    (tmp_path / "2015.json").write_text(
        '{"count": 1, "name": "A"}\n{"count": 2.5}\nnot json\n'
    )
    run("json-schema", tmp_path / "2015.json", tmp_path / "schema")
    report = list_data_files(tmp_path / "schema")[0].read_text()
    assert report.splitlines()[1:] == ["count,double,2", "name,string,1"]


def test_deduplicates_lines_and_ranks_best_sellers_from_daily_files(
    spark, run, tmp_path
):
    line = make_sale(1, day=1, cost=1)
    write_sales(
        tmp_path / "sales",
        [line, line, *[make_sale(1, day=1, cost=1, delivered=9)] * 3],
    )
    run("unique-lines", tmp_path / "sales", tmp_path / "unique")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "unique")), [(*line, 1, 3)])
    run("best-sellers", tmp_path / "sales", tmp_path / "best", "--count", 1)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "best")), [(july_date(1), 1, "A-1", 5)]
    )
