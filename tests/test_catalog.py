"""Tests for catalog operations on tables, partitions, views and databases."""

import hashlib

import pytest
from pyspark.errors import AnalysisException

from tallyframe.datasets.flights import DEST_COL, ROUTE_SCHEMA
from tallyframe.datasets.tables import SCHEMAS
from tallyframe.plans import flight_tables
from tallyframe.sources import catalog
from tallyframe.sources.catalog import ViewKind
from tallyframe.sources.csv_files import create_csv_writer
from tallyframe.sources.csv_records import group_csv_files
from tallyframe.storage import generate_unique_name
from tests.helpers import assert_rows_equal, list_data_files, snapshot_file_stats
from tests.odd_tables import write_tables

SCHEMA = "dest string, origin string"


@pytest.fixture
def database(spark, tmp_path):
    name = generate_unique_name("test")
    catalog.create_database(spark, name, str(tmp_path / "it's here"))
    yield name
    catalog.drop_database(spark, name, with_tables=True)


@pytest.fixture
def name(database):
    return f"{database}.routes"


def test_create_preserves_existing_table_and_append_resolves_columns_by_name(
    spark, table, name
):
    catalog.create_table(table(SCHEMA, [("a", "b")]), name)
    catalog.create_table(table(SCHEMA, [("x", "y")]), name, if_absent=True)
    with pytest.raises(AnalysisException):
        catalog.create_table(table(SCHEMA, [("x", "y")]), name)
    catalog.append_rows(table("origin string, dest string", [("d", "c")]), name)
    assert_rows_equal(spark.table(name), [("a", "b"), ("c", "d")])
    assert catalog.describe_table(spark, name) == {"dest": "string", "origin": "string"}


def test_append_delivery_loads_history_only_once(table, name):
    history = table(SCHEMA, [("old", "x")])
    flight_tables.append_delivery(name, history, table(SCHEMA, [("first", "x")]))
    result = flight_tables.append_delivery(
        name, history, table(SCHEMA, [("second", "x")])
    )
    assert_rows_equal(result, [("old", "x"), ("first", "x"), ("second", "x")])


def test_totals_include_recovered_partitions(spark, table, name):
    routes = table(ROUTE_SCHEMA, [("A", "B", 1)])
    catalog.create_table(routes.union(routes), name, partition_by=[DEST_COL])
    routes.drop(DEST_COL).write.parquet(
        f"{catalog.get_table_location(spark, name)}/{DEST_COL}=C"
    )
    assert_rows_equal(
        flight_tables.recover_partitions(spark, name),
        [("A", False, 2, 2), ("C", True, 1, 1)],
    )


def test_edge_case_destinations_get_separate_partitions(spark, table, name, tmp_path):
    long_name = "é" * 125
    hashed_name = "sha256-" + hashlib.sha256(long_name.encode()).hexdigest()
    destinations = [
        "A",
        long_name,
        long_name + "x",
        "/" * 64,
        hashed_name,
        "__HIVE_DEFAULT_PARTITION__",
        "a\0b",
    ]
    flights = [(1, 2010, dest, "B", 2) for dest in [*destinations, "", None]]
    partition_totals = flight_tables.flights_partitioned_table(
        spark, write_tables(tmp_path, {"flight_routes": flights})
    )
    assert_rows_equal(
        partition_totals, [*((dest, 1, 2) for dest in destinations), (None, 2, 4)]
    )

    flight_tables.write_partitioned_by_destination(
        table(ROUTE_SCHEMA, [("A", "B", 1), (long_name, "B", 2)]), name
    )
    arrivals = table(ROUTE_SCHEMA, [(None, "B", 4)]).drop(DEST_COL)
    assert_rows_equal(
        flight_tables.append_arrivals(name, long_name, arrivals),
        [("A", "B", 1, 1), (long_name, "B", 2, 6)],
    )
    assert_rows_equal(
        flight_tables.read_arrivals(spark, name, long_name),
        [(long_name, "B", 2), (long_name, "B", 4)],
    )


def test_list_partitions_returns_unescaped_typed_values(spark, table, name):
    keys = [(text, 2010) for text in ["a/b=c", '"x", y', "1+1 %41", "é ", None]] + [
        ("a", None)
    ]
    df = table("dest string, year int, id int", [(*key, 1) for key in keys])
    catalog.create_table(df, name, partition_by=["dest", "year"])
    assert_rows_equal(catalog.list_partitions(spark, name), keys)


def test_append_to_partition_preserves_existing_files(spark, table, name, tmp_path):
    catalog.create_table(
        table(SCHEMA, [("it's", "x"), ("b", "x")]), name, partition_by=["dest"]
    )
    before = snapshot_file_stats(tmp_path)
    catalog.append_rows(
        table("origin string", [("y",)]), name, partition={"dest": "it's"}
    )
    assert before.items() < snapshot_file_stats(tmp_path).items()
    assert {
        path.parent.name
        for path in snapshot_file_stats(tmp_path).keys() - before.keys()
    } == {"dest=it%27s"}
    assert_rows_equal(spark.table(name), [("x", "it's"), ("y", "it's"), ("x", "b")])


def test_externally_written_partitions_are_recovered_once(spark, table, name, tmp_path):
    catalog.create_table(table(SCHEMA, [("old", "x")]), name, partition_by=["dest"])
    table("origin string", [("y",)]).write.parquet(
        f"{catalog.get_table_location(spark, name)}/dest=new"
    )
    before = snapshot_file_stats(tmp_path)
    assert spark.table(name).count() == 1
    assert_rows_equal(
        catalog.recover_partitions(spark, name), [("old", False), ("new", True)]
    )
    assert_rows_equal(
        catalog.recover_partitions(spark, name), [("old", False), ("new", False)]
    )
    assert spark.table(name).count() == 2 and snapshot_file_stats(tmp_path) == before


def test_drop_table_deletes_managed_files_and_keeps_external_files(
    spark, table, name, database, tmp_path
):
    df = table(SCHEMA, [("a", "b")])
    catalog.create_table(df, name)
    catalog.create_external_csv_table(
        df, f"{database}.export", str(tmp_path / "export")
    )
    for table_name in (name, f"{database}.export", name):
        catalog.drop_table(spark, table_name)
    assert list_data_files(tmp_path) == list_data_files(tmp_path / "export") != []
    with pytest.raises(FileExistsError):
        catalog.create_external_csv_table(
            df, f"{database}.export", str(tmp_path / "export")
        )


def test_external_table_reads_files_in_place(spark, name, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "part-0.csv").write_text(
        'A," x, ""y"" ",1\nB," x, ""y"" ",\n,"",2\n'
    )
    before = snapshot_file_stats(tmp_path)
    origins = flight_tables.total_origins_from_csv(spark, str(tmp_path / "files"), name)
    assert_rows_equal(origins, [(' x, "y" ', 2, 1, 2), (None, 1, 2, 0)])
    assert snapshot_file_stats(tmp_path) == before


def test_csv_round_trip_preserves_value_with_leading_bom(
    spark, table, name, database, tmp_path
):
    routes = table(ROUTE_SCHEMA, [("﻿A", "B", 1), ("A", "B", None)]).coalesce(1)
    create_csv_writer(routes, header=False).save(str(tmp_path / "files"))
    assert_rows_equal(
        flight_tables.total_origins_from_csv(spark, str(tmp_path / "files"), name),
        [("B", 2, 1, 2)],
    )
    exported = flight_tables.export_and_drop(
        routes.limit(1), database, str(tmp_path / "export")
    )
    assert_rows_equal(exported, [("﻿A", "B", 1, 1)])


def test_external_table_rejects_multiline_csv_with_mixed_line_endings(
    spark, name, tmp_path
):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "part-0.csv").write_bytes(b'a,x\n"b\nc",y\r\n')
    with pytest.raises(ValueError, match="one kind of line end"):
        catalog.declare_external_csv_table(spark, name, str(tmp_path / "files"), SCHEMA)


def test_cached_table_reads_new_files_only_after_refresh(spark, table, name, tmp_path):
    catalog.create_table(
        table(SCHEMAS["flight_routes"], [(1, 2010, "a", "b", 5)]), name
    )

    def duplicate_data_file():
        [path] = list_data_files(tmp_path)
        path.with_name("part-copy.parquet").write_bytes(path.read_bytes())
        assert spark.catalog.isCached(name) and spark.table(name).count() == 1

    totals = flight_tables.get_totals_before_and_after_refresh(
        spark, name, duplicate_data_file
    )
    assert not spark.catalog.isCached(name)
    assert_rows_equal(totals, [("before", 2010, 1, 5), ("after", 2010, 2, 10)])


@pytest.mark.parametrize("kind", list(ViewKind))
def test_views_are_replaced_listed_scoped_and_dropped(
    spark, table, name, database, kind
):
    catalog.create_table(
        table("dest_country_name string", [("Côte d'Or\\",), ("other",)]), name
    )
    view = f"{database}.arrivals" if kind is ViewKind.STORED else "arrivals"
    flight_tables.create_arrivals_view(spark, view, kind, name, "other")
    view = flight_tables.create_arrivals_view(spark, view, kind, name, "Côte d'Or\\")

    assert_rows_equal(spark.table(view), [("Côte d'Or\\",)])
    assert catalog.list_views(spark, database)[view] is kind
    assert spark.newSession().catalog.tableExists(view) == (
        kind is not ViewKind.SESSION
    )
    catalog.drop_view(spark, view)
    assert (
        view not in catalog.list_views(spark, database)
        and spark.table(name).count() == 2
    )


def test_create_view_if_absent_preserves_existing_view(spark, name):
    for value in (1, 2):
        catalog.create_view_if_absent(
            spark, name, "SELECT :value AS value", value=value
        )
    assert_rows_equal(spark.table(name), [(1,)])


def test_dropping_non_empty_database_requires_cascade(spark, table, name, database):
    catalog.create_table(table(SCHEMA, []), name)
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_EMPTY"):
        catalog.drop_database(spark, database)
    assert database in catalog.list_databases(spark)
    catalog.drop_database(spark, database, with_tables=True)
    assert database not in catalog.list_databases(spark)


def test_current_database_is_restored_after_error(spark, database):
    with pytest.raises(AnalysisException), catalog.using_database(spark, database):
        spark.table("absent")
    assert spark.catalog.currentDatabase() == "default"


def test_cross_database_query_leaves_catalog_unchanged(spark, database, odd_dir):
    before = catalog.list_databases(spark)
    with catalog.using_database(spark, database):
        flight_tables.flights_database_tables(spark, odd_dir)
        assert spark.catalog.currentDatabase() == database
    assert catalog.list_databases(spark) == before


@pytest.mark.parametrize("declared", [False, True])
def test_external_table_parses_new_files_correctly_or_raises(
    spark, name, tmp_path, declared
):
    (csv_dir := tmp_path / "files").mkdir()
    (csv_dir / "first.csv").write_text("a,x\n")
    catalog.declare_external_csv_table(
        spark, name, str(csv_dir), SCHEMA, line_breaks=declared
    ).collect()
    (csv_dir / "second.csv").write_text('"b\nc",y\n')
    spark.catalog.refreshTable(name)
    if not declared:
        with pytest.raises(Exception, match="MALFORMED"):
            spark.table(name).select(spark.table(name).columns[0]).collect()
        catalog.refresh_external_csv_table(spark, name)
    assert spark.table(name).count() == 2
    assert_rows_equal(spark.table(name), [("a", "x"), ("b\nc", "y")])
    (csv_dir / "third.csv").write_bytes(b"d,x\ne,y\r\n")
    with pytest.raises(ValueError, match="one kind of line end"):
        catalog.refresh_external_csv_table(spark, name)


def test_files_without_headers_form_at_most_two_groups(spark, tmp_path):
    for i in range(30):
        (tmp_path / f"{i}.csv").write_text(f"{i},x\n" if i else '"two\nlines",x\n')
    groups = group_csv_files(spark, str(tmp_path), by_header=False)
    assert sorted((group.spans_lines, len(group.paths)) for group in groups) == [
        (False, 29),
        (True, 1),
    ]
