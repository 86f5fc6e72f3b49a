"""Manage flight summaries as catalog tables, databases and views.

Each named query uses its own scratch databases under the shared directory, so it never modifies the caller's
objects. The other functions operate on tables specified by the caller.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyframe.datasets.flights import (
    DEST_COL,
    FLIGHT_COUNT_COL,
    HUB_COUNTRY,
    ORIGIN_COL,
    ROUTE_SCHEMA,
    YEAR_COL,
    aggregate_flights,
)
from tallyframe.datasets.tables import SCHEMAS, read_table, get_table_path
from tallyframe.functions.text import empty_as_null
from tallyframe.literals import to_struct_type
from tallyframe.operators.joins import join_tables
from tallyframe.operators.reshape import union_tables
from tallyframe.sources import catalog
from tallyframe.sources.catalog import ViewKind
from tallyframe.sources.csv_files import read_exported_csv
from tallyframe.storage import (
    resolve_absolute_path,
    checkpoint,
    generate_scratch_path,
    generate_unique_name,
)

logger = logging.getLogger(__name__)

# Partition column for tables partitioned by destination.
DEST_KEY = "dest_country_key"

TOTALS_SCHEMA = "row_count bigint, total_flights bigint"

TOTALS_SELECT_LIST = "count(*) AS row_count, sum(flight_count)::BIGINT AS total_flights"


def _create_external_flights_table(
    spark: SparkSession, data_dir: str, database: str
) -> str:
    """Create an external table over the Parquet data, since a permanent view can only reference tables."""
    table_name = f"{database}.flights"
    location = resolve_absolute_path(spark, get_table_path(data_dir, "flight_routes"))
    spark.catalog.createTable(
        table_name, location, "parquet", to_struct_type(SCHEMAS["flight_routes"])
    )
    return table_name


def append_delivery(
    table_name: str, history_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Append a batch to a managed table, first creating the table from ``history_df`` if it does not exist.

    Columns are matched by name. Logs the table's columns and returns its rows.
    """
    catalog.create_table(history_df, table_name, if_absent=True)
    catalog.append_rows(batch_df, table_name)
    logger.info(
        "%s has the columns %s",
        table_name,
        catalog.describe_table(batch_df.sparkSession, table_name),
    )
    return batch_df.sparkSession.table(table_name)


def write_partitioned_by_destination(flights_df: DataFrame, table_name: str) -> None:
    """Create a table partitioned by destination. Null and empty destinations are stored as null.

    Not every destination is a valid directory name, so the original value stays in the data and ``DEST_KEY``
    holds a path-safe partition value.
    """
    keyed_df = flights_df.withColumns(
        {
            DEST_COL: empty_as_null(col(DEST_COL)),
            DEST_KEY: catalog.to_safe_partition_value(col(DEST_COL)),
        }
    )
    catalog.create_table(keyed_df, table_name, partition_by=[DEST_KEY])


def read_arrivals(
    spark: SparkSession, table_name: str, country: str | None
) -> DataFrame:
    """Read one country's rows from a table partitioned by destination, pruning all other partitions."""
    partition_filter = col(DEST_KEY).eqNullSafe(
        catalog.to_safe_partition_value(lit(country).cast("string"))
    )
    return spark.table(table_name).filter(partition_filter).drop(DEST_KEY)


def append_arrivals(table_name: str, country: str, arrivals_df: DataFrame) -> DataFrame:
    """Append rows without a destination column to one country's partition and return the table's route totals."""
    with_dest_df = arrivals_df.withColumn(DEST_COL, empty_as_null(lit(country)))
    catalog.append_rows(
        with_dest_df,
        table_name,
        partition={DEST_KEY: catalog.to_safe_partition_value(lit(country))},
    )
    return aggregate_flights(
        arrivals_df.sparkSession.table(table_name), DEST_COL, ORIGIN_COL
    )


def recover_partitions(spark: SparkSession, table_name: str) -> DataFrame:
    """Register partition directories written by other jobs and list all partitions with row and flight totals."""
    return _partition_sizes(
        spark, table_name, catalog.recover_partitions(spark, table_name)
    )


def _partition_sizes(
    spark: SparkSession,
    table_name: str,
    partitions_df: DataFrame,
    *extra_group_cols: str,
) -> DataFrame:
    """Join a partition listing to the table's row and flight totals per partition and ``extra_group_cols``."""
    partition_cols = catalog.partition_columns(spark, table_name)
    totals_df = aggregate_flights(
        spark.table(table_name), *partition_cols, *extra_group_cols
    )
    return join_tables(
        partitions_df, totals_df, partition_cols, nulls_match=True, right_is_unique=True
    )


def flights_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights partitioned by destination and list the partitions with row and flight totals.

    Null and empty destinations share one partition, reported as null.
    """
    table_name = f"{catalog.create_scratch_database(spark, 'partitioned')}.flights"
    write_partitioned_by_destination(
        read_table(spark, data_dir, "flight_routes"), table_name
    )
    return _partition_sizes(
        spark, table_name, catalog.list_partitions(spark, table_name), DEST_COL
    ).drop(DEST_KEY)


FLIGHTS_PARTITIONED_TABLE_SQL = f"""
    SELECT nullif(dest_country_name, '') AS dest_country_name, {TOTALS_SELECT_LIST} FROM flight_routes GROUP BY ALL
"""


def total_origins_from_csv(
    spark: SparkSession, csv_dir: str, table_name: str
) -> DataFrame:
    """Create an external table over headerless route CSV files and aggregate it by origin."""
    routes_df = catalog.declare_external_csv_table(
        spark, table_name, csv_dir, ROUTE_SCHEMA
    )
    return routes_df.groupBy(ORIGIN_COL).agg(
        count("*").alias("row_count"),
        F.sum(FLIGHT_COUNT_COL).alias("total_flights"),
        count_distinct(DEST_COL).alias("destination_count"),
    )


def export_and_drop(flights_df: DataFrame, database: str, location: str) -> DataFrame:
    """Write route totals to an external table at ``location`` and to a managed copy, then drop both tables.

    Dropping the managed table deletes its files. The external files remain and are read back as the result.
    """
    spark = flights_df.sparkSession
    external_table = f"{database}.route_totals_export"
    managed_table = f"{database}.route_totals"
    normalized_df = flights_df.withColumns(
        {name: empty_as_null(col(name)) for name in (DEST_COL, ORIGIN_COL)}
    )
    totals_df = aggregate_flights(normalized_df, DEST_COL, ORIGIN_COL)
    catalog.create_external_csv_table(totals_df, external_table, location)
    catalog.create_table(spark.table(external_table), managed_table)
    catalog.drop_table(spark, managed_table)
    catalog.drop_table(spark, external_table)
    return read_exported_csv(spark, location, totals_df.schema, header=False)


def flights_export_and_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and flight totals per route, read from the files of a dropped external table."""
    database = catalog.create_scratch_database(spark, "export")
    flights_df = read_table(spark, data_dir, "flight_routes")
    exported_df = export_and_drop(
        flights_df, database, generate_scratch_path(spark, "route_totals")
    )
    catalog.drop_database(spark, database)
    return exported_df


FLIGHTS_EXPORT_AND_DROP_SQL = f"""
    SELECT nullif(dest_country_name, '') AS dest_country_name,
           nullif(origin_country_name, '') AS origin_country_name, {TOTALS_SELECT_LIST}
    FROM flight_routes GROUP BY ALL
"""


def get_totals_before_and_after_refresh(
    spark: SparkSession, table_name: str, wait_for_files: Callable[[], None]
) -> DataFrame:
    """Return a cached table's yearly totals ``before`` and ``after`` another job adds files to its directory.

    ``wait_for_files`` must block until the files are written. The table is uncached on exit.
    """
    with catalog.cached_table(spark, table_name):
        # Checkpoint each phase eagerly; a lazy result would be evaluated after the refresh.
        before_df = checkpoint(aggregate_flights(spark.table(table_name), YEAR_COL))
        wait_for_files()
        spark.catalog.refreshTable(table_name)
        after_df = checkpoint(aggregate_flights(spark.table(table_name), YEAR_COL))
    totals_by_phase = {"before": before_df, "after": after_df}
    return union_tables(
        spark,
        totals_by_phase,
        "phase",
        f"phase string, {YEAR_COL} int, {TOTALS_SCHEMA}",
    )


def create_arrivals_view(
    spark: SparkSession,
    view_name: str,
    kind: ViewKind,
    flights_table: str,
    country: str,
) -> str:
    """Create or replace a view of the flights into one country and return the name to query it by."""
    query = "SELECT * FROM IDENTIFIER(:flights) WHERE dest_country_name = :country"
    return catalog.create_view(
        spark, view_name, query, kind, flights=flights_table, country=country
    )


def hub_arrival_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights into the hub by origin through a permanent, a temporary and a global temporary view."""
    database = catalog.create_scratch_database(spark, "arrivals")
    flights_table = _create_external_flights_table(spark, data_dir, database)
    view_name = generate_unique_name("arrivals")
    create_arrivals_view(
        spark, f"{database}.{view_name}", ViewKind.STORED, flights_table, "Ostrevane"
    )
    create_arrivals_view(
        spark, f"{database}.{view_name}", ViewKind.STORED, flights_table, HUB_COUNTRY
    )
    create_arrivals_view(spark, view_name, ViewKind.SESSION, flights_table, HUB_COUNTRY)
    create_arrivals_view(spark, view_name, ViewKind.GLOBAL, flights_table, HUB_COUNTRY)

    views = {
        view: kind
        for view, kind in catalog.list_views(spark, database).items()
        if view.endswith(view_name)
    }
    totals_by_kind = {
        kind.name.lower(): aggregate_flights(spark.table(view), ORIGIN_COL)
        for view, kind in views.items()
    }
    for view in views:
        catalog.drop_view(spark, view)
    return union_tables(
        spark,
        totals_by_kind,
        "view_kind",
        f"view_kind string, {ORIGIN_COL} string, {TOTALS_SCHEMA}",
    )


HUB_ARRIVAL_VIEWS_SQL = f"""
    SELECT unnest(['stored', 'session', 'global']) AS view_kind, *
    FROM (
        SELECT origin_country_name, {TOTALS_SELECT_LIST} FROM flight_routes
        WHERE dest_country_name = 'Valdressia' GROUP BY ALL
    )
"""


def flights_database_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals of domestic and other flights, stored in same-named tables in two databases."""
    flights_df = read_table(spark, data_dir, "flight_routes")
    is_domestic = (col(DEST_COL) == col(ORIGIN_COL)).eqNullSafe(True)
    domestic_db = catalog.create_scratch_database(spark, "domestic")
    other_db = catalog.create_scratch_database(spark, "other")
    try:
        catalog.create_table(flights_df.filter(is_domestic), f"{domestic_db}.flights")
        catalog.create_table(flights_df.filter(~is_domestic), f"{other_db}.flights")
        with catalog.using_database(spark, domestic_db):
            dfs_by_role = {
                "domestic": spark.table("flights"),
                "other": spark.table(f"{other_db}.flights"),
            }
        schema = f"database_role string, {SCHEMAS['flight_routes']}"
        combined_df = union_tables(spark, dfs_by_role, "database_role", schema)
        # Materialize the totals before the tables' files are deleted.
        return checkpoint(aggregate_flights(combined_df, "database_role", YEAR_COL))
    finally:
        for database in {domestic_db, other_db}.intersection(
            catalog.list_databases(spark)
        ):
            catalog.drop_database(spark, database, with_tables=True)


FLIGHTS_DATABASE_TABLES_SQL = f"""
    SELECT if(dest_country_name = origin_country_name, 'domestic', 'other') AS database_role,
           report_year, {TOTALS_SELECT_LIST}
    FROM flight_routes GROUP BY ALL
"""


def flights_nested_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view with each route as a struct, then select both the struct and its flattened fields."""
    database = catalog.create_scratch_database(spark, "nested")
    view_name = f"{database}.nested_routes"
    catalog.create_view_if_absent(
        spark,
        view_name,
        "SELECT (dest_country_name, origin_country_name) AS country, flight_count FROM IDENTIFIER(:flights)",
        flights=_create_external_flights_table(spark, data_dir, database),
    )
    return spark.table(view_name).select("country", "country.*", FLIGHT_COUNT_COL)


FLIGHTS_NESTED_VIEW_SQL = """
    SELECT struct_pack(dest_country_name, origin_country_name) AS country,
           dest_country_name, origin_country_name, flight_count
    FROM flight_routes
"""
