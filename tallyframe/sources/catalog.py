"""Manage databases, tables, partitions and views in the session catalog. Hive support is not required.

Names may be qualified (``database.table``). They are passed to SQL as bound parameters, never interpolated.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    replace,
    sha2,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tallyframe.functions.columns import columns
from tallyframe.literals import to_struct_type
from tallyframe.operators.joins import join_tables
from tallyframe.sources.columnar import rebalance_for_write
from tallyframe.sources.csv_files import create_csv_writer, build_table_options
from tallyframe.storage import (
    resolve_absolute_path,
    require_paths_absent,
    generate_scratch_path,
    generate_unique_name,
)

# Spark's partition directory name for null and empty values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DIGEST_PREFIX = "sha256-"
# Escaping can triple a value's length, and directory names are limited to 255 bytes including the column name.
_MAX_PARTITION_VALUE_BYTES = 64


class ViewKind(Enum):
    """The scope of a view. Values are the SQL keywords used to create it."""

    STORED = "VIEW"
    SESSION = "TEMPORARY VIEW"
    GLOBAL = "GLOBAL TEMPORARY VIEW"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database that stores its managed tables under ``location``."""
    parameters = {"name": name, "location": resolve_absolute_path(spark, location)}
    spark.sql("CREATE DATABASE IDENTIFIER(:name) LOCATION :location", parameters)


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database in the shared scratch directory and return its name."""
    name = generate_unique_name(label)
    create_database(spark, name, generate_scratch_path(spark, label))
    return name


def list_databases(spark: SparkSession) -> list[str]:
    """Return the names of all databases."""
    return [row.namespace for row in spark.sql("SHOW DATABASES").collect()]


def drop_database(spark: SparkSession, name: str, *, with_tables: bool = False) -> None:
    """Drop a database if it exists. Fails if it contains tables, unless ``with_tables`` is set."""
    drop_mode = "CASCADE" if with_tables else "RESTRICT"
    spark.sql(f"DROP DATABASE IF EXISTS IDENTIFIER(:name) {drop_mode}", {"name": name})


@contextmanager
def using_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the current database and restore the previous one on exit."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def create_table(
    rows: DataFrame,
    name: str,
    *,
    partition_by: Sequence[str] = (),
    if_absent: bool = False,
) -> None:
    """Save a DataFrame as a managed Parquet table. With ``if_absent``, do nothing if the table exists."""
    rebalance_for_write(rows, partition_by).write.saveAsTable(
        name,
        "parquet",
        "ignore" if if_absent else "errorifexists",
        list(partition_by) or None,
    )


def create_external_csv_table(rows: DataFrame, name: str, location: str) -> None:
    """Write a DataFrame as headerless CSV to a new directory and register it as an external table."""
    path = resolve_absolute_path(rows.sparkSession, location)
    require_paths_absent(rows.sparkSession, path)
    create_csv_writer(rows, header=False).option("path", path).saveAsTable(name)


def declare_external_csv_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType | str,
    *,
    line_breaks: bool = False,
) -> DataFrame:
    """Register an external table over existing headerless CSV files. Empty fields are read as null.

    Multiline parsing is enabled if an existing file has a multiline field, or if ``line_breaks`` is set to
    allow them in future files. Each file is then read by a single task. Pick up new files with
    :func:`refresh_external_csv_table`.
    """
    path = resolve_absolute_path(spark, location)
    struct_type = to_struct_type(schema)
    options = build_table_options(spark, path, struct_type, line_breaks)
    return spark.catalog.createTable(name, path, "csv", struct_type, **options)


def refresh_external_csv_table(spark: SparkSession, name: str) -> None:
    """Refresh a table created by :func:`declare_external_csv_table` to pick up new files.

    Switches the table to multiline parsing if the new files introduce multiline fields. Raises an error if
    the table would parse the files incorrectly.
    """
    metadata = _get_table_metadata(spark, name)
    was_multiline = metadata["storage_properties"]["multiLine"] == "true"
    options = build_table_options(
        spark, metadata["location"], spark.table(name).schema, was_multiline
    )
    if options["multiLine"] == "true":
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET SERDEPROPERTIES ('multiLine' = 'true')",
            {"name": name},
        )
    spark.catalog.refreshTable(name)


def append_rows(
    rows: DataFrame, name: str, partition: Mapping[str, object] | None = None
) -> None:
    """Append rows to a table, matching columns by name.

    With ``partition``, all rows go to that static partition and must not include its partition columns.
    """
    spark = rows.sparkSession
    if partition:
        rows = rows.select(
            "*", *[lit(value).alias(key) for key, value in partition.items()]
        )
    else:
        rows = rebalance_for_write(rows, partition_columns(spark, name))
    with temporary_view(rows) as source_view:
        spark.sql(
            "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM IDENTIFIER(:source)",
            {"name": name, "source": source_view},
        )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists. Data files are deleted for managed tables and kept for external tables."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a mapping of column name to data type, in column order."""
    return dict(spark.table(name).dtypes)


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the directory that contains a table's data files."""
    return _get_table_metadata(spark, name)["location"]


@contextmanager
def cached_table(spark: SparkSession, name: str) -> Iterator[None]:
    """Cache a table and uncache it on exit. Use ``spark.catalog.refreshTable`` to refresh the cache."""
    spark.catalog.cacheTable(name)
    try:
        yield
    finally:
        spark.catalog.uncacheTable(name)


def to_safe_partition_value(value: Column) -> Column:
    """Return the string if it is safe as a partition directory name, otherwise its SHA-256 digest.

    Distinct strings map to distinct partition values, except that null and the empty string both map to null.
    """
    is_reserved = (value == _NULL_PARTITION) | value.startswith(_DIGEST_PREFIX)
    is_safe = (
        (octet_length(value) <= _MAX_PARTITION_VALUE_BYTES)
        & ~value.contains("\0")
        & ~is_reserved
    )
    return when(
        value != "",
        when(is_safe, value).otherwise(concat(lit(_DIGEST_PREFIX), sha2(value, 256))),
    )


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return the names of a table's partition columns."""
    return _get_table_metadata(spark, name).get("partition_columns", [])


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return a snapshot of the partitions registered in the catalog, as typed, unescaped values."""
    partitions_df = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": name})
    column_types = describe_table(spark, name)
    partition_exprs = []
    for position, col_name in enumerate(partition_columns(spark, name)):
        escaped = substring_index(split("partition", "/")[position], "=", -1)
        # Directory names are percent-encoded, but unlike in URLs a plus sign is literal.
        decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
        partition_exprs.append(
            when(escaped != _NULL_PARTITION, decoded)
            .cast(column_types[col_name])
            .alias(col_name)
        )
    return partitions_df.select(*partition_exprs)


def recover_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Register externally written partition directories without reading or moving data.

    Returns all partitions, with ``recovered`` set to true for the newly registered ones.
    """
    existing_df = list_partitions(spark, name)
    spark.catalog.recoverPartitions(name)
    joined_df = join_tables(
        list_partitions(spark, name),
        existing_df,
        existing_df.columns,
        "left",
        nulls_match=True,
        indicator="_listed",
    )
    return joined_df.select(
        *columns(existing_df.columns),
        (col("_listed") == "left_only").alias("recovered"),
    )


def create_view(
    spark: SparkSession,
    name: str,
    query: str,
    kind: ViewKind = ViewKind.STORED,
    **parameters: object,
) -> str:
    """Create or replace a view from a SQL query with named ``parameters``. Returns its queryable name."""
    spark.sql(
        f"CREATE OR REPLACE {kind.value} IDENTIFIER(:_view) AS {query}",
        {"_view": name, **parameters},
    )
    return (
        f"{_get_global_temp_database(spark)}.{name}"
        if kind is ViewKind.GLOBAL
        else name
    )


def create_view_if_absent(
    spark: SparkSession, name: str, query: str, **parameters: object
) -> None:
    """Create a persistent view if it does not already exist."""
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS IDENTIFIER(:_view) AS {query}",
        {"_view": name, **parameters},
    )


def list_views(spark: SparkSession, database: str) -> dict[str, ViewKind]:
    """Return the persistent views in ``database`` and all temporary views, keyed by queryable name."""
    views = {}
    for namespace in (database, _get_global_temp_database(spark)):
        for view in spark.sql(
            "SHOW VIEWS IN IDENTIFIER(:name)", {"name": namespace}
        ).collect():
            if view.namespace:
                kind = ViewKind.GLOBAL if view.isTemporary else ViewKind.STORED
                views[f"{view.namespace}.{view.viewName}"] = kind
            else:
                views[view.viewName] = ViewKind.SESSION
    return views


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a view of any kind if it exists. DataFrames already created from it remain valid."""
    spark.sql("DROP VIEW IF EXISTS IDENTIFIER(:name)", {"name": name})


@contextmanager
def temporary_view(rows: DataFrame) -> Iterator[str]:
    """Register a DataFrame as a uniquely named temporary view, yield the name and drop the view on exit."""
    name = generate_unique_name("rows")
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


def _get_table_metadata(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )


def _get_global_temp_database(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.globalTempDatabase")
