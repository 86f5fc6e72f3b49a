"""Schemas and readers for tables in a data directory, each a Parquet file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.columnar import read_parquet_with_row_ids
from tallyframe.storage import join_path, list_directory

# Explicit schemas avoid the Spark job needed for schema inference. The five TPC-H tables list only the
# columns in use.
SCHEMAS = {
    "student_scores": (
        "gender string, race_ethnicity string, parental_education string, lunch string, "
        "test_preparation string, math_score string, reading_score string, writing_score string"
    ),
    "retail_lines": (
        "invoice_no bigint, stock_code string, description string, quantity int, invoice_date timestamp_ntz, "
        "unit_price double, customer_id bigint, country string, file_date date"
    ),
    "flight_routes": (
        "report_id bigint, report_year int, dest_country_name string, origin_country_name string, "
        "flight_count bigint"
    ),
    "flight_csv_lines": "file_name string, line_no bigint, line_text string",
    "flight_json_lines": "file_name string, line_no bigint, line_text string",
    "people": "person_id bigint, person_name string, graduate_program bigint, status_codes array<bigint>",
    "graduate_programs": "program_id bigint, degree string, department string, school string",
    "member_statuses": "status_code bigint, status_name string",
    "professors": "user_id bigint, department string, first_name string",
    "departments": "department string, created_date date",
    "lineitem": (
        "l_orderkey bigint, l_quantity double, l_returnflag string, l_linestatus string, l_partkey bigint, "
        "l_suppkey bigint, l_linenumber int, l_shipdate timestamp_ntz"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderpriority string, "
        "o_orderdate timestamp_ntz"
    ),
    "customer": "c_custkey bigint, c_mktsegment string, c_nationkey int",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int",
    "supplier": "s_suppkey bigint, s_nationkey int",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *, row_ids: bool = False
) -> DataFrame:
    """Read a table with its declared schema. With ``row_ids``, add the stable row id that sampling requires."""
    if row_ids:
        return read_parquet_with_row_ids(
            spark, get_table_path(data_dir, table_name), SCHEMAS[table_name]
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each table in ``data_dir`` as a temporary view of the same name, with all its columns."""
    for entry in list_directory(spark, data_dir):
        table_name, _, extension = entry.rpartition(".")
        if extension == "parquet" and table_name.isidentifier():
            spark.read.parquet(
                get_table_path(data_dir, table_name)
            ).createOrReplaceTempView(table_name)
