"""Jobs that ingest raw flight summaries line by line, quarantining invalid records instead of failing.

The input is a DataFrame of ``file_name``, ``line_no`` and ``line_text``, as returned by ``read_numbered_lines``.
Each record is assigned a ``status`` and written in a single pass, partitioned by that column: ``status=ok``
holds the typed records, and the other partitions keep the original text of the rejected lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    get,
    inline_outer,
    isnotnull,
    isnull,
    trim,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyframe.datasets.flights import (
    DEST_COL,
    SOURCE_FIELD_NAMES,
    FLIGHT_COUNT_COL,
    ORIGIN_COL,
    ROUTE_COLUMNS,
)
from tallyframe.functions import json_objects
from tallyframe.functions.columns import all_of
from tallyframe.functions.text import split_csv_fields, unquote_csv_field
from tallyframe.operators.sizing import repartition_if_small

STATUS_OK = "ok"
LINE_KEYS = ("file_name", "line_no")
CSV_HEADER = ",".join(SOURCE_FIELD_NAMES.values())

# Spark's readers ignore ``nullable=False``, so JSON ingestion enforces it. CSV records may omit the count.
SUMMARY_SCHEMA = StructType(
    [
        StructField(DEST_COL, StringType()),
        StructField(ORIGIN_COL, StringType()),
        StructField(
            FLIGHT_COUNT_COL,
            LongType(),
            nullable=False,
            metadata={"unit": "flights per year"},
        ),
    ]
)

_OUTCOME_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        *SUMMARY_SCHEMA,
        StructField("line_text", StringType()),
        StructField("status", StringType()),
    ]
)

_JSON_READERS = {
    StringType(): json_objects.as_text,
    LongType(): json_objects.as_integer,
}


def ingest_csv_lines(lines: DataFrame, output: str) -> DataFrame:
    """Ingest raw CSV lines, skipping empty lines and header rows at any position.

    The status is ``bad_shape`` unless the line has exactly three well-formed fields, and ``bad_count`` if the
    third is neither empty nor an integer of up to 18 digits. Returns the result of :func:`read_outcomes`.
    """
    records = repartition_if_small(lines.filter(~col("line_text").isin("", CSV_HEADER)))
    split_df = records.withColumn(
        "fields", split_csv_fields(col("line_text"), len(ROUTE_COLUMNS))
    )
    parsed_df = split_df.withColumns(
        {
            name: unquote_csv_field(get("fields", i))
            for i, name in enumerate(ROUTE_COLUMNS)
        }
    )
    status = (
        when(isnull("fields"), "bad_shape")
        .when(~col(FLIGHT_COUNT_COL).rlike(r"\A-?[0-9]{1,18}\z"), "bad_count")
        .otherwise(STATUS_OK)
    )
    return _write_outcomes(parsed_df, status, output)


def ingest_json_lines(lines: DataFrame, output: str) -> DataFrame:
    """Ingest raw JSON lines using ``SUMMARY_SCHEMA``, skipping blank lines and ignoring extra fields.

    The status is ``malformed`` unless the line is exactly one valid JSON object, ``bad_type`` if a declared
    field has the wrong type, and ``no_count`` if the required count is null. Returns the result of
    :func:`read_outcomes`.
    """
    records = repartition_if_small(lines.filter(trim("line_text") != ""))
    parsed_df = json_objects.with_json_members(records, col("line_text"), "members")
    raw_values = {
        name: json_objects.get_member(col("members"), field)
        for name, field in SOURCE_FIELD_NAMES.items()
    }
    typed_df = parsed_df.withColumns(
        {f.name: _JSON_READERS[f.dataType](raw_values[f.name]) for f in SUMMARY_SCHEMA}
    )
    has_valid_types = all_of(
        raw_values[f.name].isNull() | isnotnull(f.name) for f in SUMMARY_SCHEMA
    )
    has_required_fields = all_of(
        isnotnull(f.name) for f in SUMMARY_SCHEMA if not f.nullable
    )
    status = (
        when(isnull("members"), "malformed")
        .when(~has_valid_types, "bad_type")
        .when(~has_required_fields, "no_count")
        .otherwise(STATUS_OK)
    )
    return _write_outcomes(typed_df, status, output)


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Return the name, inferred type and non-null count of each top-level field in raw JSON lines.

    Lines that are not exactly one valid JSON object are ignored. A mix of integers and other numbers widens
    to ``double``; other mixed types and all-null fields fall back to ``string``.
    """
    parsed_df = json_objects.with_json_members(
        repartition_if_small(lines), col("line_text"), "members"
    )
    # With plain ``inline``, Spark may add a filter for empty arrays that would parse each line again.
    entries = parsed_df.select(
        inline_outer(json_objects.get_member_entries(col("members")))
    )
    value_type = json_objects.infer_value_type(col("value")).alias("type")
    type_counts = entries.filter(isnotnull("key")).groupBy("key", value_type).count()
    data_type = (
        when(count("type") == 1, F.max("type"))
        .when(bool_and(col("type").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return type_counts.groupBy(
        json_objects.as_text(col("key")).alias("field_name")
    ).agg(
        data_type.alias("data_type"),
        F.sum(when(isnotnull("type"), col("count")).otherwise(0)).alias("filled_lines"),
    )


def read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read all ingested records with their ``status``. Typed values are null unless the status is ``ok``."""
    return _read_outcome_table(spark, path).select(*LINE_KEYS, "status", *ROUTE_COLUMNS)


def read_valid_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed records that passed validation."""
    return (
        _read_outcome_table(spark, path)
        .filter(col("status") == STATUS_OK)
        .select(*LINE_KEYS, *ROUTE_COLUMNS)
    )


def read_rejected_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejected records with their rejection reason and original text."""
    return (
        _read_outcome_table(spark, path)
        .filter(col("status") != STATUS_OK)
        .select(*LINE_KEYS, "status", "line_text")
    )


def _write_outcomes(parsed_df: DataFrame, status: Column, path: str) -> DataFrame:
    is_ok = col("status") == STATUS_OK
    typed_columns = [
        when(is_ok, col(field.name).cast(field.dataType)).alias(
            field.name, metadata=field.metadata
        )
        for field in SUMMARY_SCHEMA
    ]
    rejected_text = when(~is_ok, col("line_text")).alias("line_text")
    outcomes = parsed_df.withColumn("status", status).select(
        *LINE_KEYS, *typed_columns, rejected_text, "status"
    )
    outcomes.write.partitionBy("status").parquet(path)
    return read_outcomes(parsed_df.sparkSession, path)


def _read_outcome_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_OUTCOME_SCHEMA).parquet(path)
