"""Jobs that read carriers' flight summaries from clean CSV or JSON Lines files.

For raw files that may contain malformed records, see :mod:`tallyframe.jobs.ingest`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from tallyframe.datasets.flights import (
    DEST_COL,
    SOURCE_FIELD_NAMES,
    ORIGIN_COL,
    ROUTE_SCHEMA,
    rank_destinations_in_sql,
)
from tallyframe.literals import to_struct_type
from tallyframe.sources.csv_files import read_csv_with_inferred_schema

DEFAULT_VIEW = "flight_summaries"


def read_csv_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV summaries with a header, inferring types but always reading origin and destination as strings."""
    type_overrides = {
        SOURCE_FIELD_NAMES[name]: StringType() for name in (DEST_COL, ORIGIN_COL)
    }
    return _to_route_schema(
        read_csv_with_inferred_schema(spark, source, type_overrides)
    )


def read_json_summaries(
    spark: SparkSession, source: str, *, infer: bool = False
) -> DataFrame:
    """Read JSON Lines summaries with the declared schema, or infer the schema in an extra pass if ``infer`` is set."""
    source_schema = StructType(
        [
            StructField(SOURCE_FIELD_NAMES[f.name], f.dataType)
            for f in to_struct_type(ROUTE_SCHEMA)
        ]
    )
    return _to_route_schema(
        spark.read.json(
            source, schema=None if infer else source_schema, mode="FAILFAST"
        )
    )


def report_top_destinations(
    spark: SparkSession, source: str, *, count: int = 5, view: str = DEFAULT_VIEW
) -> DataFrame:
    """Register CSV summaries as a temporary view and return the top destinations by flight count."""
    read_csv_summaries(spark, source).createOrReplaceTempView(view)
    return rank_destinations_in_sql(spark, view, count)


def _to_route_schema(summaries: DataFrame) -> DataFrame:
    """Conform to ``ROUTE_SCHEMA``, since inference picks narrower types for small counts and omits all-null fields."""
    source_columns = {
        name: col(field)
        for name, field in SOURCE_FIELD_NAMES.items()
        if field in summaries.columns
    }
    return summaries.select(
        *[
            source_columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in to_struct_type(ROUTE_SCHEMA)
        ]
    )
