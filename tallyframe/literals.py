"""Helpers for building small DataFrames and array literals from Python values."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with the given schema from a possibly empty iterable of tuples.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and can read them
    without starting a Python worker.
    """
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def constant(values: Sequence, array_type: str) -> Column:
    """Build one array literal from JSON-serializable values. ``F.lit`` would send and plan each element separately."""
    return from_json(lit(json.dumps(list(values))), array_type)
