"""Archive incoming CSV files whose schema is not known in advance."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyframe.sources.csv_files import infer_schema, read_csv_by_title
from tallyframe.storage import exists, join_path, read_text, write_text
from tallyframe.streaming.files import get_data_path, start_file_stream
from tallyframe.streaming.sinks import AppendSink

logger = logging.getLogger(__name__)

SCHEMA_FILE = "schema.json"


def start_archive_by_header(
    spark: SparkSession, source: str, output: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Infer the CSV schema, then append each incoming file to a Parquet table.

    The schema is inferred on the first run from all existing files, then logged and saved next to the
    table. Each file's columns are matched by its own header. A file with different column names fails the
    job with an error that identifies the file.
    """
    if not exists(spark, join_path(output, SCHEMA_FILE)):
        write_text(
            spark, join_path(output, SCHEMA_FILE), infer_schema(spark, source).json()
        )
    sink = _create_archive_sink(spark, output)
    logger.info(
        "the files in %s have the schema %s", source, sink.schema.simpleString()
    )
    return start_file_stream(
        spark, source, read_csv_by_title, sink.schema, sink.write, output, keep_running
    )


def read_archive_by_header(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows committed by :func:`start_archive_by_header`, using the inferred schema."""
    return _create_archive_sink(spark, output).read(spark)


def _create_archive_sink(spark: SparkSession, output: str) -> AppendSink:
    schema = StructType.fromJson(
        json.loads(read_text(spark, join_path(output, SCHEMA_FILE)))
    )
    return AppendSink(get_data_path(output), schema)
