"""Ingestion of the raw flight summaries in ``flight_csv_lines`` and ``flight_json_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.datasets.tables import read_table
from tallyframe.jobs import ingest
from tallyframe.storage import generate_scratch_path


def flight_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV lines and return each line's parse status and typed values."""
    lines = read_table(spark, data_dir, "flight_csv_lines")
    return ingest.ingest_csv_lines(lines, generate_scratch_path(spark, "csv_load"))


FLIGHT_CSV_INGEST_SQL = """
    WITH matched AS (
        SELECT *, '("(?:[^"]|"")*"|[^",]*)' AS field, concat_ws(',', field, field, field) AS shape
        FROM flight_csv_lines WHERE line_text NOT IN ('', 'DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count')
    ), split AS (
        SELECT *, [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
                   FOR raw IN [regexp_extract(line_text, '^' || shape || '$', 1),
                               regexp_extract(line_text, '^' || shape || '$', 2),
                               regexp_extract(line_text, '^' || shape || '$', 3)]] AS texts
        FROM matched
    )
    SELECT file_name, line_no,
           CASE WHEN NOT regexp_full_match(line_text, shape) THEN 'bad_shape'
                WHEN NOT regexp_full_match(texts[3], '-?[0-9]{1,18}') THEN 'bad_count'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN texts[1] END AS dest_country_name,
           CASE WHEN status = 'ok' THEN texts[2] END AS origin_country_name,
           CASE WHEN status = 'ok' THEN texts[3]::BIGINT END AS flight_count
    FROM split
"""


def flight_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw JSON lines using the declared schema and return each line's parse status and values."""
    lines = read_table(spark, data_dir, "flight_json_lines")
    return ingest.ingest_json_lines(lines, generate_scratch_path(spark, "json_load"))


def flight_json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each top-level JSON field and count the lines where it is populated."""
    return ingest.infer_json_schema(read_table(spark, data_dir, "flight_json_lines"))
