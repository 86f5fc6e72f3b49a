"""Jobs that aggregate, load, archive and backfill retail invoice lines."""

import datetime
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnan, isnull, lit

from tallyframe.datasets import retail
from tallyframe.functions.dates import month_label
from tallyframe.literals import create_literal_df
from tallyframe.sources.catalog import create_table
from tallyframe.sources.columnar import overwrite_partitions, write_partitioned

logger = logging.getLogger(__name__)

DEFAULT_ROWS_PER_FILE = 5_000_000


def total_spend(
    spark: SparkSession, source: str, *, window: str = "1 day"
) -> DataFrame:
    """Read a directory of retail CSV files and aggregate spend per customer and time window."""
    return retail.aggregate_spend_by_window(
        retail.read_line_files(spark, source), window
    )


def load_with_audit(lines: DataFrame, table: str) -> DataFrame:
    """Load all invoice lines into a new table and return a single row of data quality metrics.

    The metrics are collected by the write tasks, so the input is scanned only once. Spark counts only each
    write task's successful attempt, so retries do not inflate them.
    """
    quality_checks = {
        "no_customer": isnull("customer_id"),
        "no_date": isnull("invoice_date"),
        "no_price": isnull("unit_price") | isnan("unit_price"),
        "return_lines": col("quantity") < 0,
        "late_lines": col("file_date") > retail.invoice_day(),
    }
    metrics = {
        "line_count": F.count("*"),
        **{name: count_if(condition) for name, condition in quality_checks.items()},
    }
    observation = Observation()
    create_table(
        lines.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        table,
    )
    metric_values = observation.get
    schema = ", ".join(f"{name} bigint" for name in metrics)
    return create_literal_df(
        lines.sparkSession, [[metric_values[name] for name in metrics]], schema
    )


def load_deduplicated_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write deduplicated invoice lines with counts of the removed duplicates, and return the written table."""
    return _stored(retail.unique_lines(lines), output)


def publish_best_sellers(
    lines: DataFrame, output: str, *, count: int = 10
) -> DataFrame:
    """Write the best-selling products for each day and return the written table."""
    return _stored(retail.best_sellers(lines, count), output)


def _stored(df: DataFrame, output: str) -> DataFrame:
    df.write.parquet(output)
    return df.sparkSession.read.schema(df.schema).parquet(output)


def archive_lines(
    lines: DataFrame, output: str, *, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Write gzip-compressed Parquet files of at most ``rows_per_file`` rows each, and return the archived data."""
    if rows_per_file < 1:
        raise ValueError(f"rows_per_file must be at least 1, not {rows_per_file}")
    lines.write.option("maxRecordsPerFile", rows_per_file).parquet(
        output, compression="gzip"
    )
    return lines.sparkSession.read.schema(lines.schema).parquet(output)


def write_monthly_partitions(lines: DataFrame, output: str) -> None:
    """Write invoice lines partitioned by invoice month, with a separate partition for undated lines."""
    with_month_df = lines.withColumn("invoice_month", month_label(col("invoice_date")))
    write_partitioned(with_month_df, output, ["invoice_month"])


def read_month_partition(spark: SparkSession, path: str, month: str) -> DataFrame:
    """Read the invoice lines for one month, such as ``2011-07``. Partition pruning skips all other months."""
    lines = spark.read.schema(f"{retail.LINE_SCHEMA}, invoice_month string").parquet(
        path
    )
    return lines.filter(col("invoice_month") == month)


def build_spend_table(lines: DataFrame, output: str) -> None:
    """Write a new table of spend per customer and day, partitioned by day."""
    write_partitioned(
        retail.aggregate_daily_spend(lines).withColumn("rebuilt", lit(False)),
        output,
        ["invoice_day"],
    )


def get_lines_for_affected_days(
    lines: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return all lines for the invoice days that have at least one line with a ``file_date`` in the inclusive range.

    If the input was written by :func:`write_monthly_partitions`, only the partitions containing those days
    are scanned in full.
    """
    lines_in_range = retail.filter_dated_lines(lines).filter(
        col("file_date").between(start_date, end_date)
    )
    # Safe to broadcast: there is at most one row per calendar day, regardless of input size.
    affected_days = broadcast(
        lines_in_range.select(retail.invoice_day().alias("touched_day")).distinct()
    )
    join_condition = retail.invoice_day() == col("touched_day")
    if "invoice_month" in lines.columns:
        join_condition &= col("invoice_month") == month_label(col("touched_day"))
    return lines.join(affected_days, join_condition, "left_semi")


def backfill_spend_table(
    lines: DataFrame,
    output: str,
    *,
    first_missed: datetime.date,
    last_missed: datetime.date,
) -> None:
    """Backfill a spend table in one run, overwriting only the daily partitions affected by missed files.

    ``lines`` must contain all invoice lines, including the missed ones: those with a ``file_date`` in the
    inclusive range. Late-arriving lines can affect earlier days too. Partitions are recomputed from ``lines``,
    never from the existing table, so the job is idempotent and safe to rerun after a partial failure.
    """
    affected_lines = get_lines_for_affected_days(lines, first_missed, last_missed)
    rebuilt_df = retail.aggregate_daily_spend(affected_lines).withColumn(
        "rebuilt", lit(True)
    )
    overwrite_partitions(rebuilt_df, output, ["invoice_day"])
    logger.info(
        "caught up %s for the files of %s to %s", output, first_missed, last_missed
    )


def read_spend_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a spend table. ``rebuilt`` is true for days written by a backfill rather than the initial build."""
    spend_df = spark.read.schema(
        f"{retail.DAILY_SPEND_SCHEMA}, rebuilt boolean"
    ).parquet(path)
    return spend_df.select(*retail.CUSTOMER_DAY_KEYS, "total_cost", "rebuilt")
