"""Streaming jobs for the retail CSV files.

Each ``start_`` function monitors the ``source`` directory and returns the running query. When restarted with
the same ``output``, it resumes without skipping or double-counting files. See
:mod:`tallyframe.streaming.files` for ``keep_running``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tallyframe.datasets import retail
from tallyframe.datasets.retail import (
    CUSTOMER_DAY_KEYS,
    DAILY_SPEND_SCHEMA,
    LINE_SCHEMA,
)
from tallyframe.sources.csv_files import read_csv_stream
from tallyframe.storage import join_path
from tallyframe.streaming import sinks
from tallyframe.streaming.files import (
    get_data_path,
    create_file_stream_reader,
    start_file_stream,
)
from tallyframe.streaming.sinks import AppendSink, AggregateSink, UpsertSink
from tallyframe.streaming.windows import start_windowed_totals

LIVE_SPEND_VIEW = "live_spend"

_UPSERTED_SCHEMA = f"{DAILY_SPEND_SCHEMA}, line_count bigint, last_file_date date"


def _start_retail_line_stream(
    spark: SparkSession,
    source: str,
    process_batch: Callable,
    output: str,
    keep_running: bool,
) -> StreamingQuery:
    return start_file_stream(
        spark,
        source,
        retail.read_line_files,
        LINE_SCHEMA,
        process_batch,
        output,
        keep_running,
    )


def start_archive(
    spark: SparkSession, source: str, output: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Append every incoming invoice line to a Parquet table exactly once."""
    return _start_retail_line_stream(
        spark,
        source,
        AppendSink(get_data_path(output), LINE_SCHEMA).write,
        output,
        keep_running,
    )


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the invoice lines committed by :func:`start_archive`, ignoring files from failed attempts."""
    return AppendSink(get_data_path(output), LINE_SCHEMA).read(spark)


def start_live_spend(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    view: str = LIVE_SPEND_VIEW,
    keep_running: bool = False,
) -> StreamingQuery:
    """Maintain a temporary view of spend per customer and day, accepting arbitrarily late data.

    With unbounded lateness, a streaming aggregation would keep every customer-day in state forever. Sums
    are mergeable, so each file's partial aggregates are written to an ``AggregateSink`` instead and merged
    by the view. The view stays fast after thousands of files, and new files never affect a running query.
    """
    sink = _create_live_spend_sink(output)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        sink.write(retail.aggregate_daily_spend(lines_df), batch_id)
        sink.read(spark, batch_id + 1).createOrReplaceTempView(view)

    sink.read(spark).createOrReplaceTempView(view)
    return _start_retail_line_stream(spark, source, process_batch, output, keep_running)


def read_live_spend(spark: SparkSession, output: str) -> DataFrame:
    """Read the result of :func:`start_live_spend` as of its last completed batch, from any session."""
    return _create_live_spend_sink(output).read(spark)


def _create_live_spend_sink(output: str) -> AggregateSink:
    return AggregateSink(get_data_path(output), DAILY_SPEND_SCHEMA, _aggregate_spend)


def _aggregate_spend(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CUSTOMER_DAY_KEYS).agg(F.sum("total_cost").alias("total_cost"))


def start_spend_upsert(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    customer_buckets: int = 4,
    keep_running: bool = False,
) -> StreamingQuery:
    """Upsert spend into a durable table with exactly one row per customer and day.

    The table is partitioned by week and customer hash bucket, so a late line rewrites only one bucket of
    its week. Choose ``customer_buckets`` so that each partition produces one reasonably sized file.
    """
    week = floor(unix_date("invoice_day") / 7)
    partition = concat_ws(
        "-", lit("week"), week, pmod(xxhash64("customer_id"), lit(customer_buckets))
    )
    sink = UpsertSink(
        get_data_path(output),
        partition,
        _merge_spend,
        f"week and {customer_buckets} customer buckets",
    )

    def upsert_batch(lines_df: DataFrame, batch_id: int) -> None:
        extra_aggs = count("*").alias("line_count"), F.max("file_date").alias(
            "last_file_date"
        )
        sink.write(retail.aggregate_daily_spend(lines_df, *extra_aggs), batch_id)

    return _start_retail_line_stream(spark, source, upsert_batch, output, keep_running)


def read_upserted_spend(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_spend_upsert` as of its last committed batch."""
    spend_df = sinks.read_parquet_dirs(
        spark,
        sinks.list_current_partition_dirs(spark, get_data_path(output)),
        _UPSERTED_SCHEMA,
    )
    return spend_df.select(
        *CUSTOMER_DAY_KEYS, "line_count", "total_cost", "last_file_date"
    )


def _merge_spend(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CUSTOMER_DAY_KEYS).agg(
        F.sum("total_cost").alias("total_cost"),
        F.sum("line_count").alias("line_count"),
        F.max("last_file_date").alias("last_file_date"),
    )


def start_closed_days(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    wait_days: int = 7,
    keep_running: bool = False,
) -> StreamingQuery:
    """Wait for late data, then emit each day's final spend once and evict the day from state.

    A line is accepted if it arrives 0 to ``wait_days`` days after its sale and its day is still open. All
    others go to a rejected-lines sink, so every line is accounted for even if files arrive out of order; a
    watermark would drop such lines silently. A day closes once an accepted line has an invoice date more
    than ``wait_days`` days later.
    """
    state_path = join_path(output, "running")
    epoch_day = unix_date("invoice_day")

    def read_state(batch_id: int) -> tuple[DataFrame, float]:
        """Return the running totals after a batch and the first day still open, in days since the epoch."""
        # Alternate between two directories so that a replayed batch can still read the previous state.
        state_dirs = (
            [sinks.get_batch_dir(state_path, batch_id % 2)] if batch_id >= 0 else []
        )
        totals_df = sinks.read_parquet_dirs(spark, state_dirs, DAILY_SPEND_SCHEMA)
        latest_day = totals_df.agg(F.max(epoch_day)).first()[0]
        return totals_df, (
            float("-inf") if latest_day is None else latest_day - wait_days
        )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        previous_df, first_open_day = read_state(batch_id - 1)
        is_open = unix_date(retail.invoice_day()) >= first_open_day
        is_accepted = (
            retail.is_within_allowed_lateness(wait_days) & is_open
        ).eqNullSafe(True)
        merged_df = _aggregate_spend(
            previous_df.filter(epoch_day >= first_open_day).union(
                retail.aggregate_daily_spend(lines_df.filter(is_accepted))
            )
        )
        sinks.write_batch(merged_df, state_path, batch_id % 2)
        totals_df, first_open_day = read_state(batch_id)
        _create_rejected_lines_sink(output).write(
            lines_df.filter(~is_accepted), batch_id
        )
        _create_closed_days_sink(output).write(
            totals_df.filter(epoch_day < first_open_day), batch_id
        )

    return _start_retail_line_stream(spark, source, process_batch, output, keep_running)


def read_closed_days(spark: SparkSession, output: str) -> DataFrame:
    """Read the final spend for the days closed by :func:`start_closed_days`."""
    return _create_closed_days_sink(output).read(spark)


def read_rejected_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines :func:`start_closed_days` rejected: undated, too late, too early or for a closed day."""
    return _create_rejected_lines_sink(output).read(spark)


def _create_closed_days_sink(output: str) -> AppendSink:
    return AppendSink(get_data_path(output), DAILY_SPEND_SCHEMA)


def _create_rejected_lines_sink(output: str) -> AppendSink:
    return AppendSink(join_path(output, "set_aside"), LINE_SCHEMA)


def start_sliding_sales(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window_hours: float = 24,
    step_hours: float = 6,
    wait_days: int = 7,
    file_format: str = "csv",
    line_breaks: bool = False,
    state_partitions: int = 4,
    keep_running: bool = False,
) -> StreamingQuery:
    """Maintain sales per country over sliding windows, evicting finalized windows from state.

    Lines that do not arrive 0 to ``wait_days`` days after their sale are rejected. Read the totals and the
    rejected lines with :mod:`tallyframe.streaming.windows`. Input files are ``parquet``, or ``csv`` with
    identical headers. Set ``line_breaks`` for multiline CSV fields; each file is then parsed by one task.
    """
    if file_format == "csv":
        lines_df = read_csv_stream(
            spark,
            create_file_stream_reader(spark),
            source,
            LINE_SCHEMA,
            retail.title_key,
            line_breaks,
        )
    else:
        lines_df = create_file_stream_reader(spark).load(
            source, file_format, LINE_SCHEMA
        )
    window_agg = retail.build_sales_window_aggregation(
        window_hours, step_hours, wait_days
    )
    is_on_time = retail.is_within_allowed_lateness(wait_days)
    return start_windowed_totals(
        lines_df,
        is_on_time,
        window_agg,
        output,
        state_partitions=state_partitions,
        keep_running=keep_running,
    )
