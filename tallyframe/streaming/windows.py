"""Maintain windowed aggregates over any stream, keeping open windows in Spark's state store.

A single query emits both the updated windows and the input rows of each batch. The sink stores the updates
and the rejected rows in one write, then upserts the updates into the published table. A watermark alone
would drop late rows silently, at a point that depends on restarts, so the sink finalizes windows based on
the event times of earlier batches. Spark's watermark never passes that cutoff and only evicts state.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.columns import columns
from tallyframe.functions.dates import epoch_micros, to_micros
from tallyframe.operators.time_windows import LATEST_TIME, WindowedTotals, with_is_final
from tallyframe.storage import exists, join_path, read_text, write_text
from tallyframe.streaming import sinks
from tallyframe.streaming.files import get_data_path, start_foreach_batch

# Rejection reasons. A late row is excluded from finalized windows but still counts in its open windows.
REFUSED, LATE = "refused", "late"

_DEFINITION_FILE = "windows.json"
_BATCHES_DIR = "batches"
_WINDOWS_PER_PARTITION = 64
_VERSION_COLUMN = "_version"
_SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"


def start_windowed_totals(
    stream_df: DataFrame,
    is_accepted: Column,
    window_agg: WindowedTotals,
    output: str,
    *,
    state_partitions: int | None = None,
    keep_running: bool = False,
) -> StreamingQuery:
    """Start or resume aggregating the rows of ``stream_df`` that match ``is_accepted``; null counts as false.

    Raises an error if ``output`` was created with a different window definition or schema. Every batch
    commits all ``state_partitions``, so size them by key cardinality rather than row count. Their number is
    fixed on the first run and defaults to the session's shuffle partition count.
    """
    spark = stream_df.sparkSession
    is_accepted = is_accepted.eqNullSafe(True)
    updates_df = window_agg.aggregate(stream_df.filter(is_accepted))
    _save_or_validate_definition(
        spark,
        output,
        window_agg,
        totals=updates_df.schema.toDDL(),
        rows=stream_df.schema.toDDL(),
    )
    batches_path = join_path(output, _BATCHES_DIR)

    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        per_window = versions_df.groupBy(*columns(window_agg.keys), "window_start")
        return per_window.agg(
            max_by(struct("*"), _VERSION_COLUMN).alias("_newest")
        ).select("_newest.*")

    partition_span_micros = to_micros(window_agg.step) * _WINDOWS_PER_PARTITION
    partition = floor(epoch_micros(col("window_start")) / partition_span_micros).cast(
        "string"
    )
    sink = sinks.UpsertSink(
        get_data_path(output), partition, get_latest_versions, "runs of windows"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Coalesce to avoid one task and one output file per state store partition.
        batch_df = batch_df.coalesce(spark.sparkContext.defaultParallelism)
        if sinks.is_batch_complete(spark, batches_path, batch_id):
            # The state store commits a batch only after it is fully consumed, even on replay.
            batch_df.write.save(format="noop", mode="overwrite")
        else:
            sinks.write_batch(
                _get_updates_and_rejected_rows(
                    batch_df, window_agg, _read_published_watermark(spark, output)
                ),
                batches_path,
                batch_id,
            )
        staged_df = sinks.read_parquet_dirs(
            spark, [sinks.get_batch_dir(batches_path, batch_id)], batch_df.schema[:1]
        )
        sink.write(
            staged_df.dropna().select("totals.*", lit(batch_id).alias(_VERSION_COLUMN)),
            batch_id,
        )

    combined_df = updates_df.select(struct("*").alias("totals")).unionByName(
        stream_df.select(struct("*").alias("row"), is_accepted.alias("is_accepted")),
        allowMissingColumns=True,
    )
    # There is no per-query option for state partitions; the query reads the session config at startup.
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_CONFIG_KEY)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_CONFIG_KEY, state_partitions or original_partitions
    )
    try:
        return start_foreach_batch(
            combined_df, process_batch, output, keep_running, "update"
        )
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_CONFIG_KEY, original_partitions)


def read_windowed_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read all totals as of the last committed batch, including open windows, with an ``is_final`` flag."""
    definition = _read_definition(spark, output)
    totals_df = sinks.read_parquet_dirs(
        spark,
        sinks.list_current_partition_dirs(spark, get_data_path(output)),
        definition["totals"],
    )
    return with_is_final(totals_df, definition["wait"])


def read_rejected_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows excluded from some or all of their windows, with the reason in ``set_aside_as``."""
    schema = (
        f"row struct<{_read_definition(spark, output)['rows']}>, set_aside_as string"
    )
    batch_dirs = sinks.list_completed_batch_dirs(spark, join_path(output, _BATCHES_DIR))
    return (
        sinks.read_parquet_dirs(spark, batch_dirs, schema)
        .dropna()
        .select("row.*", "set_aside_as")
    )


def _get_updates_and_rejected_rows(
    batch_df: DataFrame, window_agg: WindowedTotals, watermark_micros: float
) -> DataFrame:
    """Return a batch's updates to open windows, along with its rejected rows."""
    is_late = (
        window_agg.first_window_end(col("row")[window_agg.time]) <= watermark_micros
    )
    reason = when(~col("is_accepted"), REFUSED).when(is_late, LATE)
    was_open = epoch_micros(col("totals.window_end")) > watermark_micros
    return batch_df.filter(was_open | reason.isNotNull()).select(
        "totals", "row", reason.alias("set_aside_as")
    )


def _read_published_watermark(spark: SparkSession, output: str) -> float:
    """Return the time, in epoch microseconds, up to which published windows are final.

    Only the latest partition is read.
    """
    definition = _read_definition(spark, output)
    partition_dirs = sinks.list_current_partition_dirs(spark, get_data_path(output))
    partition_dirs.sort(key=lambda path: int(path.rpartition("=")[2]))
    if not partition_dirs:
        return -math.inf
    latest_partition_df = sinks.read_parquet_dirs(
        spark, partition_dirs[-1:], definition["totals"]
    )
    return (
        latest_partition_df.agg(epoch_micros(F.max(LATEST_TIME))).first()[0]
        - definition["wait"]
    )


def _save_or_validate_definition(
    spark: SparkSession, output: str, window_agg: WindowedTotals, **schemas: str
) -> None:
    definition = {
        name: to_micros(getattr(window_agg, name))
        for name in ("length", "step", "wait")
    }
    definition |= {
        name: schema.replace(" NOT NULL", "") for name, schema in schemas.items()
    }
    if not exists(spark, join_path(output, _DEFINITION_FILE)):
        write_text(spark, join_path(output, _DEFINITION_FILE), json.dumps(definition))
    if (saved_definition := _read_definition(spark, output)) != definition:
        raise ValueError(
            f"{output} was begun with {saved_definition} and cannot go on with {definition}"
        )


def _read_definition(spark: SparkSession, output: str) -> dict:
    return json.loads(read_text(spark, join_path(output, _DEFINITION_FILE)))
