"""Stream CSV files from a directory, one file per micro-batch.

The stream itself contains only file paths. Each file is loaded with the batch reader, so it is split across
tasks, has its columns matched by its own header, and produces the same rows as in a batch job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tallyframe.literals import create_literal_df
from tallyframe.sources.csv_records import escape_glob
from tallyframe.storage import join_path

Reader = Callable[[SparkSession, str, StructType | str], DataFrame]

# By default Spark silently skips files modified over a week before the newest one, e.g. restored files.
_UNLIMITED_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def get_data_path(output: str) -> str:
    """Return the path of a streaming job's result data under its ``output`` directory."""
    return join_path(output, "data")


def start_file_stream(
    spark: SparkSession,
    source: str,
    read_file: Reader,
    schema: StructType | str,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    keep_running: bool,
) -> StreamingQuery:
    """Start or resume a job that passes each file's rows to ``process_batch``, in arrival order.

    ``process_batch`` also receives the 0-based batch ID, and the last file may be replayed after a failure.
    Unless ``keep_running`` is set, the job stops once all available files are processed. The checkpoint is
    stored next to the result, under ``output``, because neither is usable without the other.
    """

    def read_and_process(files_df: DataFrame, batch_id: int) -> None:
        # Spark returns no row for a zero-byte file.
        paths = [escape_glob(file.path) for file in files_df.collect()]
        process_batch(
            (
                read_file(spark, paths[0], schema)
                if paths
                else create_literal_df(spark, [], schema)
            ),
            batch_id,
        )

    stream_df = create_file_stream_reader(spark).load(
        source, "binaryFile", _BINARY_FILE_SCHEMA
    )
    return start_foreach_batch(
        stream_df.select("path"), read_and_process, output, keep_running
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that loads one file per batch, in arrival order and regardless of file age."""
    return spark.readStream.options(
        maxFilesPerTrigger=1, maxFileAge=_UNLIMITED_FILE_AGE
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    keep_running: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that calls ``process_batch`` on each batch, checkpointing under ``output``."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if not keep_running:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", join_path(output, "checkpoint")).start()
