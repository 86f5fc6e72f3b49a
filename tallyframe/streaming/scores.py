"""Incrementally update the score cube as new score files arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.datasets.scores import DEFAULT_TARGET, compute_cell_moments
from tallyframe.datasets.tables import SCHEMAS
from tallyframe.literals import create_literal_df
from tallyframe.operators.factors import cube_stats
from tallyframe.operators.moments import get_key_columns, merge_moments
from tallyframe.sources.csv_files import read_csv
from tallyframe.streaming.files import get_data_path, start_file_stream
from tallyframe.streaming.sinks import AggregateSink

LIVE_CUBE_VIEW = "live_score_cube"

_STUDENT_SCORES_SCHEMA = SCHEMAS["student_scores"]


def start_live_cube(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    view: str = LIVE_CUBE_VIEW,
    target: str = DEFAULT_TARGET,
    keep_running: bool = False,
) -> StreamingQuery:
    """Merge each incoming score file into the statistics and expose the full cube as a temporary view.

    Each file's per-cell moments are stored, so earlier files are never reread. When restarted with the same
    ``output``, the job resumes from its checkpoint.
    """
    sink = _create_cube_cell_sink(spark, output)

    def process_batch(scores_df: DataFrame, batch_id: int) -> None:
        sink.write(compute_cell_moments(scores_df, target), batch_id)
        cube_stats(sink.read(spark, batch_id + 1)).createOrReplaceTempView(view)

    cube_stats(sink.read(spark)).createOrReplaceTempView(view)
    return start_file_stream(
        spark,
        source,
        read_csv,
        _STUDENT_SCORES_SCHEMA,
        process_batch,
        output,
        keep_running,
    )


def read_live_cube(spark: SparkSession, output: str) -> DataFrame:
    """Read the cube as of the last batch completed by :func:`start_live_cube`, from any session."""
    return cube_stats(_create_cube_cell_sink(spark, output).read(spark))


def _create_cube_cell_sink(spark: SparkSession, output: str) -> AggregateSink:
    empty_cells_df = compute_cell_moments(
        create_literal_df(spark, [], _STUDENT_SCORES_SCHEMA)
    )
    return AggregateSink(
        get_data_path(output),
        empty_cells_df.schema,
        partial(merge_moments, keys=get_key_columns(empty_cells_df)),
    )
