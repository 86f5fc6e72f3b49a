"""Command-line interface with one subcommand per job, each taking a source path and an output path."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.datasets.retail import (
    LINE_SCHEMA,
    exchange_offers,
    is_within_allowed_lateness,
    read_line_files,
    build_sales_window_aggregation,
)
from tallyframe.datasets.tables import register_tables
from tallyframe.jobs import flights, ingest, models, retail, scores
from tallyframe.plans import named_queries
from tallyframe.session import create_session
from tallyframe.sources.columnar import compact_files
from tallyframe.sources.csv_files import write_report
from tallyframe.sources.text_files import read_numbered_lines
from tallyframe.storage import require_paths_absent
from tallyframe.streaming import retail as retail_streams
from tallyframe.streaming import scores as score_streams
from tallyframe.streaming.archive import start_archive_by_header


def _run_named_query(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    name: str,
    parameters: dict | None = None,
) -> None:
    """Run a named query over a directory of Parquet tables and write the result as Parquet."""
    query = named_queries()[name]
    parameters = parameters or {}
    if not isinstance(parameters, dict) or not set(parameters) <= set(
        _get_query_parameters(query)
    ):
        raise ValueError(
            f"{name} takes a JSON object with the parameters {_get_query_parameters(query)}"
        )
    require_paths_absent(spark, output)
    query(spark, source, **parameters).write.parquet(output)


def _run_sql(spark: SparkSession, source: str, output: str, *, text: str) -> None:
    """Run an ad hoc SQL query over a directory of Parquet tables and write the result as Parquet."""
    require_paths_absent(spark, output)
    register_tables(spark, source)
    spark.sql(text).write.parquet(output)


def _run_customer_spend(
    spark: SparkSession, source: str, output: str, *, window: str = "1 day"
) -> None:
    """Aggregate spend per customer and time window from retail CSV files and write it as Parquet."""
    retail.total_spend(spark, source, window=window).write.parquet(output)


def _run_sliding_sales(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window_hours: float = 24,
    step_hours: float = 6,
    wait_days: int = 7,
) -> None:
    """Aggregate sales per country and sliding window from retail CSV files and write them as Parquet."""
    lines_df = read_line_files(spark, source).filter(
        is_within_allowed_lateness(wait_days)
    )
    build_sales_window_aggregation(window_hours, step_hours, wait_days).of_table(
        lines_df
    ).write.parquet(output)


def _run_exchange_offers(
    spark: SparkSession, source: str, output: str, *, keep_unmatched: bool = False
) -> None:
    """Join returns in retail CSV files to other similarly priced products and write the result as Parquet."""
    require_paths_absent(spark, output)
    exchange_offers(
        read_line_files(spark, source), keep_unmatched=keep_unmatched
    ).write.parquet(output)


def _run_archive(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    rows_per_file: int = retail.DEFAULT_ROWS_PER_FILE,
) -> None:
    """Archive retail CSV files as compressed Parquet files of bounded size."""
    lines_df = read_line_files(spark, source)
    retail.archive_lines(lines_df, output, rows_per_file=rows_per_file)


def _run_partition_by_month(spark: SparkSession, source: str, output: str) -> None:
    """Convert retail CSV files to Parquet, partitioned by month of sale."""
    retail.write_monthly_partitions(read_line_files(spark, source), output)


def _run_deduplicate_lines(spark: SparkSession, source: str, output: str) -> None:
    """Deduplicate invoice lines from retail CSV files and write them with duplicate counts as Parquet."""
    retail.load_deduplicated_lines(read_line_files(spark, source), output)


def _run_best_sellers(
    spark: SparkSession, source: str, output: str, *, count: int = 10
) -> None:
    """Write each day's best-selling products from retail CSV files as Parquet."""
    retail.publish_best_sellers(read_line_files(spark, source), output, count=count)


def _run_build_spend_table(spark: SparkSession, source: str, output: str) -> None:
    """Build the daily spend table, partitioned by day, from Parquet retail lines."""
    retail.build_spend_table(spark.read.schema(LINE_SCHEMA).parquet(source), output)


def _run_backfill_spend_table(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    first_missed: datetime.date,
    last_missed: datetime.date,
) -> None:
    """Backfill the daily spend table partitions affected by a range of missed files."""
    lines_df = spark.read.schema(LINE_SCHEMA).parquet(source)
    retail.backfill_spend_table(
        lines_df, output, first_missed=first_missed, last_missed=last_missed
    )


def _run_top_destinations(
    spark: SparkSession, source: str, output: str, *, count: int = 5
) -> None:
    """Rank the top destinations by flight count from CSV summaries and write a CSV report."""
    ranking_df = flights.report_top_destinations(spark, source, count=count)
    write_report(ranking_df, output, ["place"])


def _run_ingest_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load raw CSV flight summaries into a typed table, quarantining invalid lines."""
    return (
        ingest.ingest_csv_lines(read_numbered_lines(spark, source), output)
        .groupBy("status")
        .count()
    )


def _run_ingest_json(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load raw JSON Lines flight summaries into a typed table, quarantining invalid lines."""
    return (
        ingest.ingest_json_lines(read_numbered_lines(spark, source), output)
        .groupBy("status")
        .count()
    )


def _run_infer_json_schema(spark: SparkSession, source: str, output: str) -> None:
    """Infer the top-level fields and types of raw JSON Lines files and write a CSV report."""
    lines_df = spark.read.text(source, recursiveFileLookup=True).toDF("line_text")
    write_report(ingest.infer_json_schema(lines_df), output, ["field_name"])


COMMANDS: dict[str, Callable] = {
    "query": _run_named_query,
    "sql": _run_sql,
    "factor-means": scores.export_factor_means,
    "score-cube": scores.export_score_cube,
    "cube-marginals": scores.export_cube_marginals,
    "mean-of-cell-means": scores.export_mean_of_cell_means,
    "cell-stats": scores.export_cell_stats,
    "level-stats": scores.export_level_stats,
    "score-report": scores.write_score_report,
    "factor-model": models.export_factor_model,
    "features": models.export_features,
    "sparse-features": models.export_sparse_features,
    "learn-feature-chain": models.learn_feature_chain,
    "apply-feature-chain": models.apply_feature_chain,
    "learn-clusters": models.learn_line_clusters,
    "assign-clusters": models.assign_line_clusters,
    "total-spend": _run_customer_spend,
    "sliding-sales": _run_sliding_sales,
    "exchange-offers": _run_exchange_offers,
    "archive": _run_archive,
    "monthly-folders": _run_partition_by_month,
    "unique-lines": _run_deduplicate_lines,
    "best-sellers": _run_best_sellers,
    "build-spend-table": _run_build_spend_table,
    "backfill-spend-table": _run_backfill_spend_table,
    "top-destinations": _run_top_destinations,
    "ingest-csv": _run_ingest_csv,
    "ingest-json": _run_ingest_json,
    "json-schema": _run_infer_json_schema,
    "compact": compact_files,
    "stream-archive": retail_streams.start_archive,
    "stream-by-header": start_archive_by_header,
    "stream-live-spend": retail_streams.start_live_spend,
    "stream-spend-upsert": retail_streams.start_spend_upsert,
    "stream-closed-days": retail_streams.start_closed_days,
    "stream-sliding-sales": retail_streams.start_sliding_sales,
    "stream-score-cube": score_streams.start_live_cube,
}

# A command exposes an option when its function has a keyword parameter with the same name.
OPTIONS = {
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "QUERY",
        "help": "one of the queries below",
    },
    "parameters": {
        "type": json.loads,
        "metavar": "JSON",
        "help": 'such as \'{"month": "2011-08"}\'',
    },
    "text": {"help": "a query in Spark SQL that reads the tables by their names"},
    "target": {"help": "the score column to analyse"},
    "window": {"help": "the length of a time window, such as '6 hours'"},
    "window_hours": {"type": float, "help": "the length of a time window"},
    "step_hours": {"type": float, "help": "the time between the starts of two windows"},
    "categories": {
        "nargs": "*",
        "metavar": "COLUMN",
        "help": "the columns whose levels get a slot each",
    },
    "numbers": {
        "nargs": "*",
        "metavar": "COLUMN",
        "help": "the numeric columns of a vector",
    },
    "file_format": {
        "choices": ["csv", "parquet"],
        "help": "the format of the arriving files",
    },
    "line_breaks": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "count": {"type": int, "help": "the number of places in the ranking"},
    "files": {"type": int, "help": "the greatest number of files to write"},
    "rows_per_file": {"type": int, "help": "the greatest number of rows in a file"},
    "clusters": {"type": int, "help": "the greatest number of clusters to learn"},
    "seed": {"type": int, "help": "the seed for random choices"},
    "model": {"help": "the folder that learn-clusters or learn-feature-chain wrote"},
    "wait_days": {"type": int, "help": "how many days a line may be late"},
    "cutoff": {
        "type": datetime.datetime.fromisoformat,
        "help": "the end of the training period",
    },
    "first_missed": {
        "type": datetime.date.fromisoformat,
        "help": "the first missed file date, YYYY-MM-DD",
    },
    "last_missed": {
        "type": datetime.date.fromisoformat,
        "help": "the last missed file date, YYYY-MM-DD",
    },
    "customer_buckets": {
        "type": int,
        "help": "the partitions of each week, fixed at the first start",
    },
    "state_partitions": {
        "type": int,
        "help": "the parts of the stream's state, fixed at the first start",
    },
    "keep_unmatched": {
        "action": "store_true",
        "help": "also list the returns that get no offer",
    },
    "keep_running": {
        "action": "store_true",
        "help": "wait for further files instead of ending",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="tallyframe", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            command,
            help=_summary(job),
            description=inspect.getdoc(job),
            epilog=_format_query_help() if job is _run_named_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("source", help="the input file or folder")
        subparser.add_argument("output", help="the output folder")
        for name, parameter in inspect.signature(job).parameters.items():
            if name in OPTIONS:
                required = parameter.default is parameter.empty
                flag = "--" + name.replace("_", "-")
                subparser.add_argument(
                    flag, required=required, default=parameter.default, **OPTIONS[name]
                )
    return parser


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_query_parameters(query: Callable) -> list[str]:
    return list(inspect.signature(query).parameters)[2:]


def _format_query_help() -> str:
    lines = [
        f"  {name}({', '.join(_get_query_parameters(query))}): {_summary(query)}"
        for name, query in sorted(named_queries().items())
    ]
    return "\n".join(["queries, with their optional parameters:", *lines])


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion and show the first rows of any DataFrame it returns."""
    parameters = vars(args).copy()
    result = COMMANDS[parameters.pop("command")](spark, **parameters)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the command in a new Spark session."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyframe").setLevel(logging.INFO)
    with create_session(f"tallyframe {args.command}") as spark:
        try:
            run(spark, args)
        except (AnalysisException, FileExistsError, ValueError) as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
