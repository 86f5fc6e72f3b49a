"""Helpers for comparing results with expected rows or DuckDB, and for inspecting query plans and files."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Disable auto-broadcast and partition coalescing so that small inputs use large-table query plans.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples of plain Python values."""
    return _arrow_to_tuples(df.toArrow())


def _arrow_to_tuples(table) -> list[tuple]:
    return list(zip(*[values.to_pylist() for values in table.columns], strict=True))


def _flatten(value) -> Iterator:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        yield f"{len(value)} items"
        for item in value:
            yield from _flatten(item)
    else:
        yield (
            repr(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )


def _split(row) -> tuple[str, list[float]]:
    """Split a row into an exact-match key and its finite floats."""
    values = list(_flatten(row))
    exact_values = [float if isinstance(value, float) else value for value in values]
    return repr(exact_values), [value for value in values if isinstance(value, float)]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(_split, collect_rows(side) if isinstance(side, DataFrame) else side))
        for side in (actual, expected)
    )
    for (actual_key, actual_floats), (expected_key, expected_floats) in zip(
        actual_rows, expected_rows, strict=False
    ):
        assert actual_key == expected_key
        for actual_value, expected_value in zip(
            actual_floats, expected_floats, strict=True
        ):
            assert math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            ), (actual_key, actual_floats)
    assert len(actual_rows) == len(expected_rows)


def _run_sql(sql: str, data_dir: str):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows."""
    return _arrow_to_tuples(_run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    expected = _run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_rows_equal(df, _arrow_to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, before adaptive query execution changes it."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory: Path | str) -> list[Path]:
    """Recursively list the Spark data files under a directory."""
    return sorted(Path(str(directory).removeprefix("file:")).rglob("part-*"))


def snapshot_file_stats(directory: Path | str) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of each data file, for detecting later changes."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in list_data_files(directory)
    }


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


def start_shuffle_meter(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the shuffle bytes written by all jobs since this call."""
    executor_metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    bytes_counter = executor_metrics.metricRegistry().counter("shuffleBytesWritten")
    baseline = bytes_counter.getCount()
    return lambda: bytes_counter.getCount() - baseline
