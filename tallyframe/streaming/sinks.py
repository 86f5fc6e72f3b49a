"""Durable sinks for ``foreachBatch``.

After a failure, Spark replays the last batch with the same ID. All sinks are idempotent, which gives
exactly-once results.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.literals import create_literal_df
from tallyframe.sources.columnar import rebalance_for_write
from tallyframe.storage import exists, join_path, list_directory, read_text, write_text

_BATCH_ID = "batch_id"
_SUCCESS = "_SUCCESS"
_PART = "part"
_MANIFEST = "_manifest.json"
_REPLACE_AND_MARK = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Compaction fan-in of an ``AggregateSink``. Existing data can only be read with the value used to write it.
_FAN_IN = 8


def get_batch_dir(path: str, batch_id: int) -> str:
    """Return the directory of a batch under ``path``."""
    return join_path(path, f"{_BATCH_ID}={batch_id}")


def write_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: str | None = None
) -> None:
    """Write a batch to its own directory. Earlier directories are untouched, so readers are unaffected."""
    rows.write.options(**_REPLACE_AND_MARK).parquet(
        get_batch_dir(path, batch_id), "overwrite", partition_by
    )


def is_batch_complete(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Return whether :func:`write_batch` has completed the given batch."""
    return exists(spark, join_path(get_batch_dir(path, batch_id), _SUCCESS))


def list_completed_batch_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the directories of the batches completed by :func:`write_batch`, oldest first."""
    batch_dirs = [
        get_batch_dir(path, batch_id) for batch_id in _list_batch_ids(spark, path)
    ]
    # Batches run sequentially, so only the last one can be incomplete.
    if batch_dirs and not exists(spark, join_path(batch_dirs[-1], _SUCCESS)):
        batch_dirs.pop()
    return batch_dirs


def read_parquet_dirs(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_literal_df(spark, [], schema)
    )


@dataclass(frozen=True)
class AppendSink:
    """Appends each batch exactly once. Completed batches are never rewritten."""

    path: str
    schema: StructType | str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of one batch."""
        if not is_batch_complete(rows.sparkSession, self.path, batch_id):
            write_batch(rows, self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all completed batches."""
        return read_parquet_dirs(
            spark, list_completed_batch_dirs(spark, self.path), self.schema
        )


@dataclass(frozen=True)
class AggregateSink:
    """Stores mergeable partial aggregates, such as sums, in directories that are immutable once complete.

    Each batch writes one directory. Compaction is tiered: every 8th batch also merges in the previous seven
    directories, every 64th also the seven compacted ones before those, and so on. After n batches, a reader
    opens at most 7 directories per octal digit of n, and an aggregate has been rewritten at most once per
    digit. Superseded directories are retained because running queries may still read them.

    Attributes:
        merge: Reduces the combined partial aggregates of several batches to one row per key.
    """

    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame]

    def write(self, totals: DataFrame, batch_id: int) -> None:
        """Write one batch's partial aggregates. Batch IDs must be consecutive from 0, as in a stream."""
        spark = totals.sparkSession
        if is_batch_complete(spark, self.path, batch_id):
            return
        dirs_to_compact = sorted(
            set(self._folders(batch_id)) - set(self._folders(batch_id + 1))
        )
        if dirs_to_compact:
            totals = self.merge(
                totals.unionByName(
                    read_parquet_dirs(spark, dirs_to_compact, self.schema)
                )
            )
        write_batch(totals, self.path, batch_id)

    def read(self, spark: SparkSession, batches: int | None = None) -> DataFrame:
        """Return the merged aggregates of the first ``batches`` batches (default: all completed batches)."""
        if batches is None:
            last_batch_id = max(_list_batch_ids(spark, self.path), default=0)
            batches = last_batch_id + is_batch_complete(spark, self.path, last_batch_id)
        return self.merge(read_parquet_dirs(spark, self._folders(batches), self.schema))

    def _folders(self, batches: int) -> list[str]:
        """Return the directories that together cover each of the first ``batches`` batches exactly once."""
        batch_dirs, span = [], 1
        while batches:
            if batches % (span * _FAN_IN) == 0:
                span *= _FAN_IN
            else:
                batch_dirs.append(get_batch_dir(self.path, batches - 1))
                batches -= span
        return batch_dirs


@dataclass(frozen=True)
class UpsertSink:
    """Upserts each batch into a partitioned Parquet table, rewriting only the affected partitions.

    Each batch writes the merged partitions once, to its own directory, and then commits a manifest that
    maps every partition to the batch holding its current version. Batches therefore become visible to
    readers atomically.

    Attributes:
        partition: Partition key expression. Must be low-cardinality, non-null and use only letters, digits
            and dashes.
        merge: Reduces the union of existing and new rows to one row per key.
        layout: Description of ``partition``. Writing to a table with a different layout raises an error.
    """

    path: str
    partition: Column
    merge: Callable[[DataFrame], DataFrame]
    layout: str

    def write(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch, inserting new keys and updating existing ones."""
        spark = updates_df.sparkSession
        manifest = _read_latest_manifest(spark, self.path) or {
            "batch": -1,
            "layout": self.layout,
            "versions": {},
        }
        if manifest["layout"] != self.layout:
            raise ValueError(
                f"{self.path} is partitioned by {manifest['layout']}, not by {self.layout}"
            )
        if batch_id <= manifest["batch"]:
            return
        affected_partitions = self._write_merged(
            updates_df, batch_id, manifest["versions"]
        )
        manifest |= {
            "batch": batch_id,
            "versions": manifest["versions"]
            | dict.fromkeys(affected_partitions, batch_id),
        }
        write_text(
            spark,
            join_path(get_batch_dir(self.path, batch_id), _MANIFEST),
            json.dumps(manifest),
        )

    def _write_merged(
        self, updates_df: DataFrame, batch_id: int, versions: dict[str, int]
    ) -> list[str]:
        """Write new versions of the partitions affected by ``updates_df`` and return their names."""
        spark = updates_df.sparkSession
        # Adaptive query execution does not coalesce the partitions of a cached DataFrame.
        updates_df = updates_df.coalesce(
            spark.sparkContext.defaultParallelism
        ).persist()
        try:
            affected_partitions = [
                row[0] for row in updates_df.select(self.partition).distinct().collect()
            ]
            existing_dirs = [
                _get_partition_version_dir(self.path, name, versions[name])
                for name in affected_partitions
                if name in versions
            ]
            merged_df = self.merge(
                updates_df.unionByName(
                    read_parquet_dirs(spark, existing_dirs, updates_df.schema)
                )
            )
            rebalanced_df = rebalance_for_write(
                merged_df.withColumn(_PART, self.partition), [_PART]
            )
            write_batch(rebalanced_df, self.path, batch_id, _PART)
            return affected_partitions
        finally:
            updates_df.unpersist()


def list_current_partition_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the partition directories of an ``UpsertSink`` table as of its last committed batch."""
    versions = (_read_latest_manifest(spark, path) or {}).get("versions", {})
    return [
        _get_partition_version_dir(path, name, batch_id)
        for name, batch_id in versions.items()
    ]


def list_superseded_partition_dirs(spark: SparkSession, path: str) -> list[str]:
    """List old partition versions, which ``UpsertSink`` retains as running queries may still read them."""
    versions = (_read_latest_manifest(spark, path) or {}).get("versions", {})
    return [
        join_path(get_batch_dir(path, batch_id), name)
        for batch_id in _list_batch_ids(spark, path)
        for name in list_directory(spark, get_batch_dir(path, batch_id))
        if batch_id < versions.get(name.removeprefix(f"{_PART}="), batch_id)
    ]


def _get_partition_version_dir(path: str, partition: str, batch_id: int) -> str:
    return join_path(get_batch_dir(path, batch_id), f"{_PART}={partition}")


def _read_latest_manifest(spark: SparkSession, path: str) -> dict | None:
    manifest_paths = (
        join_path(get_batch_dir(path, batch_id), _MANIFEST)
        for batch_id in _list_batch_ids(spark, path)[::-1]
    )
    return next(
        (
            json.loads(read_text(spark, file))
            for file in manifest_paths
            if exists(spark, file)
        ),
        None,
    )


def _list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    prefix = f"{_BATCH_ID}="
    names = [name for name in list_directory(spark, path) if name.startswith(prefix)]
    return sorted(int(name.removeprefix(prefix)) for name in names)
