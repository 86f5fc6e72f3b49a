"""Hadoop file system utilities and shared storage for intermediate results.

Intermediate results are never stored on an executor's local disk, so they survive executor loss.
"""

import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def join_path(base: str, *parts: str) -> str:
    """Append path segments to a local path or a URI."""
    return "/".join([base.rstrip("/"), *parts])


def generate_unique_name(prefix: str) -> str:
    """Return an identifier that starts with ``prefix`` and is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI. The catalog would resolve a relative path differently."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{generate_unique_name('draft')}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths exists. Jobs call this before their first write."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate results that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session that names none gets a temporary folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return join_path(
        get_shared_dir(spark),
        spark.sparkContext.applicationId,
        generate_unique_name(prefix),
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitions."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back, so Spark knows its actual size."""
    path = generate_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
