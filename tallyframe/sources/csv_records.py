"""Detect record boundaries in CSV files.

A record ends at an unquoted LF, CRLF or CR. Line endings may be mixed, and blank lines are skipped. The read
strategy depends only on a file's content, never its size, and every file can be split across tasks.
"""

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    lit,
    posexplode,
    raise_error,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from tallyframe.functions.text import has_unclosed_quote, is_csv_record
from tallyframe.operators.custom import Batches, iter_groups
from tallyframe.storage import get_filesystem_and_path

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote left open for more than this many bytes is treated as a stray quote and fails the read.
MAX_RECORD_BYTES = 100 * 1024 * 1024

_STRAY_QUOTE = "a CSV record has a stray or unclosed quote in "
_HEADER_BLOCK_BYTES = 4096
_SPLIT = ["file_path", "file_block_start"]
# Matches any character except spaces and control characters.
_VISIBLE = r"[^\x00-\x20]"

# Matches the text between unquoted carriage returns.
_RECORD = r'(?:[^"\r]++|"[^"]*+"?+)++'


class FileGroup(NamedTuple):
    """Files with the same first line, either all or none of which contain multiline quoted fields."""

    first_line: str
    spans_lines: bool
    paths: list[str]


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def group_csv_files(
    spark: SparkSession, path: str, *, by_header: bool = True
) -> list[FileGroup]:
    """Group files under ``path`` by presence of multiline fields (one scan) and optionally by header."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    unclosed_quotes_df = lines_df.filter(has_unclosed_quote(col("value"))).select(
        "_metadata.file_path"
    )
    multiline_paths = {
        _normalize_file_uri(uri) for (uri,) in unclosed_quotes_df.distinct().collect()
    }
    if by_header:
        files = read_headers(spark, path)
    else:
        files = (
            FileGroup("", False, [_normalize_file_uri(uri)])
            for uri in sorted(lines_df.inputFiles())
        )
    groups = defaultdict(list)
    for first_line, _, (file_path,) in files:
        groups[first_line, file_path in multiline_paths].append(file_path)
    return [FileGroup(*group_key, paths) for group_key, paths in groups.items()]


def read_headers(
    spark: SparkSession, path: str, threads: int = 16
) -> Iterator[FileGroup]:
    """Yield each non-blank file under ``path`` with its header, in path order, reading only its first blocks."""
    compression = spark._jvm.org.apache.hadoop.io.compress
    codec_factory = compression.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )

    def read_header(uri: str) -> FileGroup | None:
        file_system, hadoop_path = get_filesystem_and_path(spark, unquote(uri))
        codec = codec_factory.getCodec(hadoop_path)
        raw_stream = file_system.open(hadoop_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            line = _read_first_nonblank_line(
                iter(lambda: bytes(stream.readNBytes(_HEADER_BLOCK_BYTES)), b"")
            )
        return line and FileGroup(line, False, [_normalize_file_uri(uri)])

    uris = sorted(spark.read.text(path, recursiveFileLookup=True).inputFiles())
    with ThreadPoolExecutor(threads) as pool:
        for offset in range(0, len(uris), threads):
            yield from filter(
                None, pool.map(read_header, uris[offset : offset + threads])
            )


def assemble_multiline_records(
    spark: SparkSession, paths: list[str], *, header: bool
) -> DataFrame:
    """Read multiline CSV files into one raw ``record`` string per row, skipping headers if ``header`` is set.

    Unbalanced lines (those with an odd number of quotes) alternately open and close a record. Counting them
    per input split tells each task whether it starts mid-record, so it can assemble its lines locally. Only
    fragments of records that cross split boundaries are shuffled. A stray quote fails the read.
    """
    is_unbalanced = col("value").contains('"') & (
        regexp_count("value", lit('"')) % 2 == 1
    )
    lines_df = spark.read.text(paths, lineSep="\n").select(
        *[col("_metadata")[name].alias(name) for name in _SPLIT],
        col("value").cast("binary").alias("text"),
        is_unbalanced.alias("is_odd"),
    )
    # Per file, (start offset, cumulative unbalanced line count) for each split that has unbalanced lines.
    unbalanced_by_file = {}
    for file_path, split_start, count in sorted(
        lines_df.filter("is_odd").groupBy(*_SPLIT).count().collect()
    ):
        splits = unbalanced_by_file.setdefault(file_path, [(-1, 0)])
        splits.append((split_start, splits[-1][1] + count))
    for file_path, splits in unbalanced_by_file.items():
        if splits[-1][1] % 2:
            raise ValueError(_STRAY_QUOTE + file_path)

    def assemble_partition(batches: Batches) -> Batches:
        for split_batches in iter_groups(batches, _SPLIT):
            yield from _assemble_split_records(split_batches, unbalanced_by_file)

    schema = "file_path string, file_block_start bigint, text binary, crossing bigint, is_first boolean"
    assembled_df = lines_df.mapInArrow(assemble_partition, schema).withColumn(
        "text", col("text").cast("string")
    )
    complete_df = assembled_df.filter(isnull("crossing")).select(
        "file_path", "text", "is_first"
    )
    if any(count % 2 for splits in unbalanced_by_file.values() for _, count in splits):
        sorted_fragments = sort_array(collect_list(struct("file_block_start", "text")))[
            "text"
        ]
        grouped_fragments = assembled_df.filter(isnotnull("crossing")).groupBy(
            "file_path", "crossing"
        )
        complete_df = complete_df.union(
            grouped_fragments.agg(
                array_join(sorted_fragments, "\n"), bool_or("is_first")
            ).drop("crossing")
        )
    nonblank_records = F.filter(
        regexp_extract_all("text", lit(_RECORD), 0), _is_nonblank
    )
    records_df = complete_df.select(
        "file_path", "is_first", posexplode(nonblank_records).alias("number", "record")
    )
    if header:
        records_df = records_df.filter("NOT is_first OR number > 0")
    record = col("record")
    stray_quote_error = raise_error(concat(lit(_STRAY_QUOTE), "file_path"))
    return records_df.select(
        when(is_csv_record(record), record).otherwise(stray_quote_error).alias("record")
    )


def _assemble_split_records(
    batches: Batches, unbalanced_by_file: dict[str, list[tuple[int, int]]]
) -> Batches:
    """Assemble the records of one input split, tagging fragments of cross-split records with a record ID."""
    first_batch = next(batches)
    file_path, split_start = (first_batch[name][0].as_py() for name in _SPLIT)
    splits = unbalanced_by_file.get(file_path, [(-1, 0)])
    num_unbalanced = splits[bisect_left(splits, (split_start,)) - 1][1]
    continued_id, expect_header, buffer = (
        num_unbalanced // 2 if num_unbalanced % 2 else None,
        split_start == 0,
        first_batch["text"][:0],
    )

    def build_record_batch(
        lines: pa.Array, end_offsets: np.ndarray, cross_split_id: int | None
    ) -> pa.RecordBatch:
        nonlocal expect_header
        lines_by_record = pa.ListArray.from_arrays(np.append(0, end_offsets), lines)
        records = pc.binary_join(lines_by_record, pa.scalar(b"\n", lines.type))
        header_index = (
            pc.index(pc.match_substring_regex(records, _VISIBLE), True).as_py()
            if expect_header
            else -1
        )
        expect_header &= header_index < 0
        split_arrays = [
            pa.repeat(value, len(records)) for value in (file_path, split_start)
        ]
        cross_split_ids = pa.concat_arrays(
            [
                pa.array([cross_split_id], pa.int64()),
                pa.nulls(len(records) - 1, pa.int64()),
            ]
        )
        columns = [
            *split_arrays,
            records,
            cross_split_ids,
            np.arange(len(records)) == header_index,
        ]
        return pa.record_batch(columns, [*_SPLIT, "text", "crossing", "is_first"])

    for batch in chain([first_batch], batches):
        running_counts = (
            num_unbalanced + batch["is_odd"].to_numpy(zero_copy_only=False).cumsum()
        )
        end_offsets, num_unbalanced = np.flatnonzero(running_counts % 2 == 0) + len(
            buffer
        ) + 1, int(running_counts[-1])
        buffer = pa.concat_arrays([buffer, batch["text"]])
        if len(end_offsets):
            yield build_record_batch(buffer, end_offsets, continued_id)
            continued_id, buffer = None, buffer[end_offsets[-1] :]
        if buffer.nbytes > MAX_RECORD_BYTES:
            raise ValueError(_STRAY_QUOTE + file_path)
    if len(buffer):
        yield build_record_batch(buffer, np.array([len(buffer)]), num_unbalanced // 2)


def _read_first_nonblank_line(blocks: Iterator[bytes]) -> str | None:
    """Return the first non-blank line, reading as few blocks as possible."""
    remainder = next(blocks, b"").removeprefix("\N{BYTE ORDER MARK}".encode())
    for block in chain([b""], blocks, [b"\n"]):
        *lines, remainder = re.split(rb"[\r\n]", remainder + block)
        for line in lines:
            if re.search(_VISIBLE.encode(), line):
                return line.decode(errors="replace")
    return None


def _normalize_file_uri(uri: str) -> str:
    """Normalize any of Spark's file URI formats to a canonical, glob-escaped path for readers."""
    scheme, host, path, *_ = urlsplit(uri)
    return escape_glob(unquote(f"{scheme}://{host}{path}"))


def _is_nonblank(line: Column) -> Column:
    """Check whether a line has a visible character. The first comparison avoids the regex for most lines."""
    return (line >= "!") | line.rlike(_VISIBLE)
