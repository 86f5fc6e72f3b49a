"""CSV readers and writers with lossless round trips.

The dialect is RFC 4180: quotes are escaped by doubling and backslashes are literal. An unquoted empty field
is null, while a quoted one is an empty string. Whitespace and microseconds are preserved, unlike with Spark's
defaults. A value that does not match its column's type fails the read instead of silently becoming null.

Before parsing, readers fetch each file's header and scan the text once to detect multiline quoted fields;
see :mod:`tallyframe.sources.csv_records`.
"""

import csv
from collections.abc import Callable, Mapping, Sequence
from fnmatch import fnmatch
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_csv,
    octet_length,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyframe.functions.columns import column, columns
from tallyframe.literals import to_struct_type, create_literal_df
from tallyframe.sources.csv_records import (
    FileGroup,
    assemble_multiline_records,
    read_headers,
    group_csv_files,
)
from tallyframe.storage import list_directory

_DIALECT_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The non-finite literals used by Python, C and many databases. ``NaN`` and ``Infinity`` are always accepted too.
_NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# Spark reads both quoted and unquoted empty fields as null unless ``nullValue`` is non-empty. This sentinel
# consists of Unicode noncharacters, which are reserved for internal use, and is never written to a file.
_NULL_SENTINEL = chr(0xFDD0) + chr(0xFDD1)

_REPORT_FILE_GLOB = "part-00000-*.csv"

# Options for headerless files, where every empty field, quoted or not, is read as null.
_BASE_READ_OPTIONS = {**_DIALECT_OPTIONS, **_NON_FINITE_OPTIONS, "mode": "FAILFAST"}
_HEADER_READ_OPTIONS = {
    **_BASE_READ_OPTIONS,
    "header": "true",
    "nullValue": _NULL_SENTINEL,
}

# Spark only detects records with too few fields when column pruning is disabled.
_NO_COLUMN_PRUNING_OPTIONS = {"columnPruning": "false"}

# Type inference patterns, narrowest first. Values with leading zeros are treated as codes, not numbers.
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*)"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = [
    (LongType(), _INTEGER_PATTERN),
    (
        DoubleType(),
        rf"(?:{_INTEGER_PATTERN}(?:\.\d*)?|-?\.\d+)(?:[eE][+-]?\d+)?|NaN|nan|-?Infinity|-?inf",
    ),
    (DateType(), _DATE_PATTERN),
    (TimestampNTZType(), rf"{_DATE_PATTERN}[T ]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?"),
]
# The only values matching these patterns that start with a letter.
_NON_FINITE_LITERALS = ["NaN", "nan", "Infinity", "inf"]
# Maps a column's bitmask of matched patterns (one bit per pattern above) to its inferred type.
_TYPE_BY_PATTERN_MASK = {
    **{1 << bit: data_type for bit, (data_type, _) in enumerate(_TYPE_PATTERNS)},
    0b0011: DoubleType(),
    0b1100: TimestampNTZType(),
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a file, directory or glob of CSV files with headers into one DataFrame.

    ``schema`` is applied by position. If it is omitted, all columns are strings, named after the first file's
    header and matched as in :func:`read_csv_by_title`.
    """
    groups = group_csv_files(spark, path, by_header=schema is None)
    if schema is None:
        return _read_by_header(
            spark, path, groups, _build_string_schema(groups, path), str.lower
        )
    struct_type = to_struct_type(schema)
    return _read_file_groups(
        spark,
        path,
        [(group, struct_type) for group in groups],
        struct_type,
        _HEADER_READ_OPTIONS,
    )


def read_csv_by_title(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    title_key: Callable[[str], str] = str.lower,
) -> DataFrame:
    """Read CSV files, matching each file's columns to ``schema`` by header name.

    Names are normalized with ``title_key`` before matching. A header mismatch raises an error naming the file.
    """
    return _read_by_header(
        spark, path, group_csv_files(spark, path), to_struct_type(schema), title_key
    )


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the narrowest type for each column across all files, using the first file's column names.

    Supported types are long, double, date, timestamp without time zone and string. All-null columns are strings.
    """
    return _infer_narrowest_types(read_csv(spark, path))


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, type_overrides: Mapping[str, DataType]
) -> DataFrame:
    """Read CSV files, inferring the schema in an extra pass as :func:`infer_schema` does.

    ``type_overrides`` takes precedence over inference, e.g. to keep numeric-looking names as strings.
    """
    groups = group_csv_files(spark, path)
    raw_df = _read_by_header(
        spark, path, groups, _build_string_schema(groups, path), str.lower
    )
    inferred_types = {
        field.name: field.dataType
        for field in _infer_narrowest_types(raw_df.drop(*type_overrides))
    }
    schema = StructType(
        [
            StructField(name, {**inferred_types, **type_overrides}[name])
            for name in raw_df.columns
        ]
    )
    return _read_by_header(spark, path, groups, schema, str.lower)


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType, *, header: bool = True
) -> DataFrame:
    """Read files written by :func:`create_csv_writer`, applying ``schema`` by position.

    Each file was written by a single task, so it is also read by a single task.
    """
    options = _HEADER_READ_OPTIONS if header else _BASE_READ_OPTIONS
    return spark.read.options(**options).csv(path, schema, multiLine=True, lineSep="\n")


def read_csv_stream(
    spark: SparkSession,
    reader: DataStreamReader,
    input_dir: str,
    schema: StructType | str,
    title_key: Callable[[str], str] = str.lower,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share a header as a streaming DataFrame.

    The expected header comes from the first file, or from ``schema`` if there is none yet. The stream fails
    on a different header, or on a multiline record unless ``multiline`` is set.
    """
    struct_type = file_schema = to_struct_type(schema)
    fields = struct_type.fields
    if first_file := next(read_headers(spark, input_dir, threads=1), None):
        fields = _order_schema_by_header(first_file, struct_type, title_key).fields
        file_schema = StructType(
            list(
                map(
                    StructField,
                    _parse_column_names(first_file),
                    [field.dataType for field in fields],
                )
            )
        )
    options = {
        **_HEADER_READ_OPTIONS,
        **_NO_COLUMN_PRUNING_OPTIONS,
        "enforceSchema": "false",
        "multiLine": multiline,
    }
    stream_df = reader.options(**options).csv(input_dir, file_schema)
    return stream_df.toDF(*[field.name for field in fields]).select(
        *columns(struct_type.names)
    )


def build_table_options(
    spark: SparkSession, path: str, schema: StructType, multiline: bool
) -> dict[str, str]:
    """Build the options a catalog table needs to parse the headerless files currently at ``path``.

    Multiline fields, whether detected or declared, require Spark's ``multiLine`` parser. It misreads mixed
    line endings, so its output is validated first.
    """
    groups = group_csv_files(spark, path, by_header=False)
    if not multiline and not any(group.spans_lines for group in groups):
        return {
            **_BASE_READ_OPTIONS,
            **_NO_COLUMN_PRUNING_OPTIONS,
            "multiLine": "false",
        }
    options = {**_BASE_READ_OPTIONS, **_NO_COLUMN_PRUNING_OPTIONS, "multiLine": "true"}
    expected_df = _read_file_groups(
        spark, path, [(group, schema) for group in groups], schema, _BASE_READ_OPTIONS
    )
    if _compute_checksum(
        spark.read.options(**options).csv(path, schema)
    ) != _compute_checksum(expected_df):
        raise ValueError(
            f"files with line breaks inside fields need one kind of line end for a table: {path}"
        )
    return options


def _compute_checksum(df: DataFrame) -> tuple:
    return df.agg(
        count("*"), F.sum(xxhash64(*columns(df.columns)).cast("decimal(38)"))
    ).first()


def _parse_column_names(group: FileGroup) -> list[str]:
    try:
        header_names = next(csv.reader([group.first_line], strict=True))
    except csv.Error as error:
        raise ValueError(
            f"the header of {group.paths[0]} is not one well-formed line"
        ) from error
    return [name or f"_c{position}" for position, name in enumerate(header_names)]


def _build_string_schema(groups: Sequence[FileGroup], path: str) -> StructType:
    if not groups:
        raise ValueError(f"no CSV file with a header in {path}")
    return StructType(
        [StructField(name, StringType()) for name in _parse_column_names(groups[0])]
    )


def _read_by_header(
    spark: SparkSession,
    path: str,
    groups: Sequence[FileGroup],
    schema: StructType,
    normalize: Callable[[str], str],
) -> DataFrame:
    group_schemas = [
        (group, _order_schema_by_header(group, schema, normalize)) for group in groups
    ]
    return _read_file_groups(spark, path, group_schemas, schema, _HEADER_READ_OPTIONS)


def _order_schema_by_header(
    group: FileGroup, schema: StructType, normalize: Callable[[str], str]
) -> StructType:
    """Reorder the fields of ``schema`` to match the group's header."""
    fields = {normalize(field.name): field for field in schema}
    header_names = _parse_column_names(group)
    if sorted(map(normalize, header_names)) != sorted(fields):
        raise ValueError(
            f"{group.paths[0]} has the titles {header_names}, not each of {schema.names} once"
        )
    return StructType([fields[normalize(name)] for name in header_names])


def _read_file_groups(
    spark: SparkSession,
    path: str,
    group_schemas: Sequence[tuple[FileGroup, StructType]],
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    """Read each file group under ``path`` with its own column order and union the results."""
    dfs = []
    for group, file_schema in group_schemas:
        if group.spans_lines:
            records_df = assemble_multiline_records(
                spark, group.paths, header="header" in options
            )
            group_df = records_df.select(
                from_csv("record", file_schema.toDDL(), options).alias("row")
            ).select("row.*")
        else:
            # Listing a directory is faster than listing its files individually.
            input_paths = path if len(group_schemas) == 1 else group.paths
            group_df = spark.read.options(**options).csv(
                input_paths, file_schema, recursiveFileLookup=True
            )
        dfs.append(group_df.select(*columns(schema.names)))
    return reduce(
        lambda acc, df: acc.union(df), dfs or [create_literal_df(spark, [], schema)]
    )


def _infer_narrowest_types(raw_df: DataFrame) -> StructType:
    values = array(*columns(raw_df.columns)).cast("array<string>")
    exploded_df = raw_df.select(posexplode(values).alias("place", "text"))
    # ``bit_or`` would evaluate every value twice. At most six rows per column are collected.
    pattern_masks = [0] * len(raw_df.columns)
    for position, bit in (
        exploded_df.select("place", _match_type_pattern(col("text")).alias("bit"))
        .distinct()
        .collect()
    ):
        pattern_masks[position] |= bit or 0
    inferred_types = [
        _TYPE_BY_PATTERN_MASK.get(mask, StringType()) for mask in pattern_masks
    ]
    return StructType(list(map(StructField, raw_df.columns, inferred_types)))


def _match_type_pattern(value: Column) -> Column:
    """Return the bit of the first matching type pattern, the next unused bit if none match, or null for null.

    Regex matching is expensive, so cheap character checks first rule out patterns that cannot match.
    """
    long_bit, double_bit, date_bit, timestamp_bit = [
        when(
            value.rlike(rf"\A(?:{pattern})\z") & value.try_cast(data_type).isNotNull(),
            1 << bit,
        )
        for bit, (data_type, pattern) in enumerate(_TYPE_PATTERNS)
    ]
    has_numeric_prefix = (value >= "-") & (value < ":")
    has_date_prefix = (value.substr(5, 1) == "-") & (value.substr(8, 1) == "-")
    matched_bit = (
        when(~has_numeric_prefix & ~value.isin(_NON_FINITE_LITERALS), None)
        .when(
            has_date_prefix,
            when(octet_length(value) == len("yyyy-mm-dd"), date_bit).otherwise(
                timestamp_bit
            ),
        )
        .otherwise(coalesce(when(~value.contains("."), long_bit), double_bit))
    )
    return coalesce(matched_bit, when(value.isNotNull(), 1 << len(_TYPE_PATTERNS)))


def create_csv_writer(df: DataFrame, *, header: bool = True) -> DataFrameWriter:
    """Create a CSV writer that produces one file per partition.

    Without a header, all fields are quoted so that a leading U+FEFF is not mistaken for a byte order mark.
    """
    options = {
        **_WRITE_OPTIONS,
        "header": header,
        "quoteAll": not header,
        "maxRecordsPerFile": 0,
    }
    return df.write.format("csv").options(**options)


def write_report(
    report_df: DataFrame, path: str, sort_cols: Sequence[str], *, replace: bool = False
) -> None:
    """Write an aggregated result as a single sorted file. Only the final rows are shuffled to one task.

    With ``replace``, an existing report is overwritten. Raises ``FileExistsError`` if the path contains
    anything else, so that a mistyped path cannot destroy other data.
    """
    if replace:
        data_files = [
            name
            for name in list_directory(report_df.sparkSession, path)
            if not _is_metadata_file(name)
        ]
        if len(data_files) > 1 or not all(
            fnmatch(name, _REPORT_FILE_GLOB) for name in data_files
        ):
            raise FileExistsError(
                f"output holds something other than an earlier report: {path}"
            )
    sorted_df = report_df.repartition(1).sortWithinPartitions(*columns(sort_cols))
    create_csv_writer(sorted_df).save(
        path, mode="overwrite" if replace else "errorifexists"
    )


def _is_metadata_file(name: str) -> bool:
    return name in ("_SUCCESS", "_temporary") or name.endswith(".crc")


def write_partitioned_report(
    report_df: DataFrame, path: str, partition_col: str, sort_cols: Sequence[str]
) -> None:
    """Write a report partitioned by ``partition_col`` in a single job, with one sorted file per partition.

    Spark escapes partition values, so a slash in a value does not create a nested directory.
    """
    partitioned_df = report_df.repartition(column(partition_col)).sortWithinPartitions(
        *columns([partition_col, *sort_cols])
    )
    create_csv_writer(partitioned_df).partitionBy(partition_col).save(path)
