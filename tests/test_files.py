"""Tests for CSV and JSON file I/O and the shared storage directory."""

import csv
import gzip
import itertools
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyframe import storage
from tallyframe.datasets.flights import rank_destinations
from tallyframe.datasets.tables import read_table
from tallyframe.jobs import flights
from tallyframe.jobs.ingest import CSV_HEADER
from tallyframe.literals import create_literal_df
from tallyframe.sources import csv_files, csv_records
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    settings,
    start_shuffle_meter,
)

EDGE_CASE_TEXT_STRATEGY = st.none() | st.text(
    "a ,\"'\\#\t\r\n\0é\U0001f600", max_size=5
)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY),
        min_size=50,
        max_size=100,
    )
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    output_dir = str(tmp_path_factory.mktemp("csv") / "rows")
    csv_files.create_csv_writer(
        create_literal_df(spark, rows, "a string, b string")
    ).save(output_dir)
    assert_rows_equal(csv_files.read_csv(spark, output_dir), rows)


def test_csv_round_trips_all_retail_types(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "retail_lines")
    csv_files.create_csv_writer(lines_df.repartition(3)).save(str(tmp_path / "lines"))
    assert_rows_equal(
        csv_files.read_csv(spark, f"{tmp_path}/lines/*.csv", lines_df.schema), lines_df
    )


def test_parses_nan_and_infinity_in_spark_and_python_formats(spark, tmp_path):
    texts = ["NaN", "Infinity", "-Infinity", "nan", "inf", "-inf"]
    (tmp_path / "rows.csv").write_text("\n".join(["price", *texts]))
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path), "price double"),
        [(float(text),) for text in texts],
    )


def test_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("price\n1.5\nfree\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        csv_files.read_csv(spark, str(tmp_path), "price double").collect()


def test_columns_are_resolved_by_per_file_header(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second [50%] {x}.csv").write_text("B,a\n4,3\n")
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path)), [("1", "2"), ("3", "4")]
    )
    assert_rows_equal(
        csv_files.read_csv_by_title(spark, str(tmp_path), "b int, a int"),
        [(2, 1), (4, 3)],
    )


@pytest.mark.parametrize("header", ["a,c", "a", "a,b,c", "a,b,A"])
def test_header_mismatch_error_includes_file_name(spark, tmp_path, header):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text(f"{header}\n")
    with pytest.raises(ValueError, match=r"second\.csv has the titles"):
        csv_files.read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
@pytest.mark.parametrize(
    ("field", "text"),
    [
        ('"a ""b"", c"', 'a "b", c'),
        ('5" nail', '5" nail'),
        ('"a\nb"', "a\nb"),
        ('"a\r\n\n \rb"', "a\r\n\n \rb"),
        ('"""\n1,""x""\n"""', '"\n1,"x"\n"'),
    ],
)
def test_parsing_is_independent_of_line_endings_and_split_size(
    spark, tmp_path, split_bytes, field, text
):
    line_endings = itertools.cycle(["\n", "\r\n", "\r\n\n", "\r", "\n  \n"])
    records = [
        "﻿",
        "text,id",
        *(f"{field if row_id % 3 else ''},{row_id}" for row_id in range(500)),
    ]
    (tmp_path / "rows.csv").write_text(
        "".join(map(str.__add__, records, line_endings)), newline=""
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = csv_files.read_csv(spark, str(tmp_path))
        assert df.columns == ["text", "id"]
        assert_rows_equal(
            df, [(text if row_id % 3 else None, str(row_id)) for row_id in range(500)]
        )


@pytest.mark.parametrize("field", ['"a,b"', '"a\nb"'])
def test_single_file_is_read_into_multiple_partitions(
    spark, tmp_path, large_table_plans, field
):
    (tmp_path / "rows.csv").write_text(
        "id,text\n" + "".join(f"{row_id},{field}\n" for row_id in range(500))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        df = csv_files.read_csv(spark, str(tmp_path), "id int, text string")
        assert len(set(collect_rows(df.selectExpr("spark_partition_id()")))) > 3


@pytest.mark.parametrize("body", ['1,"never closed\n2,x\n', '1,5" nail\n2,"a\nb"\n'])
def test_read_fails_on_ambiguous_quoting(spark, tmp_path, body):
    (tmp_path / "rows.csv").write_text("id,text\n" + body)
    with pytest.raises(Exception, match=r"stray or unclosed quote in .*rows\.csv"):
        csv_files.read_csv(spark, str(tmp_path)).collect()


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "n,x,day,time,code,odd,none\n1,2,2011-07-01,2011-07-01,007,2011-02-30,\n"
    )
    (tmp_path / "2.csv").write_text(
        "X,n,day,time,code,odd,none\nNaN,-9007199254740993,,2011-07-01 08:30,1,,\n"
    )
    types = [
        field.dataType.simpleString()
        for field in csv_files.infer_schema(spark, str(tmp_path))
    ]
    assert types == [
        "bigint",
        "double",
        "date",
        "timestamp_ntz",
        "string",
        "string",
        "string",
    ]
    df = csv_files.read_csv_with_inferred_schema(spark, str(tmp_path), {}).selectExpr(
        "n", "string(time)", "code"
    )
    assert_rows_equal(
        df,
        [
            (1, "2011-07-01 00:00:00", "007"),
            (-9007199254740993, "2011-07-01 08:30:00", "1"),
        ],
    )


def test_schema_inference_shares_regexes_across_columns(spark, tmp_path, monkeypatch):
    examples = {
        "bigint": ["0", "-0", "9", "-9223372036854775808"],
        "double": [
            "9223372036854775808",
            ".5",
            "-.5",
            "1.",
            "1.5e-10",
            "1e5",
            "NaN",
            "inf",
            "-Infinity",
        ],
        "date": ["2012-02-29"],
        "timestamp_ntz": ["2011-12-30 08:30", "2011-12-30T08:30:00.000001"],
        "string": [
            "2011-02-29",
            "2011-12-30 25:00",
            "1234-56-7",
            "007",
            "+1",
            " 1",
            "-",
            "/",
            "Inf",
            '""',
        ],
    }
    expected_types, texts = zip(
        *[(dtype, text) for dtype, texts in examples.items() for text in texts],
        strict=True,
    )
    (tmp_path / "1.csv").write_text(
        ",".join(f"c{n}" for n in range(len(texts))) + "\n" + ",".join(texts)
    )
    df_class, plans = type(spark.range(0)), []
    collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or collect(df),
    )
    schema = csv_files.infer_schema(spark, str(tmp_path))
    assert tuple(field.dataType.simpleString() for field in schema) == expected_types
    assert plans[-1].count("RLIKE") == 4


def test_top_destinations_match_in_sql_and_dataframe_api(spark, tmp_path):
    lines = ["007,1,5", "7,1,2", "7,2,3", ",1,5", '"",1,', "8,1,9"]
    (tmp_path / "2015.csv").write_text("\n".join([CSV_HEADER, *lines]))
    expected = [(1, "8", 9), (2, "007", 5), (3, "7", 5), (4, None, 5), (5, "", None)]
    assert (
        collect_rows(
            flights.report_top_destinations(spark, str(tmp_path), view="summaries")
        )
        == expected
    )
    assert collect_rows(rank_destinations(spark.table("summaries"))) == expected


@pytest.mark.parametrize("infer", [False, True])
def test_json_summaries_match_with_declared_or_inferred_schema(spark, tmp_path, infer):
    (tmp_path / "2015.json").write_text(
        '{"count":3,"DEST_COUNTRY_NAME":"A","extra":1}\n{"count":null}\n'
    )
    assert_rows_equal(
        flights.read_json_summaries(spark, str(tmp_path), infer=infer),
        [("A", None, 3), (None,) * 3],
    )


def make_stub_session(master, shared_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={storage.SHARED_DIR_CONFIG_KEY: shared_dir}
        ),
        checkpoint_dirs,
    )


def test_shared_dir_comes_from_session_config():
    session, checkpoint_dirs = make_stub_session("yarn", "hdfs:///shared")
    assert [storage.get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(make_stub_session(master, None)[0])


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert storage.get_shared_dir(make_stub_session("local[4]", None)[0]).startswith(
        str(tmp_path)
    )


def test_multiline_csv_shuffles_only_records_that_cross_splits(spark, tmp_path):
    rows = [(str(row_id), f"{row_id**7:x}") for row_id in range(20_000)]
    rows[9000] = ("9000", "many\nlines, " * 3000)
    with (tmp_path / "rows.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    get_shuffle_bytes = start_shuffle_meter(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert_rows_equal(csv_files.read_csv(spark, str(tmp_path)), rows)
    assert 0 < get_shuffle_bytes() < 0.05 * (tmp_path / "rows.csv").stat().st_size


def test_read_fails_when_quoted_field_exceeds_max_record_size(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "rows.csv").write_text(
        'id,note\n1,"open\n' + "2,plain\n" * 30_000 + '3,closed"\n'
    )
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 1000)
    with pytest.raises(Exception, match="stray or unclosed quote"):
        csv_files.read_csv(spark, str(tmp_path)).collect()


def test_reads_headers_from_plain_and_compressed_files(spark, tmp_path):
    (tmp_path / "a [1]%.csv").write_bytes(
        "\N{BYTE ORDER MARK}".encode() + b" \r\n" * 3000 + b"x,y\r1,2"
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"y,x\n4,3\n"))
    (tmp_path / "c.csv").write_bytes(b"\n\n")
    (tmp_path / "d.csv").write_bytes(b"y,x")
    headers = csv_records.read_headers(spark, str(tmp_path))
    assert [header.first_line for header in headers] == ["x,y", "y,x", "y,x"]
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path)), [("1", "2"), ("3", "4")]
    )
