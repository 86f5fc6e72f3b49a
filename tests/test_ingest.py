"""Tests for raw line ingestion, checked against Python's JSON parser. All corrupt lines are synthetic."""

import json
from collections import defaultdict

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyframe.datasets.tables import SCHEMAS, read_table
from tallyframe.jobs import ingest
from tallyframe.literals import create_literal_df
from tallyframe.plans import raw_flights
from tallyframe.sources.text_files import read_numbered_lines
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    settings,
    collect_sql_rows,
)


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def infer_type_name(value):
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {
        str: "string",
        float: "double",
        bool: "boolean",
        list: "array",
        dict: "struct",
    }.get(type(value))


def get_expected_outcome(text):
    record = parse_json_object(text)
    if record is None:
        return "malformed", None, None, None
    values = [
        record.get(name)
        for name in ("DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count")
    ]
    declared_types = ["string", "string", "bigint"]
    if any(
        infer_type_name(value) not in (None, dtype)
        for value, dtype in zip(values, declared_types, strict=True)
    ):
        return "bad_type", None, None, None
    return ("no_count", None, None, None) if values[2] is None else ("ok", *values)


def get_expected_schema(texts):
    types_by_field = defaultdict(list)
    for text in texts:
        for name, value in (parse_json_object(text) or {}).items():
            types_by_field[name] += [] if value is None else [infer_type_name(value)]
    schema = []
    for name, types in types_by_field.items():
        widened_type = "double" if set(types) == {"bigint", "double"} else "string"
        schema.append(
            (name, types[0] if len(set(types)) == 1 else widened_type, len(types))
        )
    return schema


def test_json_ingest(spark, data_dir):
    lines = collect_sql_rows("FROM flight_json_lines", data_dir)
    expected = [
        (name, line_no, *get_expected_outcome(text))
        for name, line_no, text in lines
        if text.strip(" ")
    ]
    assert_rows_equal(raw_flights.flight_json_ingest(spark, data_dir), expected)


def test_json_schema_inference(spark, data_dir):
    texts = [text for *_, text in collect_sql_rows("FROM flight_json_lines", data_dir)]
    schema_df = raw_flights.flight_json_schema_discovery(spark, data_dir)
    assert get_physical_plan(schema_df).count("from_json") == 1
    assert_rows_equal(schema_df, get_expected_schema(texts))


def test_duplicate_json_key_is_counted_once_per_line(table):
    lines_df = table(SCHEMAS["flight_json_lines"], [("a", 1, '{"count":1,"count":2}')])
    assert collect_rows(ingest.infer_json_schema(lines_df)) == [("count", "bigint", 1)]


JSON_VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text('as"\\{}\n é', max_size=4),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text("ab", max_size=1), inner, max_size=2),
    max_leaves=4,
)


@st.composite
def damaged_json(draw):
    text = json.dumps(
        draw(
            st.dictionaries(st.text('ab"', max_size=2), JSON_VALUE_STRATEGY, max_size=3)
        )
    )
    offset = draw(st.integers(0, len(text)))
    return text[:offset] + draw(st.sampled_from(["", "", *'"\\,]} '])) + text[offset:]


@hypothesis_settings(max_examples=15, deadline=None, derandomize=True)
@given(texts=st.lists(damaged_json(), min_size=20, max_size=40))
def test_schema_inference_matches_python_on_corrupt_lines(spark, texts):
    lines_df = create_literal_df(spark, [(text,) for text in texts], "line_text string")
    assert_rows_equal(ingest.infer_json_schema(lines_df), get_expected_schema(texts))


def test_ingest_separates_valid_and_rejected_records(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "flight_json_lines")
    output_dir = str(tmp_path / "load")
    outcomes_df = ingest.ingest_json_lines(lines_df, output_dir)
    assert_rows_equal(
        ingest.read_valid_records(spark, output_dir),
        outcomes_df.filter("status = 'ok'").drop("status"),
    )
    rejected_df = outcomes_df.filter("status <> 'ok'").select(
        "file_name", "line_no", "status"
    )
    assert_rows_equal(
        ingest.read_rejected_records(spark, output_dir),
        rejected_df.join(lines_df, ["file_name", "line_no"]),
    )
    count_field = spark.read.parquet(f"{output_dir}/status=ok").schema["flight_count"]
    assert count_field.metadata == ingest.SUMMARY_SCHEMA["flight_count"].metadata != {}


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "deeper").mkdir()
    files = {"a.csv": [f"line {i}" for i in range(500)], "deeper/b.csv": ["x", "", "x"]}
    for name, texts in files.items():
        (tmp_path / name).write_text("\n".join(texts) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        actual = collect_rows(read_numbered_lines(spark, str(tmp_path)))
    assert_rows_equal(
        [
            (path.split(f"{tmp_path}/")[1], line_no, text)
            for path, line_no, text in actual
        ],
        [
            (name, line_no, text)
            for name, texts in files.items()
            for line_no, text in enumerate(texts, 1)
        ],
    )
