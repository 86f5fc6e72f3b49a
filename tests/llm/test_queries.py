"""Tests for the queries and corpus pipeline, using generated sample data and small hand-built datasets."""

import os
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyframe.llm import queries
from tallyframe.llm.tables import SCHEMAS, read_corpus_table
from tallyframe.llm.tasks import store
from tallyframe.llm.tokens import ID_TYPE
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    simulate_executor_loss,
    collect_rows,
)
from tests.llm.texts import EDGE_CASE_TEXTS, apply_random_edits, make_random_words

QUERIES_WITH_SQL = [
    "near_duplicate_components",
    "benchmark_contamination",
    "repeated_passages",
]

RESULT_COLUMNS = {
    "license_mentions": "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:string,labels:string,score:double",
    "embedding_neighbours": "query_id:bigint,rank:int,vec_id:bigint,score:double",
    "packed_pieces": "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint",
    "token_file_index": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "url_verdicts": "page_id:bigint,host:string,path:string,rule:string,verdict:string,block_chance:double",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        getattr(queries, f"{name.upper()}_SQL"),
        sample_dir,
    )


@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_query_returns_rows_with_expected_schema(spark, sample_dir, name):
    result = getattr(queries, name)(spark, sample_dir)
    assert (
        result.schema.simpleString() == f"struct<{RESULT_COLUMNS[name]}>"
        and collect_rows(result)
    )


def test_classifiers_meet_accuracy_threshold(spark, sample_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.document_toxicity(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert np.mean(collect_rows(held_out_df.selectExpr("predicted = toxic"))) >= 0.95
    quality_df = queries.document_quality(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert np.mean(collect_rows(quality_df.selectExpr("keep = (quality = 1)"))) >= 0.95


@pytest.fixture
def data_folder(table, tmp_path):
    def write_tables(**tables):
        for name in ("documents", "labels", "benchmark"):
            pq.write_table(
                pa.table(table(SCHEMAS[name], tables.get(name, [])).toArrow()),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_case_texts(spark, data_folder, name):
    texts = [
        *EDGE_CASE_TEXTS,
        " \n".join(make_random_words(0, 30)),
        "\t".join(make_random_words(0, 40)) + "\r\n",
    ] * 2
    data_dir = data_folder(
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
        benchmark=[(9, "one"), (10, "two, three"), (11, None)],
    )
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        getattr(queries, f"{name.upper()}_SQL"),
        data_dir,
    )


def test_license_mentions_summarises_each_document(spark, data_folder):
    texts = [None, "see the MIT license or CC-BY-SA, or the mit License"]
    data_dir = data_folder(
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ]
    )
    expected = [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 12, 3, 2, 10, "cc-by,mit", "cc-by,cc-by-sa,mit", 0.85),
    ]
    assert_rows_equal(queries.license_mentions(spark, data_dir), expected)


def test_each_stage_removes_only_targeted_content(
    spark, data_folder, with_clashes, token_ids
):
    clean = {doc_id: " ".join(make_random_words(doc_id, 200)) for doc_id in range(60)}
    clean[59] = " ".join(make_random_words(59, 40_000))
    low_quality = {
        doc_id: "$$$ ".join(make_random_words(doc_id, 200))
        for doc_id in range(100, 130)
    }
    unique_text = " ".join(make_random_words(201, 150))
    question = " ".join(make_random_words(202, 12))
    injected = {
        200: " ".join(apply_random_edits(make_random_words(1, 200), 0, 2)),
        201: f"{' '.join(make_random_words(2, 60))} {unique_text}",
        202: f"{' '.join(make_random_words(203, 200))} {question}",
        203: None,
        204: "",
    }
    rows = [
        *(clean | low_quality | injected).items(),
        (3, clean[3]),
        (None, " ".join(make_random_words(204, 200))),
    ]
    data_dir = data_folder(
        documents=[
            (doc_id, text, "en", None, None if text is None else len(text))
            for doc_id, text in rows
        ],
        labels=[
            (doc_id, int(doc_id in clean), None)
            for doc_id in [*range(40), *range(100, 120)]
        ],
        benchmark=[(1, question)],
    )
    docs = with_clashes(read_corpus_table(spark, data_dir, "documents"))
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs = output_df
    assert removed_ids == [[*low_quality, 203, 204], [3, 200], [], [202]]
    expected = clean | {201: unique_text, None: rows[-1][1]}
    assert_rows_equal(
        docs.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )
    packed = dict.fromkeys(expected, b"")
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("start").collect()
    ):
        packed[piece.doc_id] += piece.ids
    assert packed == {
        doc_id: np.array([*token_ids(text), 1], ID_TYPE).tobytes()
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:-1]])
def test_downstream_stages_keep_null_and_blank_texts(spark, data_folder, stage):
    rows = [
        (doc_id, text, None, None, text and len(text))
        for doc_id, text in enumerate([None, " ", None])
    ]
    rows.append((9, "", None, None, 0))
    data_dir = data_folder(documents=rows, benchmark=[(1, ""), (2, "word")])
    assert_rows_equal(
        stage(spark, read_corpus_table(spark, data_dir, "documents"), data_dir), rows
    )


def test_pipeline_runs_on_empty_tables(spark, data_folder):
    assert_rows_equal(corpus_pipeline.run(spark, data_folder()), [])


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.document_quality,
        queries.token_file_index,
        queries.document_toxicity,
        queries.url_verdicts,
        queries.document_languages,
        corpus_pipeline.run,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.embedding_neighbours,
        queries.benchmark_contamination,
    ],
)
def test_executor_loss_does_not_change_results(
    spark, sample_dir, large_table_plans, query
):
    expected = query(spark, sample_dir).collect()
    row_iterator = query(spark, sample_dir).toLocalIterator()
    first_half = list(islice(row_iterator, len(expected) // 2))
    simulate_executor_loss(spark)
    assert_rows_equal([*first_half, *row_iterator], expected)
