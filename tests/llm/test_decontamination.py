"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import pytest

from tallyframe.llm import decontamination
from tallyframe.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.helpers import assert_rows_equal, get_physical_plan, start_shuffle_meter
from tests.llm.texts import EDGE_CASE_TEXTS, alphanumeric_words, make_random_words


def brute_force_contamination(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), bool(matched_positions)


@pytest.fixture
def benchmark_of(table, with_clashes):
    return lambda items: with_clashes(table("item_id bigint, text string", items))


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(10, 2**20), (10, 0), (3, 2**20)]
)
def test_contamination_report_matches_brute_force(
    corpus, benchmark_of, window, broadcast_bytes
):
    passages = [make_random_words(length, length) for length in range(1, 25)]
    passages += [
        make_random_words(30, 30, vocabulary=2),
        make_random_words(31, 7, vocabulary=2),
        ["z"] * 12,
        ["p", "q"] * 6,
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        items[12],
        (100, items[12][1]),
        (101, None),
        (102, "?!"),
        (None, "no id"),
        (103, "École"),
    ]
    texts = [
        make_random_words(40 + offset, offset)
        + words[offset:]
        + make_random_words(50, offset)
        for words in passages
        for offset in range(4)
    ]
    texts += [make_random_words(60 + i, 500, vocabulary=2) for i in range(5)]
    texts += [
        ["z"] * 40,
        ["q", "p"] * 20,
        make_random_words(70, 50_000) + passages[20] * 2,
    ]
    texts = [
        *map(" ".join, texts),
        ",\n".join(passages[15]).upper(),
        "has no id",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "clean"),
        (None, texts[60]),
        (None, "clean"),
    ]
    report = build_contamination_report(
        corpus(rows),
        benchmark_of(items),
        window=window,
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows_equal(report, brute_force_contamination(rows, items, window))
    assert not any(
        keyword in get_physical_plan(report)
        for keyword in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_reports_overlap_positions_and_drops_contaminated_documents(
    corpus, benchmark_of
):
    docs = corpus([(1, "x, A b c d"), (1, "a b"), (None, "b c d")])
    benchmark = benchmark_of([(7, "a b c d")])
    overlaps = find_overlaps(docs, benchmark, window=3).drop("text_hash")
    assert_rows_equal(overlaps, [(1, 7, 1, 4), (1, 7, 2, 5), (None, 7, 0, 3)])
    assert_rows_equal(
        drop_contaminated(docs, benchmark, window=3), docs.where("text = 'a b'")
    )


def test_handles_empty_benchmark_or_corpus(corpus, benchmark_of):
    assert_rows_equal(
        build_contamination_report(corpus([(1, "a b")]), benchmark_of([])),
        [(1, 2, 0, [], False)],
    )
    assert_rows_equal(
        build_contamination_report(corpus([]), benchmark_of([(1, "a b")])), []
    )


def test_non_broadcast_join_scans_once_with_low_shuffle_volume(
    spark, corpus, benchmark_of, tmp_path
):
    rows = [
        (doc_id, " ".join(make_random_words(doc_id, 1000))) for doc_id in range(300)
    ]
    items = [
        (length, " ".join(make_random_words(length, length))) for length in (3, 7, 30)
    ]
    corpus(rows).write.parquet(str(tmp_path / "docs"))
    get_shuffle_bytes = start_shuffle_meter(spark)
    docs = spark.read.parquet(str(tmp_path / "docs"))
    overlaps = find_overlaps(docs, benchmark_of(items), broadcast_bytes=0)
    assert get_physical_plan(overlaps).count("FileScan") == 1
    assert {row.doc_id for row in overlaps.collect()} == {3, 7, 30}
    assert get_shuffle_bytes() < 0.05 * sum(len(text) for _, text in rows)


def test_phrase_shared_by_many_items_does_not_cause_join_fan_out(corpus, benchmark_of):
    shared_phrase = " ".join(make_random_words(0, 10))
    docs = corpus([(doc_id, f"doc{doc_id} {shared_phrase}") for doc_id in range(100)])
    benchmark = benchmark_of(
        [(item_id, f"{shared_phrase} item{item_id}") for item_id in range(100)]
    )
    assert decontamination._find_window_matches(docs, benchmark).count() == 100
    report = build_contamination_report(docs, benchmark).select("n_hit", "item_ids")
    assert_rows_equal(report, [(10, list(range(100)))] * 100)
