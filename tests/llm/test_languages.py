"""Test the lattice against exhaustive segmentation and language identification against held-out labels."""

import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from tallyframe.llm.languages import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tallyframe.llm.lattice import Lattice, Vocabulary
from tallyframe.llm.queries import document_languages
from tallyframe.llm.tables import read_corpus_table
from tests.helpers import assert_rows_equal, simulate_executor_loss, collect_rows

PIECES = " a| ab|ab|aba|ba|bb| é|é|éa| ko|ko|ok".encode().split(b"|")


def enumerate_segmentations(word, pieces):
    if not word:
        return [[]]
    prefixes = [piece for piece in pieces if word.startswith(piece)]
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


def compute_word_probability(word, probs):
    return sum(
        math.prod(probs[piece] for piece in segmentation)
        for segmentation in enumerate_segmentations(word, probs)
    )


def compute_expected_counts(word_counts, probs):
    piece_counts = Counter()
    for word, count in word_counts.items():
        word_prob = compute_word_probability(word, probs)
        for segmentation in enumerate_segmentations(word, probs):
            for piece in segmentation:
                piece_counts[piece] += (
                    count
                    * math.prod(probs[segment] for segment in segmentation)
                    / word_prob
                )
    return piece_counts


def tokenize_words(text):
    return [
        f" {word}".encode() for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    ]


def make_synthetic_text(seed, syllables, n_words):
    """Generate text in a synthetic language built from ``syllables``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@pytest.fixture
def rank_file(tmp_path):
    lines = [
        f"{base64.b64encode(piece).decode()} {rank}\n"
        for rank, piece in enumerate(PIECES)
    ]
    (tmp_path / "pieces.tiktoken").write_text("".join(lines))
    return str(tmp_path / "pieces.tiktoken")


@pytest.fixture
def labelled(table, with_clashes):
    return lambda rows: with_clashes(
        table("lang string, text string", rows).coalesce(3)
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text("abé", min_size=1, max_size=4), max_size=12),
    st.lists(st.text("abé\x00?", max_size=7), max_size=6, unique=True),
)
def test_lattice_sums_over_all_segmentations(pieces, words):
    vocabulary = Vocabulary(piece.encode() for piece in pieces)
    models = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary)), 2)
    probs_by_model = [
        dict(zip(vocabulary.pieces.to_pylist(), model, strict=True)) for model in models
    ]
    word_counts = {word.encode(): count for count, word in enumerate(words, 1)}
    lattice = Lattice(vocabulary, pa.array(words, pa.string()))

    expected = [
        [compute_word_probability(word, probs) for probs in probs_by_model]
        for word in word_counts
    ]
    assert np.allclose(
        lattice.log_likelihoods(np.log(models.T)), np.log(expected).reshape(-1, 2)
    )
    piece_counts = compute_expected_counts(word_counts, probs_by_model[0])
    actual = lattice.expected_counts(
        np.log(models[0]), np.array(list(word_counts.values()))
    )
    assert np.allclose(actual, [piece_counts[piece] for piece in probs_by_model[0]])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("abé", min_size=1, max_size=3), max_size=12),
    st.lists(st.text("abé", max_size=80), max_size=5),
    st.integers(1, 20),
)
def test_lattice_results_are_independent_of_block_size(pieces, words, block_bytes):
    vocabulary, words = Vocabulary(piece.encode() for piece in pieces), [
        *words,
        "".join(pieces) * 3,
    ]
    log_probs = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(vocabulary)), 2).T
    )
    reference, chunked = (
        Lattice(vocabulary, pa.array(words), size) for size in (1000, block_bytes)
    )
    assert np.allclose(
        chunked.log_likelihoods(log_probs),
        reference.log_likelihoods(log_probs),
        rtol=1e-12,
    )
    args = log_probs[:, 0], np.arange(1, len(words) + 1)
    assert np.allclose(
        chunked.expected_counts(*args), reference.expected_counts(*args), rtol=1e-9
    )


def test_text_without_whitespace_is_scored_as_one_word():
    vocabulary = Vocabulary([b"aa"])
    log_probs = np.full((len(vocabulary), 2), -np.log(len(vocabulary)))
    log_probs[vocabulary.pieces.index(b" ").as_py(), 1] -= np.log(3)
    model = LanguageModel(vocabulary, ["x", "y"], np.zeros(2), log_probs)
    assert np.allclose(
        model.posteriors(pa.array(["a" * 5000, "語" * 5000])), [[0.75, 0.25]] * 2
    )


def test_long_word_does_not_underflow():
    vocabulary = Vocabulary([b"aa"])
    lattice = Lattice(vocabulary, pa.array(["a" * 5000]))
    log_probs = -np.log(2) * vocabulary.lengths * 10
    golden_ratio = (1 + math.sqrt(5)) / 2
    log_n_segmentations = 5001 * math.log(golden_ratio) - math.log(5) / 2
    assert lattice.log_likelihoods(log_probs)[0] == pytest.approx(
        log_n_segmentations - 50000 * math.log(2)
    )
    assert lattice.expected_counts(
        log_probs, np.ones(1)
    ) @ vocabulary.lengths == pytest.approx(5000)


def test_training_and_scores_match_reference_implementation(
    labelled, corpus, rank_file
):
    rows = [
        ("aa", make_synthetic_text(seed, ["ab", "ba", "A"], 8)) for seed in range(4)
    ] * 2
    rows += [
        ("kk", make_synthetic_text(seed, ["ko", "É", "ab"], 8) + "!1")
        for seed in range(3)
    ]
    ignored_rows = [(None, "ko ko"), ("zz", "12 34"), ("aa", None)]
    model = train_language_model(labelled(rows + ignored_rows), rank_file, rounds=2)

    texts = ["ab", "Ko, ab", "é2ba", "xyz"]
    joint_scores = []
    for language in ("aa", "kk"):
        train_texts = [text for lang, text in rows if lang == language]
        probs = dict.fromkeys(
            model.vocabulary.pieces.to_pylist(), 1 / len(model.vocabulary)
        )
        for _ in range(2):
            piece_counts = compute_expected_counts(
                Counter(word for text in train_texts for word in tokenize_words(text)),
                probs,
            )
            probs = {
                piece: 0.99 * piece_counts[piece] / piece_counts.total()
                + 0.01 / len(probs)
                for piece in probs
            }
        joint_scores.append(
            [
                len(train_texts)
                * math.prod(
                    compute_word_probability(w, probs) for w in tokenize_words(t)
                )
                for t in texts
            ]
        )
    expected = [
        (
            doc_id,
            "aa" if aa_score >= kk_score else "kk",
            max(aa_score, kk_score) / (aa_score + kk_score),
        )
        for doc_id, (aa_score, kk_score) in enumerate(zip(*joint_scores, strict=True))
    ]
    assert_rows_equal(
        identify_languages(corpus(list(enumerate(texts))), model), expected
    )


def test_handles_edge_cases_and_scores_long_texts_in_full(
    spark, labelled, corpus, rank_file
):
    syllable_by_lang = {"aa": "ab", "bb": "bb", "el": "λο", "kk": "ko", "zh": "語言"}
    examples = [
        (lang, make_synthetic_text(0, [syllable], 50))
        for lang, syllable in syllable_by_lang.items()
    ]
    model = train_language_model(labelled(examples), rank_file)
    simulate_executor_loss(spark)
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 -- \N{COMBINING ACUTE ACCENT} \U0001f600", "und"),
    ]
    cases += [(4, "ΛΟΛΟ", "el"), (4, "ΛΟΛΟ", "el"), (None, "語言", "zh")]
    cases += [
        (5, "ko" * 400_000 + "ab" * 800_000, "aa"),
        (6, "ab " * 200_000 + "ko " * 400_000, "kk"),
    ]
    actual = identify_languages(corpus([case[:2] for case in cases]), model)
    expected = [(doc_id, language, language == "und") for doc_id, _, language in cases]
    assert_rows_equal(actual.select("doc_id", "lang_pred", col("score") == 0), expected)
    # The first byte is deliberately invalid UTF-8.
    invalid_utf8_df = corpus([(1, "")]).withColumn(
        "text", unhex(lit("FF6B6F6B6F")).cast("string")
    )
    assert identify_languages(invalid_utf8_df, model).first().lang_pred == "kk"
    assert_rows_equal(identify_languages(corpus([]), model), [])


def test_save_and_load_preserves_scores(spark, labelled, corpus, rank_file, tmp_path):
    model = train_language_model(
        labelled([("aa", "abba ab"), ("kk", "koé")]), rank_file, rounds=1
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    docs = corpus([(1, "ab ko"), (2, "é")])
    assert collect_rows(identify_languages(docs, loaded_model)) == collect_rows(
        identify_languages(docs, model)
    )


def test_ties_are_broken_alphabetically_by_language(labelled, corpus, rank_file):
    model = train_language_model(
        labelled([("y", "ab"), ("x", "ab")]), rank_file, rounds=1
    )
    assert_rows_equal(identify_languages(corpus([(1, "ab")]), model), [(1, "x", 0.5)])


def test_empty_training_set_predicts_und_and_too_many_languages_raises(
    labelled, corpus, rank_file
):
    model = train_language_model(labelled([]), rank_file)
    assert_rows_equal(identify_languages(corpus([(1, "ab")]), model), [(1, "und", 0.0)])
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(
            labelled([("x", "ab"), ("y", "ab")]), rank_file, max_languages=1
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        document_languages(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    assert np.mean(collect_rows(held_out_df.selectExpr("lang_pred = lang"))) >= 0.95
