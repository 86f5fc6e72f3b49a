"""Tests for the quality and toxicity classifiers' held-out accuracy and training algorithms."""

import math
import operator
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, crc32, length, lit, when

from tallyframe.llm import logistic, quality, toxicity
from tallyframe.llm.arrays import lengths_to_bounds
from tallyframe.llm.ftrl import FtrlProximal
from tallyframe.llm.labelled import join_sampled_labels, sample_labels
from tallyframe.llm.logistic import fit_logistic, sigmoid, add_intercept
from tallyframe.llm.quality import drop_low_quality, score_quality, train_quality_model
from tallyframe.llm.quality_views import extract_feature_views
from tallyframe.llm.tables import SCHEMAS
from tallyframe.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_words

# Made-up words used as placeholders for insults.
INSULTS = ["grobnik", "snarfle", "wuzzock"]


def pages(docs):
    source = when(crc32("text") % 7 > 0, concat(lit("site"), crc32("text") % 5))
    return docs.withColumns(
        {"lang": lit(None).cast("string"), "source": source, "n_chars": length("text")}
    )


def make_page_text(doc_id):
    words = make_random_words(doc_id, 30 + doc_id % 90)
    low_quality_texts = [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(sorted(words[:5] * 20)),
    ]
    return low_quality_texts[doc_id % 3] if doc_id % 4 == 0 else " ".join(words)


@pytest.mark.parametrize("sources_tell", [False, True])
def test_co_training_classifies_unlabelled_documents_by_quality(
    corpus, table, sources_tell
):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, " ".join(make_random_words(0, 100_000))),
        (None, make_page_text(1)),
        (1, make_page_text(1)),
    ]
    docs = pages(
        corpus(
            [
                *((doc_id, make_page_text(doc_id)) for doc_id in range(600)),
                *edge_case_rows,
            ]
        )
    )
    if sources_tell:
        docs = docs.withColumn(
            "source", when(col("doc_id") % 4 == 0, "farm").otherwise(col("source"))
        )
    labels = table(
        "doc_id bigint, quality int",
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)],
    )
    model = train_quality_model(docs, labels, rounds=2, pseudo_labels_per_round=100)
    # A view contributes pseudo-labels only to the extent that its features are predictive.
    assert [100 < count <= 200 for count in model.pseudo_labels] == [sources_tell, True]
    scored_rows = collect_rows(score_quality(docs, model))
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == 600 + len(edge_case_rows) and all(
        0 <= score <= 1 and keep == (score >= 0.5) for _, score, keep in scored_rows
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == (doc_id % 4 > 0) for doc_id in range(80, 600)]
        )
        >= 0.98
    )
    assert [scores[doc_id] for doc_id in (1000, 1001, 1002)] == [0, 0, 0] and scores[
        None
    ] == scores[1]
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, _, keep in scored_rows if keep],
    )


def test_models_trained_on_empty_corpus_give_neutral_scores(corpus, table):
    labels = table("doc_id bigint, quality int, toxic int", [(9, 0, 1)])
    empty_df = pages(corpus([]))
    docs = pages(corpus([(1, "some words")]))
    quality_model = train_quality_model(empty_df, labels, rounds=1)
    toxicity_model = train_toxicity_model(empty_df, labels)
    assert_rows_equal(score_quality(docs, quality_model), [(1, 0.5, True)])
    assert_rows_equal(score_toxicity(docs, toxicity_model), [(1, 0.5)])
    assert_rows_equal(score_quality(empty_df, quality_model), [])
    assert_rows_equal(score_toxicity(empty_df, toxicity_model), [])


def make_comment_text(doc_id):
    """Generate a comment. Every fifth is toxic, containing an insult or a skip-gram of two harmless words."""
    rng = random.Random(doc_id)
    words = make_random_words(doc_id, 60, vocabulary=800)
    toxic_words = rng.choice([[rng.choice(INSULTS)], ["go", words[0], "away"]])
    words[20:20] = toxic_words if doc_id % 5 == 0 else ["away", *words[:5], "go"]
    return " ".join(words)


def test_toxicity_is_learned_from_words_and_skip_grams(corpus, table):
    long_text = " ".join(make_random_words(0, 100_000, vocabulary=50_000))
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (3000, long_text),
        (3001, f"{long_text} Grobnik, SNARFLE!"),
    ]
    rows = [
        *((doc_id, make_comment_text(doc_id)) for doc_id in range(1500)),
        *edge_case_rows,
        (None, make_comment_text(5)),
        (5, make_comment_text(5)),
    ]
    labels = table(
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000)],
    )
    model = train_toxicity_model(corpus(rows), labels)
    scored_rows = collect_rows(score_toxicity(corpus(rows), model))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and len(model.features) < 50
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.7) == (doc_id % 5 == 0)
                for doc_id in range(1000, 1500)
            ]
        )
        >= 0.99
    )
    assert scores[2000] == scores[2001] == pytest.approx(sigmoid(model.intercept))
    assert scores[None] == scores[5]
    assert scores[3000] < 0.3 and scores[3001] >= 0.7


def test_detects_unseen_insult_variants_by_stem(corpus, table):
    def make_text(doc_id):
        stem = INSULTS[0] if doc_id % 5 == 0 else "harmless"
        return " ".join(
            [*make_random_words(doc_id, 40, vocabulary=800), f"{stem}{doc_id}"]
        )

    docs = corpus([(doc_id, make_text(doc_id)) for doc_id in range(600)])
    labels = table(
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)],
    )
    flagged_df = score_toxicity(docs, train_toxicity_model(docs, labels)).filter(
        "doc_id >= 400 AND score >= 0.7"
    )
    assert_rows_equal(
        flagged_df.select("doc_id"), [(doc_id,) for doc_id in range(400, 600, 5)]
    )


def test_learns_rare_insult_despite_long_toxic_duplicates(corpus, table):
    # The duplicates share about 600,000 word pairs, each more frequent and more significant than the insult.
    duplicate_texts = [" ".join(make_random_words(0, 200_000))] * 4
    insult_texts = [f"{INSULTS[0]} {word}" for word in ("one", "two", "three")]
    clean_texts = [
        *(" ".join(make_random_words(seed, 10)) for seed in range(1, 200)),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate([*duplicate_texts, *insult_texts, *clean_texts]))
    labels = table(
        "doc_id bigint, toxic int", [(doc_id, int(doc_id < 7)) for doc_id, _ in rows]
    )
    model = train_toxicity_model(corpus(rows), labels)
    eval_df = corpus(
        [(0, f"you {INSULTS[0]}"), (1, "you there"), (2, duplicate_texts[0])]
    )
    scores = dict(collect_rows(score_toxicity(eval_df, model)))
    assert scores[0] >= 0.7 and scores[1] < 0.3 and scores[2] >= 0.7


def test_labelled_sample_is_bounded_and_deduplicated_by_id(corpus, table):
    docs = corpus(
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    ).select("doc_id", "text")
    labels = table(
        "doc_id bigint, toxic int",
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)],
    )
    assert_rows_equal(
        join_sampled_labels(docs, sample_labels(docs, labels, "toxic", 10)),
        [(1, 1, "a"), (2, 0, None)],
    )
    assert sample_labels(docs, labels, "toxic", 1).count() == 1


def test_ftrl_zeroes_noise_features_and_keeps_informative_feature():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(2000, bool), rng.random((2000, 30)) < 0.2])
    learner = FtrlProximal(np.full(31, 0.5), np.append(0, np.full(30, 30.0)))
    learner.fit(
        np.nonzero(features)[1],
        lengths_to_bounds(features.sum(axis=1)),
        features[:, 1].astype(int),
        epochs=2,
    )
    intercept, signal_weight, *noise_weights = learner.weights()
    assert (
        intercept < -2
        and intercept + signal_weight > 2
        and np.count_nonzero(noise_weights) == 0
    )


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = add_intercept(*rng.normal(size=(2, 20_000)))
    labels = rng.random(20_000) < sigmoid(features @ [2.0, -1.0, 0.5])
    assert fit_logistic(features, labels, 0.01) == pytest.approx(
        [2.0, -1.0, 0.5], abs=0.1
    )


def test_logistic_regression_matches_gradient_descent_and_logs_non_convergence(
    monkeypatch, caplog
):
    rng = random.Random(0)
    rows = [[rng.gauss(0, 1), rng.gauss(0, 1), 1.0] for _ in range(40)]
    labels, weights = [int(x + rng.gauss(0, 1) > y) for x, y, _ in rows], [0.0] * 3
    for _ in range(500):
        logits = [sum(map(operator.mul, row, weights)) for row in rows]
        errors = [
            1 / (1 + math.exp(-logit)) - label
            for logit, label in zip(logits, labels, strict=True)
        ]
        gradients = [
            sum(map(operator.mul, errors, column)) for column in zip(*rows, strict=True)
        ]
        weights = [
            weight - 0.05 * (grad + weight)
            for weight, grad in zip(weights, gradients, strict=True)
        ]
    assert fit_logistic(np.array(rows), np.array(labels), 1.0) == pytest.approx(
        weights, abs=1e-3
    )
    monkeypatch.setattr(logistic, "_NEWTON_STEPS", 1)
    fit_logistic(np.array(rows), np.array(labels), 1.0)
    assert caplog.text.count("still improving") == 1


def test_ftrl_matches_published_per_example_update_rule():
    rng = random.Random(0)
    learning_rate = 0.5
    l1 = 0.4
    learner = FtrlProximal(np.full(6, learning_rate), np.full(6, l1))
    z = [0.0] * 6
    grad_sq_sums = [0.0] * 6

    def compute_weight(feature):
        soft_thresholded = math.copysign(max(abs(z[feature]) - l1, 0), -z[feature])
        return soft_thresholded * learning_rate / (1 + math.sqrt(grad_sq_sums[feature]))

    for _ in range(200):
        features = rng.sample(range(6), 3)
        label = int(0 in features or rng.random() < 0.1)
        learner.update(np.array(features), np.array([0, 3]), np.array([label]))
        error = 1 / (1 + math.exp(-sum(map(compute_weight, features)))) - label
        for feature in features:
            norm_delta = math.sqrt(grad_sq_sums[feature] + error**2) - math.sqrt(
                grad_sq_sums[feature]
            )
            z[feature] += error - norm_delta / learning_rate * compute_weight(feature)
            grad_sq_sums[feature] += error**2
    assert learner.weights() == pytest.approx(
        [compute_weight(feature) for feature in range(6)]
    )


def test_cross_validation_penalizes_underfitting_and_sample_respects_byte_limit(
    corpus, table
):
    docs = corpus([(doc_id, make_comment_text(doc_id)) for doc_id in range(600)])
    labels = table(
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)],
    )
    baseline_params = toxicity.Hyperparameters(10, 0.1)
    underfit_params = toxicity.Hyperparameters(10, 1e6)
    losses = toxicity.cross_validate(
        docs, labels, [baseline_params, underfit_params], folds=2
    )
    assert losses[baseline_params] < 0.1 < 0.4 < losses[underfit_params]
    sample = toxicity._sample_labelled_examples(docs, labels, 600, 10_000).collect()
    assert 9000 < sum(len(row.text) for row in sample) <= 10_000


def test_co_training_propagates_labels_between_views(table):
    """Labels cover one topic and one site per class, so the others must be learned from pseudo-labels."""

    def make_document(doc_id):
        label = doc_id % 2
        topic = doc_id // 2 % 2
        site = doc_id // 4 % 2
        text = " ".join(
            f"{'bgxy'[2 * topic + label] * 3}{word}"
            for word in make_random_words(doc_id, 60, vocabulary=9)
        )
        return (
            doc_id,
            text,
            "en",
            ["spam", "wiki", "scam", "news"][2 * site + label],
            400,
        )

    docs = table(SCHEMAS["documents"], [make_document(doc_id) for doc_id in range(800)])
    labels = table(
        "doc_id bigint, quality int", [(n, n % 2) for n in range(160) if n % 8 < 2]
    )

    def compute_min_true_class_prob(rounds):
        model = train_quality_model(docs, labels, rounds=rounds)
        scores = score_quality(docs.filter("doc_id % 8 >= 6"), model)
        return min(
            score if doc_id % 2 else 1 - score
            for doc_id, score, _ in collect_rows(scores)
        )

    assert (
        compute_min_true_class_prob(rounds=0) < 0.6
        and compute_min_true_class_prob(rounds=2) > 0.9
    )


def test_select_top_ranked_keeps_highest_ranks_without_splitting_ties(table):
    rng = random.Random(0)
    ranks = [(rng.choice([7, 7, 9]) << 48) + rng.randrange(2**20) for _ in range(500)]
    candidates = (
        [(label, rank) for label in (2, 3, 4) for rank in ranks]
        + [(5, 8)]
        + [(5, 6)] * 3
    )
    selected_df = quality._select_top_ranked(
        table("label int, rank bigint", candidates), {2: 300, 3: 0, 4: 900, 5: 3}
    )
    expected = (
        [(2, rank) for rank in sorted(ranks)[-300:]]
        + [(4, rank) for rank in ranks]
        + [(5, 8)]
    )
    assert_rows_equal(selected_df, expected)


def test_metadata_view_is_independent_of_text_content():
    texts, metadata_columns = (
        pa.array(["Plain words\nhere", "$$$ 1111 AA\n####"]),
        [pa.array(["en"] * 2)] * 2,
    )
    content, metadata = extract_feature_views(
        texts, *metadata_columns, pa.array([16, 16])
    )
    assert (metadata[0] == metadata[1]).all() and (content[0] != content[1]).any()
