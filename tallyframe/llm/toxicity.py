"""A toxicity classifier: FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

Unigram features include both whole words and their stems. Features are binary, so a long text does not
dilute a single insult. Spark counts the features in the labelled documents, and only those that are
significantly more common in toxic documents are selected. L1 regularization prunes them further, and the
remaining weights are broadcast for scoring.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from tallyframe.llm.arrays import (
    lengths_to_bounds,
    distinct_per_row,
    from_binary,
    bounds_to_row_indices,
    find_run_bounds,
    to_binary,
)
from tallyframe.llm.bloom import split_by_bloom_filter
from tallyframe.llm.ftrl import FtrlProximal
from tallyframe.llm.labelled import join_sampled_labels, sample_labels
from tallyframe.llm.logistic import sigmoid
from tallyframe.llm.tasks import map_chunks, store, make_text_udf
from tallyframe.llm.words import ALPHANUMERIC, combine_hashes, hash_bytes, split_words

MAX_LABELLED_DOCS = 30_000
MAX_LABELLED_BYTES = 128 * 2**20

# Word pairs at these distances are features: distance 1 gives bigrams, the others skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
# Word prefixes of these byte lengths are also features, so that rare inflections share statistics.
_STEM_BYTES = (5, 7)
# Likelihood-ratio (G-test) statistic above which a feature counts as more common in toxic documents.
_SIGNIFICANCE_THRESHOLD = 8.0
_FILTER_SLOTS = 2**22


class ToxicityModel(NamedTuple):
    """The sorted hashes of the features with non-zero weights, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


class Hyperparameters(NamedTuple):
    """Learning rate and L1 regularization strength."""

    learning_rate: float
    l1: float


HYPERPARAMETER_GRID = tuple(
    Hyperparameters(rate, l1) for rate in (1, 3, 10, 30) for l1 in (0.03, 0.1, 0.3, 1)
)
# The sparsest candidate whose ``cross_validate`` loss was within 1% of the minimum.
DEFAULT_HYPERPARAMETERS = Hyperparameters(10, 0.1)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_docs: int = MAX_LABELLED_DOCS,
    max_labelled_bytes: int = MAX_LABELLED_BYTES,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    epochs: int = 8,
) -> ToxicityModel:
    """Train on the full texts of a sample of the documents that have ``labels`` (``doc_id``, ``toxic``).

    The sample is limited to ``max_labelled_docs`` documents and ``max_labelled_bytes`` of text, which also
    bounds the model size. Every feature in two or more toxic examples is tested, and all significant ones are
    used for training. With no labels, the model scores every text as 0.5.
    """
    return _fit(
        _sample_labelled_examples(docs, labels, max_labelled_docs, max_labelled_bytes),
        [params],
        epochs,
    )[0]


def cross_validate(
    docs: DataFrame,
    labels: DataFrame,
    param_grid: Sequence[Hyperparameters] = HYPERPARAMETER_GRID,
    folds: int = 4,
    epochs: int = 8,
) -> dict[Hyperparameters, float]:
    """Return the mean held-out log loss for each entry in ``param_grid``. Pass only training labels."""
    examples = _sample_labelled_examples(
        docs, labels, MAX_LABELLED_DOCS, MAX_LABELLED_BYTES
    )
    fold_col = pmod(F.hash("doc_id"), lit(folds))
    losses = np.zeros(len(param_grid))
    for fold in range(folds):
        models = _fit(examples.filter(fold_col != fold), param_grid, epochs)
        scores = [_score_column(docs, model) for model in models]
        scored_df = examples.filter(fold_col == fold).select(
            "label", array(*scores).alias("scores")
        )
        true_label_prob = when(col("label") == 1, col("col")).otherwise(1 - col("col"))
        scores_by_model = scored_df.select("label", posexplode("scores")).groupBy("pos")
        for model_index, loss in scores_by_model.agg(
            F.sum(-log(true_label_prob + 1e-12))
        ).collect():
            losses[model_index] += loss
    return dict(
        zip(param_grid, (losses / max(examples.count(), 1)).tolist(), strict=True)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each row of ``docs``.

    The score depends only on the full text. A text that is null or has no words gets the intercept-only score.
    Rows are scored independently, so duplicate rows and null ids pass through. Other columns are ignored.
    """
    return docs.select("doc_id", _score_column(docs, model).alias("score"))


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    score_fn = partial(
        _score_texts, _broadcast_index(docs, model.features), weights, model.intercept
    )
    return make_text_udf(docs.sparkSession, score_fn, "double")("text")


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample labelled documents, truncating the sample in hash order so its text fits in ``max_bytes``."""
    texts = docs.select("doc_id", "text")
    examples = store(
        join_sampled_labels(texts, sample_labels(texts, labels, "toxic", max_rows)),
        "examples",
    )
    sizes = examples.select(
        xxhash64("doc_id"), zeroifnull(octet_length("text"))
    ).toArrow()
    id_hashes, lengths = (
        column.to_numpy() for column in sizes.sort_by(sizes.column_names[0]).columns
    )
    excess_hashes = id_hashes[np.cumsum(lengths) > max_bytes]
    return (
        examples.filter(xxhash64("doc_id") < int(excess_hashes[0]))
        if len(excess_hashes)
        else examples
    )


def _fit(
    examples: DataFrame, param_grid: Sequence[Hyperparameters], epochs: int
) -> list[ToxicityModel]:
    vocabulary, importances = _select_significant_features(examples)
    encode_fn = partial(_encode_examples, _broadcast_index(examples, vocabulary))
    encoded_df = map_chunks(
        examples, encode_fn, "doc_id bigint, label int, features binary"
    )
    table = encoded_df.toArrow().sort_by("doc_id")
    features, bounds = from_binary(table["features"], np.int32)
    # Model the intercept as an extra, unregularized feature that is present in every example.
    features = np.insert(features, bounds[1:], len(vocabulary))
    bounds = bounds + np.arange(len(bounds))
    models = []
    for learning_rate, l1 in param_grid:
        optimizer = FtrlProximal(
            np.append(learning_rate * importances**2, 1), np.append(l1 / importances, 0)
        )
        optimizer.fit(features, bounds, table["label"].to_numpy(), epochs)
        *weights, intercept = optimizer.weights()
        nonzero_indices = np.flatnonzero(weights)
        models.append(
            ToxicityModel(
                vocabulary[nonzero_indices],
                np.array(weights)[nonzero_indices],
                float(intercept),
            )
        )
    return models


class _FeatureIndex:
    """Looks up text features in a sorted vocabulary. A bitmap prefilter rejects most non-matches first."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self._may_hold = np.zeros(_FILTER_SLOTS, bool)
        self._may_hold[vocabulary & (_FILTER_SLOTS - 1)] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, feature index) pairs in ascending order."""
        pairs = []
        for rows, features in _extract_features(texts):
            candidates = np.flatnonzero(self._may_hold[features & (_FILTER_SLOTS - 1)])
            feature_indices = np.searchsorted(
                self.vocabulary[:-1], features[candidates]
            )
            pairs.append(
                ((rows[candidates] << 32) | feature_indices)[
                    self.vocabulary[feature_indices] == features[candidates]
                ]
            )
        pairs = np.sort(np.concatenate(pairs))
        return np.divmod(pairs[find_run_bounds(pairs)[:-1]], 2**32)


def _broadcast_index(df: DataFrame, vocabulary: np.ndarray) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(_FeatureIndex(vocabulary))


def _extract_features(texts: pa.Array):
    """Yield the row indices and 64-bit hashes of all occurrences of each feature type."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    rows = bounds_to_row_indices(words.bounds)
    yield rows, words.hashes.view(np.int64)
    for stem_length in _STEM_BYTES:
        long_words = np.flatnonzero(words.stops - words.starts > stem_length)
        stem_hashes = hash_bytes(
            words.data, words.starts[long_words], words.starts[long_words] + stem_length
        )
        yield rows[long_words], combine_hashes(stem_hashes, stem_length).view(np.int64)
    for distance in _PAIR_DISTANCES:
        is_same_doc = rows[:-distance] == rows[distance:]
        pair_hashes = combine_hashes(
            words.hashes[:-distance] + np.uint64(distance), words.hashes[distance:]
        )
        yield rows[distance:][is_same_doc], pair_hashes[is_same_doc].view(np.int64)


def _select_significant_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are significantly more common in toxic examples, and their importances.

    Importance is a smoothed log-count ratio, as in Wang and Manning (2012). It shrinks to zero towards the
    significance threshold, and is normalized to at most 1.
    """
    label_counts = dict(examples.groupBy("label").count().collect())
    total_toxic = label_counts.get(1, 0) + 1
    total_clean = label_counts.get(0, 0) + 1
    toxic, clean = col("toxic"), col("clean")
    observed = [toxic, clean, total_toxic - toxic, total_clean - clean]
    doc_freq = (toxic + clean) / (total_toxic + total_clean)
    expected = [
        total_toxic * doc_freq,
        total_clean * doc_freq,
        total_toxic * (1 - doc_freq),
        total_clean * (1 - doc_freq),
    ]
    g_statistic = 2 * sum(
        obs * log(greatest(obs, lit(1)) / exp)
        for obs, exp in zip(observed, expected, strict=True)
    )
    log_ratio = log(toxic / total_toxic) - log((clean + 1) / total_clean)
    significant_features = (
        _count_features_by_label(examples)
        .filter((g_statistic > _SIGNIFICANCE_THRESHOLD) & (log_ratio > 0))
        .select(
            "feature",
            (log_ratio * (1 - _SIGNIFICANCE_THRESHOLD / g_statistic)).alias("strength"),
        )
        .toArrow()
        .sort_by("feature")
    )
    features, importances = (
        column.to_numpy() for column in significant_features.columns
    )
    return features, importances / importances.max(initial=1e-9)


def _count_features_by_label(examples: DataFrame) -> DataFrame:
    """Return the ``toxic`` and ``clean`` document counts of each ``feature`` in two or more toxic examples."""
    clean_partials, toxic_partials = (
        map_chunks(subset.select("text"), _count_features, "feature bigint, n bigint")
        for subset in (examples.filter("label = 0"), examples.filter("label = 1"))
    )
    toxic_totals = toxic_partials.groupBy("feature").agg(F.sum("n").alias("toxic"))
    toxic_counts = store(toxic_totals.filter("toxic > 1"), "toxic_counts")
    # Most features of clean examples never occur in a toxic one, so filter them out before the shuffle.
    clean_candidates, _ = split_by_bloom_filter(
        clean_partials, col("feature"), toxic_counts.select("feature")
    )
    clean_counts = clean_candidates.groupBy("feature").agg(F.sum("n").alias("clean"))
    return toxic_counts.join(clean_counts, "feature", "left").fillna({"clean": 0})


def _count_features(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Return the document frequency of each feature within a chunk."""
    rows, features = map(
        np.concatenate, zip(*_extract_features(docs["text"]), strict=True)
    )
    doc_features, _ = distinct_per_row(
        features[np.argsort(rows, kind="stable")], lengths_to_bounds(np.bincount(rows))
    )
    doc_features.sort()
    bounds = find_run_bounds(doc_features)
    return pa.record_batch({"feature": doc_features[bounds[:-1]], "n": np.diff(bounds)})


def _encode_examples(index: Broadcast, examples: pa.RecordBatch) -> pa.RecordBatch:
    rows, feature_indices = index.value.find(examples["text"])
    features = to_binary(
        feature_indices.astype(np.int32),
        lengths_to_bounds(np.bincount(rows, minlength=len(examples))),
    )
    return pa.record_batch(
        {
            "doc_id": examples["doc_id"].cast(pa.int64()),
            "label": examples["label"],
            "features": features,
        }
    )


def _score_texts(
    index: Broadcast, weights: Broadcast, intercept: float, texts: pa.Array
) -> pa.Array:
    rows, feature_indices = index.value.find(texts)
    return pa.array(
        sigmoid(
            intercept + np.bincount(rows, weights.value[feature_indices], len(texts))
        )
    )
