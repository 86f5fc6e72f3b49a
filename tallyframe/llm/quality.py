"""A document quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic regression uses content features, and another uses metadata and layout features. In each round both
score a new subset of the corpus, and each model's most confident predictions become pseudo-labels for the other.
Finally, each model is calibrated on held-out ground-truth labels, and their logits are combined.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    create_map,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallyframe.llm.arrays import from_binary, to_binary
from tallyframe.llm.labelled import join_sampled_labels, sample_labels
from tallyframe.llm.logistic import fit_logistic, sigmoid, add_intercept
from tallyframe.llm.quality_views import (
    PAGE_COLUMNS,
    WORD_HASH_BUCKETS,
    extract_feature_views,
)
from tallyframe.llm.tasks import map_chunks, store, make_text_udf
from tallyframe.llm.workers import release_unused_memory

MAX_LABELLED = 10_000
DEFAULT_QUALITY_THRESHOLD = 0.5

_VIEWS = ["content", "metadata"]
_L2_PENALTIES = [0.02, 0.3]
_CALIBRATION_SPLIT_DIVISOR = 4
_CV_FOLDS = 3
# A vote's rank has its quantized confidence in the top radix digit, followed by a hash of the id to break ties.
_RADIX_BITS = 12
_RANK_BITS = 60
_STEPS_PER_LOGIT = 64


class QualityModel(NamedTuple):
    """Per-view weights and calibration parameters (slope, intercept), plus the weights that combine the views."""

    weights: list[np.ndarray]
    calibrations: list[np.ndarray]
    combination: np.ndarray
    # Number of pseudo-labels each view was trained on.
    pseudo_labels: list[int]

    def calibrated_logits(self, views: list[np.ndarray]) -> np.ndarray:
        """Return one column of calibrated logits per view, plus an intercept column."""
        view_params = zip(views, self.weights, self.calibrations, strict=True)
        return add_intercept(
            *(
                _compute_logits(view, weights) * slope + intercept
                for view, weights, (slope, intercept) in view_params
            )
        )

    def score(self, text: pa.Array, *metadata: pa.Array) -> pa.Array:
        """Return the probability that each document is high quality, or 0 if it has no words."""
        views = extract_feature_views(text, *metadata)
        probabilities = sigmoid(
            _compute_logits(self.calibrated_logits(views), self.combination)
        )
        return pa.array(
            np.where(views[0][:, :WORD_HASH_BUCKETS].any(axis=1), probabilities, 0.0)
        )


class _LabelledExamples(NamedTuple):
    views: list[np.ndarray]
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    rounds: int = 3,
    pseudo_labels_per_round: int = 1_000,
    confidence: float = 0.9,
) -> QualityModel:
    """Co-train on ``docs`` (with ``lang``, ``source``, ``n_chars``) and ``labels`` (``doc_id``, ``quality``).

    Uses at most ``max_labelled`` ground-truth labels, with a quarter held out for calibration. Every other
    document is a pseudo-label candidate in one of the ``rounds``. Each view produces at most
    ``pseudo_labels_per_round`` labels per round, with per-class quotas that follow the ground-truth class ratio.
    A pseudo-label requires a probability of at least ``confidence``, and ties are broken by a hash of the id.
    If there are no labels, every text that contains words scores 0.5.
    """
    pages = docs.select("doc_id", *_page_columns())
    sample = sample_labels(pages, labels, "quality", max_labelled)
    model = _co_train(pages, sample, rounds, pseudo_labels_per_round, confidence)
    release_unused_memory()
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``keep`` (``score >= threshold``) for each row of ``docs``.

    Text is not truncated. Text that is null or has no words scores 0, and null metadata is treated as empty or 0.
    Rows are scored independently, so duplicate rows and null ids pass through. Other columns are ignored.
    """
    scored_df = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored_df.withColumn("keep", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks as ``keep``, preserving all columns."""
    return docs.filter(_score_column(docs, model) >= threshold)


def _page_columns() -> list[Column]:
    return [
        col(name).cast("bigint" if name == "n_chars" else "string")
        for name in PAGE_COLUMNS
    ]


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.score, "double")(*_page_columns())


def _compute_logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute logits row by row so that, unlike with a matrix product, results do not depend on batching."""
    return (features * weights).sum(axis=1, dtype=np.float64)


class _ViewLearner:
    """Trains one view's classifier. The feature buffer is preallocated because it dominates memory usage."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        penalty: float,
        extra_capacity: int,
    ):
        self._room = np.empty(
            (len(labels) + extra_capacity, features.shape[1]), np.float32
        )
        self._answers, self._penalty = labels[:0], penalty
        self.learn(features, labels)
        self.trust = self._trust()

    def __len__(self) -> int:
        return len(self._answers)

    def learn(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Append training examples and refit ``weights``."""
        self._room[len(self) : len(self) + len(labels)] = features
        self._answers = np.append(self._answers, labels)
        self.weights = fit_logistic(
            self._room[: len(self)], self._answers, self._penalty
        )

    def _trust(self) -> float:
        """Estimate the reliability of the view's logits, from 0 to 1, using cross-validation.

        A view that overfits a small label set makes confident errors, which must not become pseudo-labels.
        """
        features = self._room[: len(self)]
        out_of_fold_logits = np.zeros(len(self))
        for fold in range(_CV_FOLDS):
            train_mask = np.arange(len(self)) % _CV_FOLDS != fold
            weights = fit_logistic(
                features, self._answers, self._penalty, row_weights=train_mask
            )
            out_of_fold_logits[~train_mask] = (features @ weights)[~train_mask]
        return float(
            np.clip(
                fit_logistic(add_intercept(out_of_fold_logits), self._answers, 1.0)[0],
                0,
                1,
            )
        )


def _co_train(
    pages: DataFrame, sample: DataFrame, rounds: int, quota: int, confidence: float
) -> QualityModel:
    labelled = _collect_examples(pages, sample)
    positive_quota = round(
        quota * (labelled.labels.sum() + 1) / (len(labelled.labels) + 2)
    )
    # Examples are ordered by hash, so holding out the tail is equivalent to a random split.
    n_train = len(labelled.labels) - len(labelled.labels) // _CALIBRATION_SPLIT_DIVISOR
    learners = [
        _ViewLearner(view[:n_train], labelled.labels[:n_train], penalty, rounds * quota)
        for view, penalty in zip(labelled.views, _L2_PENALTIES, strict=True)
    ]
    unlabelled_df = pages.join(sample, "doc_id", "left_anti")
    for round_index in range(rounds):
        candidates = unlabelled_df.filter(
            pmod(xxhash64("doc_id"), lit(rounds)) == round_index
        )
        scaled_weights = [learner.weights * learner.trust for learner in learners]
        selected = _collect_examples(
            candidates,
            _select_pseudo_labels(
                candidates,
                scaled_weights,
                confidence,
                [quota - positive_quota, positive_quota],
            ),
        )
        source_view_bits, pseudo_labels = np.divmod(selected.labels, 2)
        for view, learner in enumerate(learners):
            from_other_view = (source_view_bits >> (1 - view)) & 1 == 1
            learner.learn(
                selected.views[view][from_other_view], pseudo_labels[from_other_view]
            )
    holdout = _LabelledExamples(
        [view[n_train:] for view in labelled.views], labelled.labels[n_train:]
    )
    return _calibrate(
        learners, holdout, [len(learner) - n_train for learner in learners]
    )


def _calibrate(
    learners: list[_ViewLearner],
    holdout: _LabelledExamples,
    pseudo_label_counts: list[int],
) -> QualityModel:
    """Fit Platt scaling and stacking, regularized towards the identity and a reliability-weighted average."""
    weights = [learner.weights for learner in learners]
    reliability = np.array([learner.trust + 0.01 for learner in learners])
    calibrations = [
        fit_logistic(
            add_intercept(_compute_logits(view, view_weights)),
            holdout.labels,
            1.0,
            np.array([1, 0]),
        )
        for view, view_weights in zip(holdout.views, weights, strict=True)
    ]
    model = QualityModel(
        weights,
        calibrations,
        np.append(reliability / reliability.sum(), 0),
        pseudo_label_counts,
    )
    logits = model.calibrated_logits(holdout.views)
    return model._replace(
        combination=fit_logistic(logits, holdout.labels, 10.0, model.combination)
    )


def _select_pseudo_labels(
    candidates: DataFrame,
    weights: list[np.ndarray],
    confidence: float,
    quotas: list[int],
) -> DataFrame:
    """Select the documents with the most confident predictions, up to twice the sum of ``quotas``.

    Bit 0 of ``label`` is the pseudo-label, and bits 1 and 2 flag the views that produced it. Documents for
    which the views confidently predict opposite labels are excluded.
    """
    schema = "doc_id bigint, content double, metadata double"
    abs_logit = F.abs("logit")
    min_logit = float(np.log(confidence / (1 - confidence)))
    quantized_logit = floor(
        least(abs_logit * _STEPS_PER_LOGIT, lit(2**_RADIX_BITS - 1))
    )
    tie_breaker = shiftrightunsigned(
        xxhash64("doc_id", "view"), 64 - _RANK_BITS + _RADIX_BITS
    )
    votes = (
        map_chunks(
            candidates.filter(isnotnull("doc_id")),
            partial(_predict_view_logits, weights),
            schema,
        )
        .filter((least(*_VIEWS) > -min_logit) | (greatest(*_VIEWS) < min_logit))
        .select("doc_id", posexplode(array(*_VIEWS)).alias("view", "logit"))
        .filter(abs_logit >= min_logit)
        .select(
            "doc_id",
            expr("shiftleft(2, view) | int(logit > 0)").alias("label"),
            (shiftleft(quantized_logit, _RANK_BITS - _RADIX_BITS) + tie_breaker).alias(
                "rank"
            ),
        )
    )
    quota_by_label = {
        2 << view | label: quota
        for view in range(len(_VIEWS))
        for label, quota in enumerate(quotas)
    }
    selected_df = (
        _select_top_ranked(store(votes, "votes"), quota_by_label)
        .groupBy("doc_id")
        .agg(
            bit_or("label").alias("label"),
            expr("min(label & 1) = max(label & 1) AS agreed"),
        )
    )
    return broadcast(
        store(selected_df.filter("agreed").drop("agreed"), "pseudo_labels")
    )


def _select_top_ranked(votes: DataFrame, quotas: dict[int, int]) -> DataFrame:
    """Select the top votes by ``rank`` for each ``label``, up to its quota, without sorting the DataFrame.

    Uses radix select: each pass resolves one digit of the cutoffs from a histogram of the remaining ranks.
    Tied ranks, which only occur for duplicate ids, are either all included or all excluded.
    """
    remaining_quota, cutoffs, pending_prefixes = (
        dict(quotas),
        dict.fromkeys(quotas, 0),
        dict.fromkeys(quotas, 0),
    )

    def lookup_by_label(mapping: dict[int, int]) -> Column:
        return create_map(
            *[lit(value) for entry in mapping.items() for value in entry]
        )[col("label")]

    for shift in range(_RANK_BITS - _RADIX_BITS, -1, -_RADIX_BITS):
        if not pending_prefixes:
            break
        pending_df = votes.filter(
            shiftright("rank", shift + _RADIX_BITS) == lookup_by_label(pending_prefixes)
        )
        histogram, pending_prefixes = (
            pending_df.groupBy("label", shiftright("rank", shift)).count().collect(),
            {},
        )
        for label, prefix, count in sorted(histogram, reverse=True):
            if label in pending_prefixes:
                continue
            if count <= remaining_quota[label]:
                remaining_quota[label] -= count
            else:
                pending_prefixes[label], cutoffs[label] = prefix, (prefix + 1) << shift
        pending_prefixes = {
            label: prefix
            for label, prefix in pending_prefixes.items()
            if remaining_quota[label]
        }
    return votes.filter(col("rank") >= lookup_by_label(cutoffs))


def _predict_view_logits(
    weights: list[np.ndarray], pages: pa.RecordBatch
) -> pa.RecordBatch:
    logits = map(
        _compute_logits,
        extract_feature_views(*pages.select(PAGE_COLUMNS).columns),
        weights,
    )
    return pa.record_batch(
        [pages["doc_id"].cast(pa.int64()), *logits], ["doc_id", *_VIEWS]
    )


def _collect_examples(pages: DataFrame, sample: DataFrame) -> _LabelledExamples:
    """Collect both feature views of a bounded sample to the driver, ordered deterministically by id hash."""
    labelled_df = join_sampled_labels(pages, sample).withColumn(
        "order", xxhash64("doc_id")
    )
    table = map_chunks(
        labelled_df,
        _extract_features,
        "order bigint, label int, content binary, metadata binary",
    ).toArrow()
    empty_views = extract_feature_views(
        *[pa.array([], pa.string())] * 3, pa.array([], pa.int64())
    )
    views = [np.empty((len(table), view.shape[1]), np.float16) for view in empty_views]
    order = np.argsort(table["order"].to_numpy())
    for batch in table.append_column("place", [np.argsort(order)]).to_batches():
        for view, name in zip(views, _VIEWS, strict=True):
            view[batch["place"]] = from_binary(batch[name], np.float16)[0].reshape(
                -1, view.shape[1]
            )
    return _LabelledExamples(views, table["label"].to_numpy()[order])


def _extract_features(pages: pa.RecordBatch) -> pa.RecordBatch:
    views = extract_feature_views(*pages.select(PAGE_COLUMNS).columns)
    serialized_views = [
        to_binary(
            view.astype(np.float16).ravel(), np.arange(len(view) + 1) * view.shape[1]
        )
        for view in views
    ]
    return pa.record_batch(
        [pages["order"], pages["label"], *serialized_views], ["order", "label", *_VIEWS]
    )
