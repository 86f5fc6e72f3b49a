"""Language identification with one unigram model of subword pieces per language.

A text is tokenized into lowercased runs of letters, each prefixed with a space. Its likelihood under a
language is the sum, over all segmentations into pieces, of the product of the piece probabilities. Pieces
never cross word boundaries, so the likelihood factorises over words, and each distinct word in a batch is
scored only once.

The vocabulary is fixed. Only the piece probabilities are learned, by expectation-maximisation (EM) over the
word counts of all labelled documents.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, make_valid_utf8

from tallyframe.llm.lattice import Lattice, Vocabulary, read_vocabulary_pieces
from tallyframe.llm.tasks import Batches, iter_chunks, map_batches, map_chunks, store
from tallyframe.ml.persistence import load_model, save_model

# The ISO 639-2 code for an undetermined language.
UNDETERMINED_LANGUAGE = "und"

# Limits the size of the broadcast model, which takes 8 bytes per piece per language.
MAX_LANGUAGES = 500

# Weight of the uniform distribution mixed into each model. It is the same for all languages, so pieces unseen
# in training do not bias the prediction towards any of them.
_SMOOTHING = 0.01
_LANGUAGE_BATCH_SIZE = 4


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages``, their log priors, and one column of piece log probabilities per language."""

    vocabulary: Vocabulary
    languages: Sequence[str]
    log_priors: np.ndarray
    log_chances: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        saved = load_model(spark, path, [])
        return cls(
            **{
                **saved,
                "vocabulary": Vocabulary(map(bytes.fromhex, saved["vocabulary"])),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, including its pieces so that loading needs no vocabulary file."""
        pieces = [piece.hex() for piece in self.vocabulary.pieces.to_pylist()]
        save_model(spark, {**vars(self), "vocabulary": pieces}, path)

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probabilities, with one row per text and one column per language."""
        text_indices, words = _extract_words(texts)
        encoded = words.dictionary_encode()
        lattice = _build_lattice(self.vocabulary, encoded.dictionary)
        codes = encoded.indices.to_numpy()
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
            log_probs = np.ascontiguousarray(
                self.log_chances[:, start : start + _LANGUAGE_BATCH_SIZE]
            )
            for lang_idx, word_log_likelihoods in enumerate(
                lattice.log_likelihoods(log_probs).T, start
            ):
                log_joint[:, lang_idx] += np.bincount(
                    text_indices, word_log_likelihoods[codes], len(texts)
                )
        return np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))


def get_default_vocabulary_path() -> str:
    """Return the path of the multilingual BPE rank file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    rounds: int = 3,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train on the full ``text`` of every row of ``docs`` with a non-null ``lang`` and at least one letter.

    Duplicate rows are each counted, and other columns are ignored. If no rows qualify, the model has no
    languages. Raises ``ValueError`` if there are more than ``max_languages`` languages. The texts are scanned
    once; each of the EM ``rounds`` reads only the aggregated word counts.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), _sanitize_text()
    )
    partial_counts = map_chunks(
        labelled, _count_words, "lang string, word string, n bigint"
    )
    word_counts = store(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word_counts"
    )
    doc_counts = dict(
        word_counts.filter(isnull("word")).select("lang", "n").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"the labels name more than max_languages={max_languages} languages"
        )
    languages = sorted(doc_counts)
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )

    vocabulary = Vocabulary(read_vocabulary_pieces(vocabulary_path))
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    log_probs = np.full((len(vocabulary), len(languages)), -np.log(len(vocabulary)))
    for _ in range(rounds if languages else 0):
        piece_counts = _compute_expected_counts(
            word_counts.filter(isnotnull("word")), vocabulary_bc, languages, log_probs
        )
        log_probs = np.log(
            (1 - _SMOOTHING) * piece_counts / piece_counts.sum(axis=0)
            + _SMOOTHING / len(vocabulary)
        )
    return LanguageModel(vocabulary, languages, log_priors, log_probs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and posterior probability ``score``.

    Predictions use only the text, and neither texts nor words are truncated. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model has no languages. Ties go to the
    language that sorts first. Duplicate rows and null ids are preserved, other columns are ignored, and an
    empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        local_model = model_bc.value
        probs = np.zeros((len(batch), len(local_model.languages) + 1))
        if local_model.languages:
            probs[:, 1:] = (
                local_model.posteriors(batch["text"])
                * _has_letter(batch["text"])[:, None]
            )
        predictions = pa.array([UNDETERMINED_LANGUAGE, *local_model.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": predictions,
                "score": probs.max(axis=1),
            }
        )

    texts = docs.select(col("doc_id").cast("bigint"), _sanitize_text())
    return map_chunks(
        texts, predict_batch, "doc_id bigint, lang_pred string, score double"
    )


def _sanitize_text() -> Column:
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _extract_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into lowercased runs of letters and combining marks, returning ``(text_indices, words)``."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    tokens = pc.split_pattern(normalized, " ")
    is_word = pc.not_equal(tokens.flatten(), "")
    return pc.list_parent_indices(tokens).filter(
        is_word
    ).to_numpy(), tokens.flatten().filter(is_word)


def _build_lattice(vocabulary: Vocabulary, words: pa.Array) -> Lattice:
    return Lattice(vocabulary, pc.binary_replace_slice(words, 0, 0, " "))


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count word occurrences per language. The row with a null word holds the language's document count."""
    batch = batch.filter(_has_letter(batch["text"]))
    text_indices, words = _extract_words(batch["text"])
    languages = pa.concat_arrays([batch["lang"].take(text_indices), batch["lang"]])
    occurrences = pa.table(
        {
            "lang": languages,
            "word": pa.concat_arrays([words, pa.nulls(len(batch), words.type)]),
        }
    )
    counts = occurrences.group_by(["lang", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in counts.columns], ["lang", "word", "n"]
    )


def _compute_expected_counts(
    word_counts: DataFrame,
    vocabulary_bc: Broadcast,
    languages: Sequence[str],
    log_probs: np.ndarray,
) -> np.ndarray:
    """Compute the expected count of each piece per language under the current probabilities (the E-step)."""
    log_probs_bc = word_counts.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(log_probs.T)
    )

    def compute_partial_counts(batches: Batches) -> Batches:
        piece_counts = np.zeros_like(log_probs_bc.value)
        for batch in iter_chunks(batches, "word"):
            for lang in batch["lang"].unique():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                lang_idx = languages.index(lang.as_py())
                lattice = _build_lattice(vocabulary_bc.value, rows["word"])
                piece_counts[lang_idx] += lattice.expected_counts(
                    log_probs_bc.value[lang_idx], rows["n"].to_numpy()
                )
        lang_idx, piece_idx = np.nonzero(piece_counts)
        yield pa.record_batch(
            {
                "piece": piece_idx,
                "language": lang_idx,
                "uses": piece_counts[lang_idx, piece_idx],
            }
        )

    partial_counts = map_batches(
        word_counts,
        compute_partial_counts,
        "piece bigint, language bigint, uses double",
    )
    piece_idx, lang_idx, totals = (
        partial_counts.groupBy("piece", "language").sum("uses").toArrow().columns
    )
    log_probs_bc.destroy()
    piece_counts = np.zeros_like(log_probs)
    piece_counts[piece_idx.to_numpy(), lang_idx.to_numpy()] = totals.to_numpy()
    return piece_counts
