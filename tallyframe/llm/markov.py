"""Byte-level variable-order Markov models of short texts, with Witten-Bell smoothing.

An n-gram is a byte with up to ``order - 1`` preceding symbols, encoded as one integer with nine bits per
symbol. No symbol is 0, so n-grams of different lengths never collide, and dropping the last symbol gives the
context.

A model is a table of all its n-grams. The frequent ones are also broadcast, so most symbols are resolved
map-side. The remaining symbols are joined to the table, so scores do not depend on what is broadcast.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    sort_array,
    struct,
)

from tallyframe.llm.arrays import (
    from_binary,
    bounds_to_row_indices,
    ranges,
    find_run_bounds,
)
from tallyframe.llm.tasks import map_chunks, store, make_text_udf
from tallyframe.storage import generate_unique_name

MAX_ORDER = 7

_SYMBOL_BITS = 9
# Bytes map to symbols 1 to 256. The end-of-text symbol is predicted like any byte.
_END, _START = 257, 258


class FrequentNgrams(NamedTuple):
    """Sorted n-grams with their discounted probabilities, and sorted contexts with their back-off weights.

    ``complete`` is true if these are all of the model's n-grams.
    """

    order: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    back_off: np.ndarray
    complete: bool


class MarkovModel(NamedTuple):
    """A materialised n-gram table and an in-memory copy of its frequent n-grams.

    The table has each ``gram``, its discounted probability (``share``) and its context's ``back_off`` weight.
    """

    table: DataFrame
    frequent: FrequentNgrams


def fit_markov_model(texts: DataFrame, order: int, max_ngrams: int) -> MarkovModel:
    """Count and materialise the n-grams of the ``text`` column. Empty input gives a uniform distribution.

    N-grams above a count threshold are also held in memory. The threshold leaves at most ``max_ngrams``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order lies between 1 and {MAX_ORDER}")
    chunk_counts = map_chunks(
        texts.select("text"), partial(_count_ngrams, order), "gram bigint, n bigint"
    )
    # A context has at most one row per symbol.
    context_window = Window.partitionBy(shiftright("gram", _SYMBOL_BITS))
    summed = chunk_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    total = F.sum(col("n") + 1).over(context_window)
    weights = {
        "share": col("n") / total,
        "back_off": F.count("n").over(context_window) / total,
    }
    counts = store(summed.withColumns(weights), "gram_counts")
    threshold = _find_rare_count_threshold(counts, max_ngrams)
    collected = counts.filter(col("n") > threshold).drop("n").toArrow().sort_by("gram")
    ngrams, probs, back_off = (
        collected[name].to_numpy() for name in ("gram", "share", "back_off")
    )
    run_starts = find_run_bounds(ngrams >> _SYMBOL_BITS)[:-1]
    contexts = ngrams[run_starts] >> _SYMBOL_BITS
    frequent = FrequentNgrams(
        order, ngrams, probs, contexts, back_off[run_starts], complete=threshold == 0
    )
    return MarkovModel(counts, frequent)


def with_log_likelihoods(
    rows: DataFrame, text_col: str, models: Mapping[str, MarkovModel]
) -> DataFrame:
    """Add one column per model with the mean per-symbol log-likelihood (natural log) of ``text_col``.

    A null text is treated as an empty string.
    """
    spark = rows.sparkSession
    id_col = generate_unique_name("row")
    joined = indexed = rows
    if not all(model.frequent.complete for model in models.values()):
        # Materialise so that the generated row ids are stable across reads.
        joined = indexed = store(
            rows.withColumn(id_col, monotonically_increasing_id()), "numbered_texts"
        )
    mean_cols = []
    for name, model in models.items():
        frequent = spark.sparkContext.broadcast(model.frequent)
        total = make_text_udf(
            spark, partial(_compute_resolved_log_likelihood, frequent), "double"
        )(text_col)
        if not model.frequent.complete:
            texts = indexed.select(id_col, text_col).toDF("row", "text")
            unresolved_col = generate_unique_name("rest")
            joined = joined.join(
                _compute_unresolved_log_likelihood(texts, model, frequent).toDF(
                    id_col, unresolved_col
                ),
                id_col,
                "left",
            )
            total += coalesce(unresolved_col, lit(0.0))
        mean_cols.append(
            (total / (octet_length(coalesce(text_col, lit(""))) + 1)).alias(name)
        )
    return joined.select(*rows.columns, *mean_cols)


def _compute_unresolved_log_likelihood(
    texts: DataFrame, model: MarkovModel, frequent: Broadcast
) -> DataFrame:
    """Sum, per ``row``, the log-probabilities of the symbols that the frequent n-grams do not resolve."""
    schema = "row bigint, longest bigint, settled int, chance double"
    symbols = map_chunks(texts, partial(_find_unresolved_symbols, frequent), schema)
    masks = [
        2 ** (length * _SYMBOL_BITS) - 1
        for length in range(1, model.frequent.order + 1)
    ]
    suffixes = array(*map(col("longest").bitwiseAND, masks))
    context = shiftright("gram", _SYMBOL_BITS)
    contexts = model.table.select(context.alias("context"), "back_off").distinct()
    # Materialise contexts and probabilities: Spark does not split skewed keys when joining an aggregate.
    terms = (
        symbols.drop("row")
        .dropDuplicates(["longest"])
        .withColumn("gram", explode(F.slice(suffixes, col("settled") + 1, len(masks))))
        .withColumn("context", context)
        .join(model.table.select("gram", "share"), "gram", "left")
        .join(store(contexts, "gram_contexts"), "context", "left")
        .fillna({"share": 0.0, "back_off": 1.0})
    )
    # Longer n-grams encode to larger integers, so this sorts by length.
    shortest_first = sort_array(collect_list(struct("gram", "share", "back_off")))
    prob = aggregate(
        shortest_first,
        F.min("chance"),
        lambda acc, term: acc * term.back_off + term.share,
    )
    probs = store(terms.groupBy("longest").agg(prob.alias("chance")), "gram_chances")
    scored = symbols.select("row", "longest").join(probs, "longest")
    return scored.groupBy("row").agg(F.sum(log("chance")))


def _find_rare_count_threshold(counts: DataFrame, max_ngrams: int) -> int:
    """Return the lowest count that at most ``max_ngrams`` n-grams exceed.

    The count histogram is safe to collect: N occurrences give at most sqrt(2N) distinct counts.
    """
    for count, num_ngrams in sorted(
        counts.groupBy("n").count().collect(), reverse=True
    ):
        max_ngrams -= num_ngrams
        if max_ngrams < 0:
            return count
    return 0


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the texts' bounds in the symbol array and, per length, the n-gram ending at each symbol."""
    data, bounds = from_binary(texts.fill_null(""), np.uint8)
    symbols = np.insert(data.astype(np.int64) + 1, bounds[1:], _END)
    bounds = bounds + np.arange(len(bounds))
    positions = ranges(np.zeros(len(texts), np.int64), np.diff(bounds))

    def iter_ngrams_by_length() -> Iterator[np.ndarray]:
        ngrams = 0
        for lag in range(order):
            ngrams = ngrams | np.where(
                positions >= lag, np.roll(symbols, lag), _START
            ) << (lag * _SYMBOL_BITS)
            yield ngrams

    return bounds, iter_ngrams_by_length()


def _count_ngrams(order: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    counts = [
        np.unique(ngrams, return_counts=True)
        for ngrams in _extract_ngrams(rows["text"], order)[1]
    ]
    return pa.record_batch(
        list(map(np.concatenate, zip(*counts, strict=True))), ["gram", "n"]
    )


def _resolve_frequent_ngrams(
    frequent: FrequentNgrams, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the text bounds and each symbol's longest n-gram, resolved length and probability at that length.

    Every suffix of a frequent n-gram is also frequent, so the resolved lengths are contiguous.
    """
    bounds, ngrams_by_length = _extract_ngrams(texts, frequent.order)
    resolved_lengths = np.zeros(bounds[-1], np.int32)
    probs = np.full(bounds[-1], 1 / _END)
    for ngrams in ngrams_by_length:
        discounted_probs = _lookup_sorted(frequent.grams, frequent.shares, ngrams, 0.0)
        back_off = _lookup_sorted(
            frequent.contexts, frequent.back_off, ngrams >> _SYMBOL_BITS, 1.0
        )
        is_resolved = frequent.complete or discounted_probs > 0
        probs = np.where(is_resolved, probs * back_off + discounted_probs, probs)
        resolved_lengths += is_resolved
    return bounds, ngrams, resolved_lengths, probs


def _compute_resolved_log_likelihood(frequent: Broadcast, texts: pa.Array) -> pa.Array:
    bounds, _, resolved_lengths, probs = _resolve_frequent_ngrams(frequent.value, texts)
    return pa.array(
        np.add.reduceat(
            np.log(probs) * (resolved_lengths == frequent.value.order), bounds[:-1]
        )
    )


def _find_unresolved_symbols(
    frequent: Broadcast, rows: pa.RecordBatch
) -> pa.RecordBatch:
    bounds, longest, resolved_lengths, probs = _resolve_frequent_ngrams(
        frequent.value, rows["text"]
    )
    row_ids = rows["row"].to_numpy()[bounds_to_row_indices(bounds)]
    symbols = pa.record_batch(
        {
            "row": row_ids,
            "longest": longest,
            "settled": resolved_lengths,
            "chance": probs,
        }
    )
    return symbols.filter(resolved_lengths < frequent.value.order)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray | float:
    if not len(keys):
        return default
    indices = np.searchsorted(keys[:-1], query_keys)
    return np.where(keys[indices] == query_keys, values[indices], default)
