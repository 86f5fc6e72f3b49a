"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its minimum k-gram hash. Identical windows have identical
fingerprints, so joining the corpus and the benchmark on fingerprint produces no false negatives. Each
candidate is then expanded to the full window and verified word by word. Only Spark SQL functions are used.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyframe.llm.bloom import split_by_bloom_filter
from tallyframe.llm.words import alphanumeric_words, count_alphanumeric_words
from tallyframe.operators.sizing import measure

WINDOW_WORDS = 10
# Benchmark tables up to this measured size are broadcast. Larger ones use a sort-merge join, with the corpus
# side prefiltered by a Bloom filter of the benchmark fingerprints to reduce the shuffle.
BROADCAST_THRESHOLD_BYTES = 128 * 2**20

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_FINGERPRINT_KEYS = ["guarantee", "fingerprint"]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Find every occurrence in ``docs`` of a window from a ``benchmark`` item (``item_id``, ``text``).

    A window is ``window`` consecutive words, compared ignoring case and punctuation. A shorter item forms a
    single window; an item that is null or has no words forms none. Duplicate items are counted once.

    Returns ``doc_id``, ``text_hash`` (which distinguishes texts that share an id), ``item_id``, and the
    zero-based word offsets ``start`` and ``stop``.
    """
    matches = _find_window_matches(docs, benchmark, window, broadcast_bytes)
    return matches.select(
        *_DOCUMENT_KEYS, explode("item_ids").alias("item_id"), "start", "stop"
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row of ``docs``.

    ``n_hit`` is the number of words covered by any overlap, and ``item_ids`` lists the sorted, distinct ids
    of the matched items. An item with a null id contributes to ``n_hit`` but is not listed.

    A null or empty text has no words and is not contaminated. Rows with a duplicate or null id are each
    evaluated on their own text. Other columns are ignored, and texts are never truncated. An empty corpus
    returns no rows, and an empty benchmark flags none. Accepts the same options as ``find_overlaps``.
    """
    matched_positions = flatten(collect_set(sequence("start", col("stop") - 1)))
    item_ids = array_compact(array_distinct(flatten(collect_set("item_ids"))))
    match_stats = (
        _find_window_matches(docs, benchmark, **options)
        .groupBy(struct(*_DOCUMENT_KEYS).alias("document"))
        .agg(
            F.size(array_distinct(matched_positions)).alias("n_hit"),
            item_ids.alias("item_ids"),
        )
    )
    word_counts = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("document"),
        count_alphanumeric_words(col("text")).alias("n_words"),
    )
    return word_counts.join(match_stats, "document", "left").select(
        "document.doc_id",
        "n_words",
        zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        array_sort(coalesce("item_ids", array())).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark window, preserving all columns.

    Edge cases are handled as in ``build_contamination_report``: null texts are kept, and duplicate rows are
    either all kept or all dropped.
    """
    matches = measure(
        _find_window_matches(docs, benchmark, **options)
        .select(*_DOCUMENT_KEYS)
        .distinct()
    )
    leaked_keys = matches.for_join().toDF("leaked_id", "leaked_hash")
    same_text = xxhash64(docs["text"]) == leaked_keys["leaked_hash"]
    return docs.join(
        leaked_keys,
        docs["doc_id"].eqNullSafe(leaked_keys["leaked_id"]) & same_text,
        "left_anti",
    )


def _find_window_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return one row per occurrence of a benchmark window, with the ``item_ids`` that contain the window.

    The first join finds candidate spans around each fingerprint, and the second verifies their words. Both
    join keys are unique on the benchmark side, so common phrases do not cause join fan-out.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    windows = measure(_build_benchmark_windows(benchmark, window))
    span = struct("offset", F.size("window_words").alias("length"))
    fingerprints = measure(
        windows.rows.groupBy(*_FINGERPRINT_KEYS).agg(collect_set(span).alias("shapes"))
    )
    guarantees = sorted(
        row.guarantee
        for row in fingerprints.rows.select("guarantee").distinct().collect()
    )
    fingerprint_lookup, window_lookup = (
        df.hint("broadcast" if size <= broadcast_bytes else "merge")
        for df, size in (fingerprints, windows)
    )

    tokenized_docs = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        alphanumeric_words(col("text")).alias("words"),
    )
    candidates = _winnow_documents(tokenized_docs, guarantees or [window])
    if fingerprints.size > broadcast_bytes:
        candidates, _ = split_by_bloom_filter(
            candidates, col("fingerprint"), fingerprints.rows.select("fingerprint")
        )
    context_start = greatest(col("position") - window + 1, lit(0))
    context = F.slice("words", context_start + 1, 2 * window - 1).alias("context")
    start = col("position") - col("offset")
    candidate_window = when(
        start >= 0, F.slice("context", start - context_start + 1, "length")
    )
    return (
        candidates.select(*_DOCUMENT_KEYS, *_FINGERPRINT_KEYS, "position", context)
        .join(fingerprint_lookup, _FINGERPRINT_KEYS)
        .select("*", inline("shapes"))
        .withColumn("window_words", candidate_window)
        .filter(F.size("window_words") == col("length"))
        .join(window_lookup, [*_FINGERPRINT_KEYS, "offset", "window_words"])
        .select(
            *_DOCUMENT_KEYS,
            "item_ids",
            start.alias("start"),
            (start + col("length")).alias("stop")
        )
    )


def _guarantee_thresholds(window: int) -> list[int]:
    """Return the winnowing guarantee thresholds. Items shorter than a window use the largest that fits."""
    return [window >> shift for shift in range(window.bit_length())]


def _kgram_size(guarantee: int) -> int:
    return min(guarantee, max(3, guarantee // 2))


def _kgram_hashes(words: Column, k: int) -> Column:
    """Hash every run of ``k`` consecutive words. Return null if there are fewer than ``k`` words."""
    starts = when(F.size(words) >= k, sequence(lit(0), F.size(words) - k))
    return transform(
        starts, lambda start: xxhash64(*(get(words, start + i) for i in range(k)))
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window with its ``item_ids``, its fingerprint and the fingerprint's ``offset``."""
    words = col("words")
    starts = sequence(lit(1), greatest(F.size(words) - window + 1, lit(1)))
    window_words = explode(
        transform(starts, lambda start: F.slice(words, start, window))
    )
    windows = (
        benchmark.select("item_id", alphanumeric_words(col("text")).alias("words"))
        .select("item_id", window_words.alias("window_words"))
        .filter(F.size("window_words") > 0)
        .groupBy("window_words")
        .agg(sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids"))
    )
    guarantee_cases = [
        when(
            F.size("window_words") >= guarantee,
            struct(
                lit(guarantee).alias("guarantee"),
                _kgram_hashes(
                    F.slice("window_words", 1, guarantee), _kgram_size(guarantee)
                ).alias("grams"),
            ),
        )
        for guarantee in _guarantee_thresholds(window)
    ]
    min_hash = array_min("winnowed.grams")
    return windows.withColumn("winnowed", coalesce(*guarantee_cases)).select(
        "item_ids",
        "window_words",
        "winnowed.guarantee",
        min_hash.alias("fingerprint"),
        (array_position("winnowed.grams", min_hash) - 1).cast("int").alias("offset"),
    )


def _winnow_documents(tokenized_docs: DataFrame, guarantees: list[int]) -> DataFrame:
    """Select the leftmost minimum k-gram hash in every span of ``guarantee`` words.

    Each selected position is emitted once per guarantee threshold.
    """
    guarantee = col("guarantee")
    span_start = col("first")

    def dispatch_on_guarantee(build_expr: Callable[[int], Column]) -> Column:
        expr = build_expr(guarantees[0])
        for threshold in guarantees[1:]:
            expr = when(guarantee == threshold, build_expr(threshold)).otherwise(expr)
        return expr

    guarantee_expr = (
        explode(lit(guarantees)) if len(guarantees) > 1 else lit(guarantees[0])
    )
    span_starts = when(
        F.size("words") >= guarantee, sequence(lit(0), F.size("words") - guarantee)
    )
    offset_in_span = (
        array_position(F.slice("grams", span_start + 1, guarantee), col("fingerprint"))
        - 1
    )
    return (
        tokenized_docs.withColumn("guarantee", guarantee_expr)
        .withColumn(
            "grams",
            dispatch_on_guarantee(
                lambda span: _kgram_hashes(col("words"), _kgram_size(span))
            ),
        )
        .withColumn("first", explode(span_starts))
        .withColumn("fingerprint", dispatch_on_guarantee(_select_new_fingerprint))
        .filter(isnotnull("fingerprint"))
        .withColumn("position", (span_start + offset_in_span).cast("int"))
    )


def _select_new_fingerprint(guarantee: int) -> Column:
    """Return the minimum of ``grams`` in the span at ``first``, or null if the previous span selected it."""
    num_kgrams = guarantee - _kgram_size(guarantee) + 1
    span_start = col("first")
    outgoing, *shared, incoming = (
        get("grams", span_start + i) for i in range(-1, num_kgrams)
    )
    if not shared:
        return incoming
    shared_min = reduce(least, shared)
    is_new = (span_start == 0) | (outgoing <= shared_min) | (incoming < shared_min)
    return when(is_new, least(shared_min, incoming))
