"""Queries that run each corpus operator on the full tables in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from tallyframe.functions.columns import columns
from tallyframe.literals import constant
from tallyframe.llm.decontamination import build_contamination_report
from tallyframe.llm.jaccard import jaccard_components
from tallyframe.llm.languages import (
    get_default_vocabulary_path,
    identify_languages,
    train_language_model,
)
from tallyframe.llm.licenses import scan_licenses
from tallyframe.llm.manifest import extract_proofs, leaf_digest, write_manifest
from tallyframe.llm.merkle import sha256_digest, compute_root_from_proof, flatten_proof
from tallyframe.llm.neighbours import find_nearest_neighbours
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.quality import score_quality, train_quality_model
from tallyframe.llm.substrings import remove_duplicate_spans
from tallyframe.llm.tables import read_corpus_table
from tallyframe.llm.tasks import store
from tallyframe.llm.token_files import read_token_files, write_token_files
from tallyframe.llm.tokens import default_tokenizer_path
from tallyframe.llm.toxicity import score_toxicity, train_toxicity_model
from tallyframe.llm.urls import ALLOW, BLOCK, filter_urls
from tallyframe.llm.whitening import fit_whitening, identity_error, usable_vectors
from tallyframe.llm.words import ALPHANUMERIC, BLANK_SEPARATED
from tallyframe.storage import generate_scratch_path

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

_LOWERED_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS_SQL = (
    f"regexp_extract_all({_LOWERED_SQL.format('text')}, '{ALPHANUMERIC}')"
)


def _listed(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values.cast("array<string>"))), ",")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking at Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL.format("text")}, '{BLANK_SEPARATED}') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[first:first + 3], ' ')
                                    FOR first IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and positions of base licence phrases, all licence labels and a score for each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("base_hits").cast("bigint").alias("n_base"),
        array_min("base_hits.start").cast("bigint").alias("first_word"),
        array_max("base_hits.start").cast("bigint").alias("last_word"),
        _listed(col("base_hits.label")).alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag from the co-trained classifier."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, train_quality_model(docs, labels))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 50 == 0), embeddings, k=5
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        default_tokenizer_path(),
        end_id=1,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    path = generate_scratch_path(spark, "token_files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        default_tokenizer_path(),
        end_id=2,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-word benchmark windows, with a digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_listed(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item, width, words[first:first + width - 1] AS phrase
    FROM items, unnest(range(1, len(words) - width + 2)) AS firsts(first)
    WHERE width > 0
), spans AS (
    SELECT doc, first, words[first:first + width - 1] AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows), unnest(range(1, len(words) - width + 2)) AS firsts(first)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM spans JOIN windows USING (phrase), unnest(range(first, first + width)) AS covered(word)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(hits.items), 0) AS n_items,
       sha256(coalesce(array_to_string(hits.items, ','), '')) AS items_sha256,
       hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.doc = hits.doc
"""


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. Training excludes labels of the ``held_out`` third."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scores = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= 0.7).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict, using the longest matching rule or else the language models."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows duplicated from earlier documents, and hash the remaining text."""
    deduplicated_df = remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{BLANK_SEPARATED}') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS first,
           unnest([array_to_string(words[place:place + 12], ' ')
                   FOR place IN range(1, len(words) - 11)]) AS phrase
    FROM docs
), repeated AS (
    SELECT doc_id, first FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN (SELECT doc_id, unnest(range(first, first + 13)) AS place FROM repeated) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_words, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def whitening_report(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Return each integer vector's whitened value on each leading component, along with fit metrics.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    """
    vectors = store(usable_vectors(vectors), "usable_vectors")
    model = fit_whitening(vectors, components)
    whitened_df = model.transform(vectors)
    deviation = _exact_squared_deviation(
        vectors.filter(size("embedding") == len(model.components)), model.count
    )
    return (
        whitened_df.withColumn("deviation", deviation)
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            get(lit(model.explained), col("place")).alias("explained"),
            lit(identity_error(whitened_df)).alias("identity_error"),
        )
    )


def _exact_squared_deviation(vectors: DataFrame, count: int) -> Column:
    """Return the squared distance between ``count`` times an integer vector and the sum of all ``vectors``."""
    by_dimension = vectors.select(posexplode("embedding")).groupBy("pos")
    sums = [
        int(total)
        for _, total in sorted(
            by_dimension.agg(F.sum(col("col").cast("decimal(28)"))).collect()
        )
    ]
    # Sums can overflow 64 bits even when deviations do not, so split each into an integer mean and a remainder.
    means = constant([divmod(total, count) for total in sums], "array<array<bigint>>")

    def compute_scaled_diff(value: Column, mean: Column) -> Column:
        return try_subtract(
            try_multiply(try_subtract(value, mean[0]), lit(count)), mean[1]
        )

    diffs = zip_with("embedding", means, compute_scaled_diff)
    zero = lit(0).cast("bigint")
    return aggregate(diffs, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. Training excludes the ``held_out`` quarter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.filter(~held_out), get_default_vocabulary_path())
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def proof_report(
    docs: DataFrame, path: str, received_text_col: str = "received_text"
) -> DataFrame:
    """Write a manifest of ``docs`` and verify each received document using only its Merkle proof and the root.

    ``received_text_col`` names the column that holds the recipient's copy of ``text``.
    """
    manifest = write_manifest(docs, path)
    received_fields = [
        received_text_col if name == "text" else name for name in manifest.fields
    ]
    digests_df = docs.select(
        leaf_digest(columns(manifest.fields)).alias("leaf"),
        leaf_digest(columns(received_fields)).alias("claimed"),
    )
    root = lit(manifest.root).cast("string")
    proofs_df = extract_proofs(manifest, digests_df.distinct(), on="leaf").select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        sha256_digest(flatten_proof(col("proof"))).alias("proof_sha256"),
        compute_root_from_proof(col("request.claimed"), col("proof")).alias(
            "folded_root"
        ),
    )
    return proofs_df.withColumn("verified", col("folded_root") == root)
