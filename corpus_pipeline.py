"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output, and the data directory that holds the ``labels``
and ``benchmark`` tables. All stages except the last preserve the input columns. Every stage accepts an empty
corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyframe.llm.decontamination import drop_contaminated
from tallyframe.llm.jaccard import drop_near_duplicates
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.quality import drop_low_quality, train_quality_model
from tallyframe.llm.substrings import deduplicate_substrings
from tallyframe.llm.tables import read_corpus_table
from tallyframe.llm.tasks import store
from tallyframe.llm.tokens import default_tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including null texts and texts with no words.

    Each row is classified on its full text, without truncation, so duplicate rows get the same result.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Rows with no words or
    a null id never match and are kept. Duplicate rows are collapsed into one. Long texts are not truncated.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id.

    ``n_chars`` is recomputed, and documents that lose every word are dropped. Null texts, texts with no words
    and rows with a null id are left unchanged. Long texts are not truncated. Rows that share an id are not
    deduplicated against each other.
    """
    return deduplicate_substrings(docs, window=50).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Long texts are not truncated. Null texts and texts with no words are kept, and duplicate rows get the same
    result.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its token ids as segments of 2,048-token sequences.

    A null or empty text yields only the end-of-document token, and a long text spans multiple sequences.
    Duplicate rows are each packed.
    """
    return pack_documents(
        docs, default_tokenizer_path(), end_id=1, sequence_length=2048
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
