"""Size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tallyframe.llm.tasks import store


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for at most ``max_rows`` labelled documents, with a broadcast hint.

    Rows are sampled by a hash of the id, so the result does not depend on partitioning. Labels other than 0
    and 1 and labels for ids missing from ``docs`` are ignored. Conflicting labels resolve to the maximum.
    """
    valid_labels = (
        labels.select("doc_id", labels[label_col].try_cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    return broadcast(
        store(
            valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows),
            "sampled_labels",
        )
    )


def join_sampled_labels(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``docs`` to the sampled labels, deduplicating on ``doc_id`` by keeping the row that sorts first."""
    value_cols = [name for name in docs.columns if name != "doc_id"]
    deduped = (
        docs.join(sample, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(struct(*value_cols)).alias("row"))
    )
    return deduped.select("doc_id", "label", "row.*")
