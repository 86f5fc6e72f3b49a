"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.datasets.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns in a table's schema. Scalars are cast to it; vectors keep their stored precision."""
    df = spark.read.parquet(get_table_path(data_dir, name))
    column_types = dict(field.split() for field in SCHEMAS[name].split(", "))
    scalar_casts = {
        column: df[column].cast(dtype)
        for column, dtype in column_types.items()
        if "array" not in dtype
    }
    return df.withColumns(scalar_casts).select(*column_types)
