"""Corpus table schemas and reader. Each table is a `<name>.parquet` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.columns import conform_to_schema
from kerbline.schemas import Schema
from kerbline.sources.tables import table_path

CORPUS_TABLES: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"},
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with exactly its declared columns, filling missing columns with null.

    Single-precision vectors are not upcast, which halves their shuffle size.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    float_vector_types = {
        column: dtype
        for column, dtype in df.dtypes
        if column in CORPUS_TABLES[name] and dtype == "array<float>"
    }
    return conform_to_schema(df, CORPUS_TABLES[name] | float_vector_types)
